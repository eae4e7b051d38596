"""File layout and column definitions for a study's case and result folders."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A typed table column and the CSV header it is read from."""

    header: str
    column: str
    type: str


@dataclass(frozen=True)
class CaseFile:
    """A file in a case folder, with its target table and required headers."""

    path: str
    table: str
    part: str = ""
    needed: tuple[str, ...] = ()
    required: bool = True


# Thermal.csv specifies fuel use as either a constant heat rate or a piecewise curve. Only one segment is supported.
THERMAL_PATH = "resources/Thermal.csv"
PLAIN_HEAT_RATE = "Heat_Rate_MMBTU_per_MWh"
PIECEWISE_HEAT_RATE = (
    "PWFU_Heat_Rate_MMBTU_per_MWh_1",
    "PWFU_Fuel_Usage_Zero_Load_MMBTU_per_h",
)
SECOND_FUEL_SEGMENT = "PWFU_Heat_Rate_MMBTU_per_MWh_2"

CAPACITY_PATH = "results/capacity.csv"
EXPANSION_PATH = "results/network_expansion.csv"

# Headers, prefixes and markers used to build or match names in the data.
VOLL_HEADER = "Voll"
REGULATION_HEADER = "Reg_Req_Percent_Demand"
TIME_INDEX_HEADER = "Time_Index"
DEMAND_PREFIX = "Demand_MW_z"
LOAD_PREFIX = "Load_z"
UNSERVED_MARKER = "VoLL"
ROOFTOP_MARKER = "Customer_PV"

_UNIT_HEADERS = ("Resource", "Zone")
_RESERVE_HEADERS = ("Reg_Max", "Rsv_Max")
_LIMIT_HEADERS = ("Min_Power", "Ramp_Up_Percentage", "Ramp_Dn_Percentage")
_CYCLING_HEADERS = ("Start_Cost_per_MW", "Up_Time", "Down_Time")
_VARIABLE_COST_HEADERS = ("Var_OM_Cost_per_MWh",)
_CHARGING_HEADERS = ("Var_OM_Cost_per_MWh_In", "Eff_Up", "Eff_Down")
_UNIT_NUMERIC_HEADERS = (
    PLAIN_HEAT_RATE,
    *PIECEWISE_HEAT_RATE,
    *_LIMIT_HEADERS,
    *_CYCLING_HEADERS,
    *_VARIABLE_COST_HEADERS,
    *_CHARGING_HEADERS,
    *_RESERVE_HEADERS,
)

# Columns of each list table that are looked up by CSV header name.
FIELDS = {
    "resource_rows": (
        Field("Resource", "resource", "string"),
        Field("Zone", "zone_no", "int"),
        Field("Fuel", "fuel", "string"),
        *(Field(header, header.lower(), "double") for header in _UNIT_NUMERIC_HEADERS),
    ),
    "capacity_rows": (
        Field("Resource", "resource", "string"),
        Field("EndCap", "endcap", "double"),
        Field("EndEnergyCap", "endenergycap", "double"),
    ),
    "network_rows": (
        Field("Network_zones", "network_zones", "string"),
        Field("Network_Lines", "network_lines", "int"),
        Field("Start_Zone", "start_zone", "int"),
        Field("End_Zone", "end_zone", "int"),
        Field("Line_Max_Flow_MW", "line_max_flow_mw", "double"),
        Field("Profile_Forward", "profile_forward", "double"),
        Field("Profile_Reverse", "profile_reverse", "double"),
    ),
    "expansion_rows": (
        Field("Line", "line_no", "int"),
        Field("New_Trans_Capacity", "new_trans_capacity", "double"),
    ),
    "flow_group_rows": (
        Field("Simultaneous Flow Group", "flow_group", "string"),
        Field("Line_Number", "line_no", "int"),
        Field("Direction", "direction", "string"),
        Field("limit_MW", "limit_mw", "double"),
    ),
    "reserve_rows": (
        Field(REGULATION_HEADER, "reg_req_percent_demand", "double"),
        Field("Zone", "zone_no", "int"),
    ),
    "mapping_rows": (
        Field("Key", "map_key", "string"),
        Field("Value", "map_value", "string"),
    ),
}

# Discriminator column that identifies the source file in tables loaded from multiple files.
PART_COLUMNS = {
    "resource_rows": "kind",
    "reserve_rows": "sheet",
    "mapping_rows": "sheet",
    "series_cells": "sheet",
}


def _all_headers(table: str) -> tuple[str, ...]:
    return tuple(field.header for field in FIELDS[table])


CASE_FILES = (
    CaseFile(
        THERMAL_PATH,
        "resource_rows",
        "thermal",
        (*_UNIT_HEADERS, "Fuel", *_LIMIT_HEADERS, *_CYCLING_HEADERS, *_RESERVE_HEADERS),
    ),
    CaseFile(
        "resources/Vre.csv",
        "resource_rows",
        "vre",
        (*_UNIT_HEADERS, *_VARIABLE_COST_HEADERS, *_RESERVE_HEADERS),
    ),
    CaseFile(
        "resources/Must_run.csv",
        "resource_rows",
        "must_run",
        _UNIT_HEADERS,
        required=False,
    ),
    CaseFile(
        "resources/Hydro.csv",
        "resource_rows",
        "hydro",
        (*_UNIT_HEADERS, *_LIMIT_HEADERS, *_VARIABLE_COST_HEADERS, *_RESERVE_HEADERS),
    ),
    CaseFile(
        "resources/Storage.csv",
        "resource_rows",
        "storage",
        (
            *_UNIT_HEADERS,
            *_VARIABLE_COST_HEADERS,
            *_CHARGING_HEADERS,
            *_RESERVE_HEADERS,
        ),
    ),
    CaseFile(CAPACITY_PATH, "capacity_rows", needed=_all_headers("capacity_rows")),
    CaseFile(
        EXPANSION_PATH,
        "expansion_rows",
        needed=_all_headers("expansion_rows"),
        required=False,
    ),
    CaseFile("system/Network.csv", "network_rows", needed=_all_headers("network_rows")),
    CaseFile(
        "system/Simultaneous_Flow_Constraints.csv",
        "flow_group_rows",
        needed=_all_headers("flow_group_rows"),
    ),
    CaseFile(
        "system/Operational_reserves.csv",
        "reserve_rows",
        "requirement",
        (REGULATION_HEADER,),
    ),
    CaseFile("oprsv_zones.csv", "reserve_rows", "zones", ("Zone",)),
    CaseFile(
        "MoverTypesMapping.csv", "mapping_rows", "mover", _all_headers("mapping_rows")
    ),
    CaseFile("FuelMapping.csv", "mapping_rows", "fuel", _all_headers("mapping_rows")),
    CaseFile(
        "StorageMapping.csv", "mapping_rows", "storage", _all_headers("mapping_rows")
    ),
    CaseFile(
        "RenewableMapping.csv",
        "mapping_rows",
        "renewable",
        _all_headers("mapping_rows"),
    ),
    CaseFile("system/Demand_data.csv", "series_cells", "demand"),
    CaseFile("system/Fuels_data.csv", "series_cells", "fuels"),
    CaseFile("system/Generators_variability.csv", "series_cells", "variability"),
    CaseFile("system/Hourly_energy_budget.csv", "series_cells", "budget"),
)
CASE_PATHS = tuple(file.path for file in CASE_FILES)
REQUIRED_PATHS = tuple(file.path for file in CASE_FILES if file.required)

# The seven files in a result folder, keyed by variable. All except the demand file start with a timestamp column.
RESULT_FILES = {
    "thermal": "activepower_thermalstandard.csv",
    "renewable": "df_ren_dis.csv",
    "charge": "charge_energyreservoirstorage.csv",
    "discharge": "discharge_energyreservoirstorage.csv",
    "curtailment": "curtailment.csv",
    "flow": "flows.csv",
    "demand": "demand.csv",
}
RESULT_VARIABLES = {file_name: variable for variable, file_name in RESULT_FILES.items()}
TIME_HEADER = "DateTime"


def get_table_files(table: str) -> tuple[CaseFile, ...]:
    """Return the case files that are loaded into ``table``."""
    return tuple(file for file in CASE_FILES if file.table == table)
