"""Tests that each validation rule fires only on its own fault and that valid input variations convert."""

import pytest

from gridframe.jobs.conversion import convert_cases
from gridframe.jobs.ingest import ingest_cases
from gridframe.operators import validation
from gridframe.plans.model import GridModel
from gridframe.sources.case_files import RawCases
from gridframe.sources.stored import CASE_BUCKET_BYTES, StoredTable
from gridframe.sources.tables import Tables, read_table
from tests.example_case import (
    CASE_TEXTS,
    case_with_edit,
    build_raw_tables,
    case_with_rename,
    case_without_file,
)
from tests.tables import collect_rows, collect_series, write_tables

THERMAL = "resources/Thermal.csv"
DEMAND = "system/Demand_data.csv"
GROUPS = "system/Simultaneous_Flow_Constraints.csv"
VARIABILITY = "system/Generators_variability.csv"

FAULTS = {
    "missing_file": case_without_file("RenewableMapping.csv"),
    "missing_column": case_with_edit(THERMAL, "Up_Time", "up_time"),
    "bad_number": case_with_edit(THERMAL, "0.25", "a quarter"),
    "multi_segment_fuel": case_with_edit(
        THERMAL, "Spare", "PWFU_Heat_Rate_MMBTU_per_MWh_2"
    ),
    "unsupported_must_run": case_with_rename("Customer_PV_s", "biomass_s"),
    "missing_capacity": case_with_edit("results/capacity.csv", "oil_s,50,0\n", ""),
    "missing_expansion": case_with_edit("results/network_expansion.csv", "2,0\n", ""),
    "missing_mapping": case_with_edit("MoverTypesMapping.csv", "wind_n,WT\n", ""),
    "unknown_code": case_with_edit("MoverTypesMapping.csv", "WT", "wt"),
    "missing_fuel_price": case_with_edit("system/Fuels_data.csv", "5,6,20", "5,,20"),
    "unknown_zone": case_with_edit(THERMAL, "oil_s,2", "oil_s,3"),
    "unknown_line": case_with_edit(GROUPS, "Spur,3", "Spur,9"),
    "bad_direction": case_with_edit(GROUPS, "3,forward", "3,Forward"),
    "missing_series": case_with_edit(VARIABILITY, "wind_n", "Wind_n"),
    "short_series": case_with_edit(
        "system/Hourly_energy_budget.csv", "4,0.5\n5,0\n", ""
    ),
    "null_demand": case_with_edit(DEMAND, "150", ""),
    "null_factor": case_with_edit(VARIABILITY, "3,0.25", "3,"),
    "missing_parameter": case_with_edit(DEMAND, "5000", ""),
    "ragged_gap": case_with_edit(THERMAL, "oil_s", ",,,\noil_s"),
    "duplicate_name": case_with_edit(
        "resources/Vre.csv", "wind_n,1,0,0,0\n", "wind_n,1,0,0,0\ngas_n,1,0,0,0\n"
    ),
}
VARIATIONS = {
    "plain": CASE_TEXTS,
    "no_expansion": case_without_file("results/network_expansion.csv"),
    "no_rooftop": case_without_file("resources/Must_run.csv"),
    "piecewise": case_with_edit(
        THERMAL,
        "Spare",
        "PWFU_Fuel_Usage_Zero_Load_MMBTU_per_h",
        case_with_edit(
            THERMAL, "Heat_Rate_MMBTU_per_MWh", "PWFU_Heat_Rate_MMBTU_per_MWh_1"
        ),
    ),
    "zone_twice": case_with_edit("oprsv_zones.csv", "1\n", "1\n1\n"),
    "low_budget": case_with_edit("system/Hourly_energy_budget.csv", "1,0.5", "1,0.25"),
    "unbuilt_wind": case_with_edit("results/capacity.csv", "wind_n,80", "wind_n,0"),
    "unused_bad_number": case_with_edit(
        THERMAL, "0.2,30", "0.2,n/a", case_with_edit(THERMAL, "Spare", "Eff_Up")
    ),
    "repeated_header": case_with_edit(VARIABILITY, "gas_n", "wind_n"),
}
CASE_IDS = {name: case_id for case_id, name in enumerate([*VARIATIONS, *FAULTS])}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    cases = {CASE_IDS[name]: files for name, files in (VARIATIONS | FAULTS).items()}
    return write_tables(tmp_path_factory.mktemp("cases"), build_raw_tables(cases))


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    raw_cases = RawCases.from_deliveries(read_table(spark, data_dir, "case_files"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "gridframe.sources.stored.estimated_bytes", lambda df: 3 * CASE_BUCKET_BYTES
        )
        convert_cases(
            raw_cases, read_table(spark, data_dir, "study_cases"), f"{data_dir}/out"
        )

    def read_output(table: str, case: str | None = None):
        return StoredTable(spark, f"{data_dir}/out/{table}").read(
            CASE_IDS[case] if case else None
        )

    return read_output


def test_each_fault_triggers_only_its_own_rule(stored):
    assert collect_rows(stored("findings"), "case_id", "rule_name") == [
        (CASE_IDS[rule], rule) for rule in FAULTS
    ]


@pytest.mark.parametrize(
    "table",
    [
        "zones",
        "lines",
        "interchanges",
        "interfaces",
        "interface_members",
        "units",
        "reserve_members",
        "load",
    ],
)
def test_model_tables_contain_only_valid_cases(stored, table):
    assert collect_rows(stored(f"model/{table}").select("case_id").distinct()) == [
        (CASE_IDS[name],) for name in VARIATIONS
    ]


def test_invalid_numbers_are_quarantined_with_source_location(stored):
    assert collect_rows(stored("inputs/unreadable_numbers")) == [
        (CASE_IDS["unused_bad_number"], THERMAL, 1, 13, "Eff_Up", "n/a", False),
        (CASE_IDS["bad_number"], THERMAL, 1, 5, "Min_Power", "a quarter", True),
    ]


@pytest.mark.parametrize("table", ["inputs/series_cells", "model/load"])
def test_case_is_stored_in_single_bucket(stored, table):
    files = collect_rows(
        stored(table, "no_rooftop").selectExpr("input_file_name()").distinct()
    )
    assert files and all("/case_bucket=2/" in file for (file,) in files)


def test_optional_files_may_be_absent(stored):
    assert collect_rows(
        stored("model/lines", "no_expansion"), "line_name", "rating_mw"
    ) == [
        ("1", 100),
        ("2", 40),
        ("3", 20),
    ]
    assert stored("model/units", "no_rooftop").count() == 7


def test_header_determines_fuel_curve(stored):
    curves_df = stored("model/units").filter(
        f"resource = 'gas_n' AND case_id IN ({CASE_IDS['plain']}, {CASE_IDS['piecewise']})"
    )
    assert collect_rows(curves_df, "case_id", "heat_rate", "no_load_fuel") == [
        (CASE_IDS["plain"], 8, 0),
        (CASE_IDS["piecewise"], 8, 30),
    ]


def test_duplicate_reserve_zone_is_counted_twice(stored):
    requirement_df = stored("model/requirement", "zone_twice")
    assert collect_series(requirement_df, "weather_year", "requirement_mw") == {
        1998: [5.5, 18.5, 29, 10.5]
    }


@pytest.mark.parametrize(
    ("case", "unit", "expected"),
    [
        ("low_budget", "hydro_n", [10, 20, 10, 20]),
        ("unbuilt_wind", "wind_n", [0, 0, 0, 0]),
        ("repeated_header", "wind_n", [80, 40, 20, 60]),
    ],
)
def test_availability(stored, case, unit, expected):
    assert (
        collect_series(stored("model/availability", case), "resource", "available_mw")[
            unit
        ]
        == expected
    )


def test_accepted_codes_are_configurable(stored):
    model = GridModel(Tables(lambda table: stored(f"inputs/{table}", "plain")))
    findings_df = validation.mapping_findings(
        model.resources, model.mappings, model.fuel_prices, ["BA", "CC", "CT"], []
    )
    assert collect_rows(findings_df, "resource", "detail") == [
        ("batt_s", "BATTERY"),
        ("wind_n", "WT"),
    ]


def test_ingest_is_idempotent(spark, data_dir, stored):
    tables = ["series_cells", "resource_rows", "file_account", "unreadable_numbers"]
    rows_before = [collect_rows(stored(f"inputs/{table}")) for table in tables]
    raw_cases = RawCases.from_deliveries(read_table(spark, data_dir, "case_files"))
    ingest_cases(
        raw_cases, f"{data_dir}/out/inputs", read_table(spark, data_dir, "study_cases")
    )
    assert [collect_rows(stored(f"inputs/{table}")) for table in tables] == rows_before
