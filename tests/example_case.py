"""A synthetic two-zone, four-hour case, small enough to verify by hand, and an invalid schedule for it.

The duplicate keys, the blank first header and the fifth hour, which should only affect the fuel mean, are intentional.
"""

from pathlib import Path

from tests.tables import delivery_time


def _files(listing: str) -> dict[str, str]:
    return dict(section.split("\n", 1) for section in listing.split("# ")[1:])


CASE_TEXTS = _files("""
# system/Network.csv
,Network_zones,Network_Lines,Start_Zone,End_Zone,Line_Max_Flow_MW,Profile_Forward,Profile_Reverse
North,z1,1,1,2,100,1,0.5
South,z2,2,2,1,40,0.75,1
,,3,1,2,20,1,1
# results/network_expansion.csv
Line,New_Trans_Capacity
1,50
2,0
3,10
1,999
# system/Simultaneous_Flow_Constraints.csv
Simultaneous Flow Group,Line_Number,Direction,limit_MW
NS,1,forward,120
NS,2,reverse,999
Spur,3,forward,25
# resources/Thermal.csv
Resource,Zone,Fuel,Heat_Rate_MMBTU_per_MWh,Min_Power,Ramp_Up_Percentage,Ramp_Dn_Percentage,\
Start_Cost_per_MW,Up_Time,Down_Time,Reg_Max,Rsv_Max,Spare
gas_n,1,Gas,8,0.25,0.6,0.3,50,4,2,0.1,0.2,30
oil_s,2,Oil,10,0,1.2,1.2,20,1,1,0,0.5,5
# resources/Vre.csv
Resource,Zone,Var_OM_Cost_per_MWh,Reg_Max,Rsv_Max
wind_n,1,0,0,0
# resources/Must_run.csv
Resource,Zone
Customer_PV_s,2
# resources/Hydro.csv
Resource,Zone,Min_Power,Ramp_Up_Percentage,Ramp_Dn_Percentage,Var_OM_Cost_per_MWh,Reg_Max,Rsv_Max
hydro_n,1,0,0.6,0.6,2,0.1,0
# resources/Storage.csv
Resource,Zone,Eff_Up,Eff_Down,Var_OM_Cost_per_MWh_In,Var_OM_Cost_per_MWh,Reg_Max,Rsv_Max
batt_s,2,0.9,0.8,1,2,0.5,0.5
# results/capacity.csv
Resource,EndCap,EndEnergyCap
gas_n,100,0
oil_s,50,0
wind_n,80,0
Customer_PV_s,20,0
hydro_n,40,0
batt_s,10,40
gas_n,999,0
Total,300,40
# system/Demand_data.csv
Voll,Time_Index,Demand_MW_z1,Demand_MW_z2
5000,1,40,30
,2,150,70
,3,260,60
,4,100,10
,5,999,999
# system/Fuels_data.csv
Time_Index,Gas,Oil
0,0.05,0.07
1,2,10
2,3,10
3,4,10
4,5,10
5,6,20
# system/Generators_variability.csv
Time_Index,wind_n,Customer_PV_s,hydro_n,gas_n
1,1,0,0.5,0
2,0.5,0.5,0.25,0
3,0.25,1,1,0
4,0.75,0.75,0.5,0
5,0,0,1,0
# system/Hourly_energy_budget.csv
Time_Index,hydro_n
1,0.5
2,0.5
3,0.25
4,0.5
5,0
# system/Operational_reserves.csv
Reg_Req_Percent_Demand,OpRsv_Zone
0.05,1
0.99,2
# oprsv_zones.csv
Zone
1
2
# MoverTypesMapping.csv
Key,Value
gas_n,CT
oil_s,CT
wind_n,WT
batt_s,BA
gas_n,CC
# FuelMapping.csv
Key,Value
Gas,NATURAL_GAS
Oil,FUEL_OIL
# StorageMapping.csv
Key,Value
batt_s,BATTERY
# RenewableMapping.csv
Key,Value
wind_n,WT
""")

RESULT_TEXTS = _files("""
# results_1998/activepower_thermalstandard.csv
DateTime,gas_n,oil_s,hydro_n,VoLL_1,VoLL_2
1998-01-01T00:00:00.0,0,0,0,0,0
1998-01-01T01:00:00.0,100,50,10,0,6
1998-01-01T02:00:00.0,100,50,40,90,0
1998-01-01T03:00:00.0,55,0,25,0,0
# results_1998/df_ren_dis.csv
DateTime,wind_n
1998-01-01T00:00:00.0,80
1998-01-01T01:00:00.0,40
1998-01-01T02:00:00.0,20
1998-01-01T03:00:00.0,55
# results_1998/charge_energyreservoirstorage.csv
DateTime,batt_s
1998-01-01T00:00:00.0,10
1998-01-01T01:00:00.0,0
1998-01-01T02:00:00.0,0
1998-01-01T03:00:00.0,10
# results_1998/discharge_energyreservoirstorage.csv
DateTime,batt_s
1998-01-01T00:00:00.0,0
1998-01-01T01:00:00.0,4
1998-01-01T02:00:00.0,0
1998-01-01T03:00:00.0,12
# results_1998/flows.csv
DateTime,1,2,3
1998-01-01T00:00:00.0,40,0,0
1998-01-01T01:00:00.0,0,0,0
1998-01-01T02:00:00.0,0,10,0
1998-01-01T03:00:00.0,0,0,35
# results1999/activepower_thermalstandard.csv
DateTime,VoLL_2,gas_n,old_VoLL,voll_3
1999-01-01T00:00:00.0,2,70,1,50
1999-01-01T01:00:00.0,NaN,80,4,50
""")


def case_with_edit(
    path: str, old: str, new: str, files: dict[str, str] = CASE_TEXTS
) -> dict[str, str]:
    """Return the case files with ``old`` replaced by ``new`` in the file at ``path``."""
    assert old in files[path]
    return {**files, path: files[path].replace(old, new)}


def case_with_rename(old: str, new: str) -> dict[str, str]:
    """Return the case files with ``old`` replaced by ``new`` in every file."""
    return {path: text.replace(old, new) for path, text in CASE_TEXTS.items()}


def case_without_file(path: str) -> dict[str, str]:
    """Return the case files excluding ``path``."""
    return {
        file_path: text for file_path, text in CASE_TEXTS.items() if file_path != path
    }


def build_raw_tables(
    cases: dict[int, dict[str, str]], **calendar
) -> dict[str, list[dict]]:
    """Build ``case_files`` and ``study_cases`` rows from each case's files. Defaults to four hours of 1998."""
    calendar = {
        "first_year": 1998,
        "last_year": 1998,
        "hours_per_year": 4,
        "carry_rows": True,
        **calendar,
    }
    return {
        "study_cases": [
            {"case_id": case_id, "case_name": "example", **calendar}
            for case_id in cases
        ],
        "case_files": [
            {
                "case_id": case_id,
                "file_path": path,
                "revision": 1,
                "csv_text": text,
                "written_at": delivery_time(index),
            }
            for case_id, files in cases.items()
            for index, (path, text) in enumerate(files.items())
        ],
    }


def write_folder(folder: Path, files: dict[str, str]) -> str:
    """Write ``files`` under ``folder`` and return its path."""
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)
