"""Tests that compare what-if scenarios with the dispatch of cases whose inputs were modified directly."""

import pytest

from gridframe.cli import main
from gridframe.operators.scenarios import Scenario, scenario_dispatch, scenario_totals
from gridframe.plans.model import GridModel
from tests.plans import plan_of
from tests.tables import collect_rows, settings, write_tables

SCHEDULE_COLUMNS = ["ts", "resource", "offer_mw", "marginal_cost", "mw"]


def build_single_zone_case(scenario: Scenario) -> dict[str, list[dict]]:
    """Build a three-hour case (wind at 1, hydro at 15, gas at 20 per MWh) with inputs scaled by ``scenario``."""
    units = {
        "gas": (
            "thermal",
            100 * scenario.thermal,
            {"fuel": "ng", "heat_rate_mmbtu_per_mwh": 10},
        ),
        "wind": ("vre", 100 * scenario.renewables, {"var_om_cost_per_mwh": 1}),
        "dam": ("hydro", 40 * scenario.hydro, {"var_om_cost_per_mwh": 15}),
    }
    columns = {
        ("demand", "Voll"): [9000],
        ("demand", "Demand_MW_z1"): [mw * scenario.demand for mw in (50, 120, 200)],
        ("fuels", "ng"): [0, *[2 * scenario.fuel_price] * 3],
        ("variability", "wind"): [1, 0.5, 0.25],
        ("variability", "dam"): [1, 1, 1],
        ("budget", "dam"): [1, 1, 1],
    }
    case_settings = {
        "first_year": 1998,
        "last_year": 1998,
        "hours_per_year": 3,
        "carry_rows": True,
    }
    tables = {
        "study_cases": [
            {**case_settings, "thermal_header": ["Heat_Rate_MMBTU_per_MWh"]}
        ],
        "network_rows": [{"row_idx": 1, "network_zones": "z1"}],
        "resource_rows": [
            {"kind": kind, "row_idx": 1, "resource": name, "zone_no": 1, **costs}
            for name, (kind, _, costs) in units.items()
        ],
        "capacity_rows": [
            {"row_idx": idx, "resource": name, "endcap": units[name][1]}
            for idx, name in enumerate(units)
        ],
        "series_cells": [
            {
                "sheet": sheet,
                "series": series,
                "col_idx": 2,
                "row_idx": idx,
                "cell_value": value,
            }
            for (sheet, series), values in columns.items()
            for idx, value in enumerate(values, 1)
        ],
    }
    return {
        table: [{"case_id": 1, **row} for row in rows] for table, rows in tables.items()
    }


@pytest.fixture(scope="module")
def planned_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("planned"), build_single_zone_case(Scenario())
    )


@pytest.fixture(scope="module")
def model(spark, planned_dir):
    return GridModel.from_parquet(spark, planned_dir)


def test_scenario_matches_dispatch_of_modified_case(spark, model, tmp_path):
    scenario = Scenario(
        demand=1.25, fuel_price=0.5, renewables=0.75, hydro=0.5, thermal=1.5
    )
    schedule_df = scenario_dispatch(
        model.offers, {"same": Scenario(), "it's other": scenario}
    )
    modified_model = GridModel.from_parquet(
        spark, write_tables(tmp_path, build_single_zone_case(scenario))
    )
    expected = [
        ("it's other", *row)
        for row in collect_rows(modified_model.dispatch, *SCHEDULE_COLUMNS)
    ]
    expected += [
        ("same", *row) for row in collect_rows(model.dispatch, *SCHEDULE_COLUMNS)
    ]
    assert collect_rows(schedule_df, "scenario", *SCHEDULE_COLUMNS) == expected


def test_low_fuel_price_dispatches_gas_before_hydro(model):
    totals_df = scenario_totals(
        scenario_dispatch(
            model.offers, {"base": Scenario(), "cheap": Scenario(fuel_price=0.5)}
        )
    )
    assert collect_rows(totals_df.drop("case_id", "weather_year")) == [
        ("base", 370, 35, 30 + 100, 50, 125 + 80 * 15 + 130 * 20, 1, 35),
        ("cheap", 370, 35, 70 + 100, 50, 125 + 40 * 15 + 170 * 10, 1, 35),
    ]


def test_scenarios_add_no_scans_or_shuffles(spark, model):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plans = [
            plan_of(df)
            for df in (model.dispatch.select("mw"), scenario_dispatch(model.offers))
        ]
    assert (
        len({(plan.count("FileScan"), plan.count("Exchange ")) for plan in plans}) == 1
    )


def test_cli_writes_scenario_totals(spark, planned_dir, tmp_path):
    out_dir = str(tmp_path / "totals")
    scenario_args = [
        "--scenario",
        "no gas:thermal=0",
        "--scenario",
        "slump:demand=0.5,hydro=0",
        "--scenario",
        "base",
    ]
    assert (
        main(["what-if", "--data", planned_dir, "--out", out_dir, *scenario_args]) == 0
    )
    assert collect_rows(spark.read.parquet(out_dir), "scenario", "nse_mwh") == [
        ("base", 35),
        ("no gas", 165),
        ("slump", 0),
    ]


@pytest.mark.parametrize(
    "scenario", ["a:demand=-1", "a:demand=nan", "a:wind=2", "a:demand"]
)
def test_cli_rejects_invalid_scaling_factors(scenario):
    with pytest.raises(SystemExit):
        main(["what-if", "--data", "unread", "--scenario", scenario])
