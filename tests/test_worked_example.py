"""End-to-end tests of the two-zone example, from input files to audits, against hand-computed values."""

import pytest

from gridframe.jobs.conversion import ingest_and_validate_cases
from gridframe.operators import dispatch, fleet, timeseries, unserved
from gridframe.plans.model import GridModel
from gridframe.sources.case_files import RawCases
from gridframe.workspace import materialize, materialize_all
from tests import example_case
from tests.tables import create_df, collect_rows, collect_series


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("example")
    raw_cases = RawCases.from_folders(
        spark, [example_case.write_folder(root / "case_0", example_case.CASE_TEXTS)]
    )
    schema = "case_id bigint, first_year int, last_year int, hours_per_year int, carry_rows boolean"
    model, _ = ingest_and_validate_cases(
        raw_cases,
        create_df(spark, schema, [(0, 1998, 1998, 4, True)]),
        str(root / "out"),
    )
    model.priced_units, model.loads, model.availability = materialize_all(
        model.priced_units, model.loads, model.availability
    )
    return model


def test_network(model):
    assert collect_rows(model.zones, "zone_no", "zone_name", "bus_type") == [
        (1, "North", "REF"),
        (2, "South", "PQ"),
    ]
    assert collect_rows(
        model.named_lines, "line_name", "from_name", "rating_mw", "rating_pu"
    ) == [
        ("1", "North", 150, 1.5),
        ("2", "South", 40, 0.4),
        ("3", "North", 30, 0.3),
    ]
    assert collect_rows(model.limits, "line_name", "forward_mw", "reverse_mw") == [
        ("1", 150, 75),
        ("2", 30, 40),
        ("3", 30, 30),
    ]
    assert collect_rows(
        model.interface_members, "flow_group", "line_name", "flow_sign", "max_mw"
    ) == [
        ("NS", "1", 1, 120),
        ("NS", "2", -1, 120),
        ("Spur", "3", 1, 25),
    ]


def test_fleet(model):
    assert collect_rows(model.fuel_prices, "fuel", "price") == [("Gas", 4), ("Oil", 12)]
    assert collect_rows(model.parameters, "voll", "reg_fraction") == [(5000, 0.05)]
    units_df = fleet.unit_specifications(model.priced_units, model.mappings)
    columns = [
        "resource",
        "capacity_mw",
        "prime_mover",
        "marginal_cost",
        "startup_cost",
        "ramp_down_pu_min",
        "technology",
    ]
    assert collect_rows(units_df, *columns) == [
        ("Customer_PV_s", 20, "PVe", None, 0, None, None),
        ("VoLL_1", 1e6, "CC", 5000, 0, 1000, None),
        ("VoLL_2", 1e6, "CC", 5000, 0, 1000, None),
        ("batt_s", 10, "BA", 2, 0, None, "BATTERY"),
        ("gas_n", 100, "CC", 32, 5000, 0.005, None),
        ("hydro_n", 40, "CC", 2, 0, 0.01, None),
        ("oil_s", 50, "CT", 120, 1000, 0.02, None),
        ("wind_n", 80, "WT", 0, 0, None, None),
    ]


def test_reserves(model):
    assert collect_rows(
        fleet.reserve_members(model.resources), "service", "resource"
    ) == [
        *(("regulation", name) for name in ("batt_s", "gas_n", "hydro_n")),
        *(("reserves", name) for name in ("batt_s", "gas_n", "oil_s")),
    ]
    assert collect_series(model.requirement, "case_id", "requirement_mw") == {
        0: [3.5, 11, 16, 5.5]
    }


def test_hydro_availability_uses_one_sheet_per_year_unless_using_hourly_minimum(model):
    assert collect_series(model.availability, "resource", "available_mw") == {
        "wind_n": [80, 40, 20, 60],
        "Customer_PV_s": [0, 10, 20, 15],
        "hydro_n": [20, 10, 40, 20],
    }
    assert collect_series(
        model.availability, "resource", "cf_hourly_min * capacity_mw"
    )["hydro_n"] == [20, 10, 10, 20]


def test_hourly_budget_option_propagates_to_margins(model):
    hourly_budget_model = GridModel(
        model.tables, hourly_budget=True
    ).with_stored_entities()
    assert collect_rows(hourly_budget_model.margins, "sum(shortfall_mw)") == [(140,)]


def test_forecast_windows_support_overlaps_and_gaps(model):
    windows_df = timeseries.forecast_windows(
        model.loads.filter("zone_no = 1"), {"overlap": (3, 1), "gaps": (1, 3)}
    )
    assert collect_rows(windows_df, "layout", "window_idx", "step_no", "demand_mw") == [
        ("gaps", 0, 0, 40),
        ("gaps", 1, 0, 100),
        *(("overlap", 0, step, mw) for step, mw in enumerate([40, 150, 260])),
        *(("overlap", 1, step, mw) for step, mw in enumerate([150, 260, 100])),
    ]


def test_merit_order(model):
    assert collect_series(model.dispatch, "resource", "mw") == {
        "wind_n": [40, 40, 20, 60],
        "hydro_n": [0, 10, 40, 20],
        "gas_n": [0, 100, 100, 20],
        "VoLL_1": [0, 0, 100, 0],
        "oil_s": [30, 50, 40, 0],
        "VoLL_2": [0, 10, 0, 0],
    }
    assert collect_rows(dispatch.screening_totals(model.dispatch)) == [
        (0, 1998, 4, 720, 110, 140, 40)
    ]
