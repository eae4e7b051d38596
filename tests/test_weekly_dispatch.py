"""Tests that dispatch on weekly arrays matches the hourly operators. All cases are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from gridframe.functions.power_flow import Grid, GridHours, compute_hourly_flows
from gridframe.keys import UNIT_HOUR_KEY, ZONE_HOUR_KEY
from gridframe.operators import dispatch, weekly_dispatch
from gridframe.operators.bundles import unbundled
from gridframe.plans.model import WEATHER_KINDS, GridModel
from gridframe.queries.dispatch import coupled_dispatch
from gridframe.workspace import materialize
from tests.comparison import assert_same_rows
from tests.plans import plan_of
from tests.small_cases import ABSENT, CaseBuilder
from tests.tables import hour, collect_rows


@pytest.fixture(scope="module")
def model(spark, mixed_dir):
    return GridModel.from_parquet(spark, mixed_dir)


def random_grid(rng) -> GridHours:
    num_zones, num_lines, num_hours, num_offers = rng.integers(1, 12, 4)
    step = rng.choice([1, 0.1, 1e-9])
    return GridHours(
        ends=rng.integers(0, num_zones, (num_lines, 2)),
        limits=rng.integers(0, 6, (num_lines, 2)) * step,
        yielding=rng.random(num_zones) < 0.4,
        need=rng.integers(0, 9, (num_hours, num_zones)) * step,
        origins=rng.integers(0, num_zones, (num_hours, num_offers)),
        offered=rng.integers(0, 15, (num_hours, num_offers)) * step,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(seed=st.integers(0, 2**32), count=st.integers(1, 4))
def test_batched_flows_match_single_hour_solver(seed, count):
    rng = np.random.default_rng(seed)
    grids = [random_grid(rng) for _ in range(count)]
    for grid, flows in zip(grids, compute_hourly_flows(grids), strict=True):
        solver, yielding_zones = (
            Grid(np.hstack([grid.ends, grid.limits])),
            grid.yielding.nonzero()[0].tolist(),
        )
        hourly_inputs = zip(
            grid.need.tolist(), grid.origins.tolist(), grid.offered.tolist()
        )
        expected = [
            solver.serve(dict(enumerate(demand)), zip(*offers), yielding_zones)[1]
            for demand, *offers in hourly_inputs
        ]
        assert flows.tolist() == expected


@pytest.mark.parametrize("hourly_budget", [False, True])
def test_exploded_weekly_inputs_match_hourly(model, hourly_budget, monkeypatch):
    monkeypatch.setattr(model, "hourly_budget", hourly_budget)
    kinds = ("load", *WEATHER_KINDS)
    key_columns = [*ZONE_HOUR_KEY, "unit_no", "kind"]
    exploded_df = unbundled(model.weeks_of(*kinds), "ts", "mw").selectExpr(
        *key_columns, "mw"
    )
    hourly_df = model.hours_of(*kinds).selectExpr(
        *key_columns, "coalesce(demand_mw, available_mw) AS mw"
    )
    assert_same_rows(exploded_df.toArrow(), hourly_df.toArrow())


def test_exploded_weekly_margins_and_merit_order_match_hourly(model):
    supply_stack = dispatch.collect_supply_stack(model.fleet)
    offers_df = materialize(
        weekly_dispatch.weekly_offers(
            model.weeks_of("load", *WEATHER_KINDS), supply_stack
        )
    )
    margins_df = unbundled(
        weekly_dispatch.supply_margin(offers_df), "ts", "mw"
    ).selectExpr(*ZONE_HOUR_KEY, "mw AS margin_mw")
    assert_same_rows(
        margins_df.toArrow(), model.margins.select(*margins_df.columns).toArrow()
    )
    columns = [*UNIT_HOUR_KEY, "week", "zone_no", "kind", "offer_mw", "mw"]
    schedule_df = unbundled(
        weekly_dispatch.merit_order_dispatch(offers_df), "ts", "offer_mw", "mw"
    ).select(*columns)
    assert_same_rows(
        schedule_df.toArrow(),
        model.dispatch.filter("resource IS NOT NULL").select(*columns).toArrow(),
    )


def test_coupled_dispatch_handles_missing_demand_without_hourly_sort_or_shuffle(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    case = (
        CaseBuilder()
        .case(1)
        .demand([0, None, 5, ABSENT], [0, ABSENT, 30, 4])
        .lines((1, 2, 10, 1, 1))
    )
    case.unit("gas", "thermal", 50).unit("sun", "vre", 25, 2, factors=[1, 1, 0, None])
    case.unit("battery", "storage", 22, 2, 100, eff_up=1, eff_down=1)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = coupled_dispatch(spark, case.write(tmp_path))
    assert not re.search(
        r"(Sort \[|hashpartitioning\().*\b(ts|hour_no)#",
        "".join([*plans, plan_of(result_df)]),
    )
    expected_series = {
        ("charge", "battery"): [22, 0, 0],
        ("curtailment", "sun"): [3, 0, 0],
        ("discharge", "battery"): [0, 20, 2],
        ("flow", "1"): [0, 10, 0],
        ("renewable", "sun"): [22, 0, 0],
        ("thermal", "VoLL_1"): [0, 0],
        ("thermal", "VoLL_2"): [0, 0, 2],
        ("thermal", "gas"): [0, 15],
    }
    expected = [
        (*key, hour(idx), mw)
        for key, values in expected_series.items()
        for idx, mw in zip((0, 2, 3), values)
    ]
    assert collect_rows(result_df, "variable", "component", "ts", "mw") == expected
