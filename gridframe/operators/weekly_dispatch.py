"""Weekly versions of the offers, margins and merit order in ``dispatch``, with hourly values stored in arrays.

A multi-pass dispatch reads every offer once per pass. With this layout the offers are computed once, and each pass
joins and sorts weekly rather than hourly rows. A row holds one zone-week, and a partition at least one zone-year.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from gridframe.functions.expressions import exprs
from gridframe.functions.numeric import snap_array_to_zero
from gridframe.keys import ZONE_WEEK_KEY, ZONE_YEAR_KEY
from gridframe.operators.joins import hint_merge_join
from gridframe.operators.runs import (
    CLOCK_SCHEMA,
    RUN_SCHEMA,
    Run,
    repartition_bundles,
    flat_map_rows,
    concat_runs,
    placed,
    collect_runs_sql,
    sum_runs_at,
)


def weekly_offers(inputs: DataFrame, supply_stack: DataFrame) -> DataFrame:
    """Compute each zone's demand, rooftop output and total supply from ``weekly_inputs``, for hours with demand data.

    ``units`` is the zone's stack from ``collect_supply_stack``. ``offers`` is a unit-by-hour matrix flattened in
    row-major order, holding each unit's available capacity, or its full capacity where there is no availability data.
    """

    def build_offers(
        load_runs: list[Run],
        rooftop_runs: list[Run],
        availability_runs: list,
        unit_numbers: np.ndarray,
        full_mw: np.ndarray,
        installed_mw: float,
    ) -> Iterator[tuple]:
        hours, demand = _deduplicate_demand(load_runs)
        if not len(hours):
            return
        offers = full_mw[:, None].repeat(len(hours), axis=1)
        for unit_no, timestamps, available in availability_runs:
            hour_idx, offered = placed(hours, timestamps, np.fmax(available, 0.0))
            for unit_idx in (unit_numbers == unit_no).nonzero()[0]:
                offers[unit_idx][hour_idx] = offered
        must_run = sum_runs_at(hours, rooftop_runs)
        unavailable_mw = (full_mw[:, None] - offers).sum(axis=0)
        yield hours, demand, must_run, must_run + (
            installed_mw - unavailable_mw
        ), offers.ravel()

    agg_exprs = exprs(
        collect_runs_sql("kind = 'load'") + " AS loads",
        collect_runs_sql("kind = 'must_run'") + " AS rooftops",
        "collect_list(struct(unit_no, ts_run, mw_run)) FILTER (WHERE kind IN ('vre', 'hydro')) AS weather",
    )
    zonal_df = (
        repartition_bundles(inputs, *ZONE_YEAR_KEY)
        .groupBy(*ZONE_WEEK_KEY)
        .agg(*agg_exprs)
        .join(hint_merge_join(supply_stack), ZONE_YEAR_KEY, "left")
    )
    input_exprs = [
        "loads",
        "rooftops",
        "weather",
        "units.unit_no",
        "units.full_mw",
        "coalesce(installed_mw, 0D)",
    ]
    value_fields = (
        f"{name} array<double>"
        for name in ("demand_mw_run", "must_run_mw_run", "supply_mw_run", "offers")
    )
    return flat_map_rows(
        zonal_df,
        [*ZONE_WEEK_KEY, "units"],
        input_exprs,
        build_offers,
        ", ".join([CLOCK_SCHEMA, *value_fields]),
    )


def with_extra_demand(offers: DataFrame, extra_demand: DataFrame) -> DataFrame:
    """Append ``extra_demand``, which may be negative, to the ``extras`` array of adjustments to each zone's demand."""
    adjustments = extra_demand.groupBy(*ZONE_WEEK_KEY).agg(
        *exprs(f"{collect_runs_sql()} AS extra")
    )
    if "extras" not in offers.columns:
        offers = repartition_bundles(offers, *ZONE_WEEK_KEY)
    extras = exprs(f"concat({_extra_demand_sql(offers)}, array(extra))")
    return (
        offers.join(hint_merge_join(adjustments), ZONE_WEEK_KEY, "left")
        .withColumn("extras", *extras)
        .drop("extra")
    )


def supply_margin(offers: DataFrame) -> DataFrame:
    """Compute each zone's hourly supply surplus (positive) or shortfall (negative) as weekly arrays."""

    def compute_margin(
        hours: np.ndarray,
        demand: np.ndarray,
        extras: list[list[Run]],
        supply: np.ndarray,
    ) -> Iterator[Run]:
        yield hours, snap_array_to_zero(supply - _sum_demand(hours, demand, extras))

    return flat_map_rows(
        offers,
        ZONE_WEEK_KEY,
        ["ts_run", "demand_mw_run", _extra_demand_sql(offers), "supply_mw_run"],
        compute_margin,
        RUN_SCHEMA,
    )


def merit_order_dispatch(offers: DataFrame) -> DataFrame:
    """Dispatch units in merit order. Each serves the net load left by earlier units, capped at its ``offer_mw_run``."""

    def dispatch_units(
        hours: np.ndarray,
        demand: np.ndarray,
        extras: list,
        must_run: np.ndarray,
        units: list,
        offered: np.ndarray,
    ) -> Iterator[tuple]:
        net_load = np.maximum(
            snap_array_to_zero(_sum_demand(hours, demand, extras) - must_run), 0.0
        )
        offered = offered.reshape(len(units), len(hours))
        preceding_supply = np.zeros(offered.shape)
        offered[:-1].cumsum(axis=0, out=preceding_supply[1:])
        accepted = snap_array_to_zero(
            np.minimum(offered, np.maximum(net_load - preceding_supply, 0.0))
        )
        return (
            (*unit, hours, mw, offer)
            for unit, mw, offer in zip(units, accepted, offered)
        )

    units_sql = "arrays_zip(units.resource, units.kind)"
    input_exprs = [
        "ts_run",
        "demand_mw_run",
        _extra_demand_sql(offers),
        "must_run_mw_run",
        units_sql,
        "offers",
    ]
    return flat_map_rows(
        offers,
        ZONE_WEEK_KEY,
        input_exprs,
        dispatch_units,
        f"resource string, kind string, {RUN_SCHEMA}, offer_mw_run array<double>",
    )


def _deduplicate_demand(load_runs: list[Run]) -> Run:
    """Deduplicate demand by hour, keeping the maximum value and dropping hours that have only NaN."""
    timestamps, values = concat_runs(load_runs)
    group_starts = np.append(True, timestamps[1:] != timestamps[:-1])[
        : len(timestamps)
    ].nonzero()[0]
    demand = np.fmax.reduceat(values, group_starts)
    has_demand = ~np.isnan(demand)
    return timestamps[group_starts[has_demand]], demand[has_demand]


def _extra_demand_sql(offers: DataFrame) -> str:
    return (
        "extras"
        if "extras" in offers.columns
        else f"CAST(array() AS array<array<struct<{RUN_SCHEMA}>>>)"
    )


def _sum_demand(
    hours: np.ndarray, demand: np.ndarray, extras: list[list[Run]]
) -> np.ndarray:
    return sum((sum_runs_at(hours, runs) for runs in extras), demand)
