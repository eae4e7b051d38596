"""Storage sizing and dispatch simulation based on a zone's hourly supply margins.

A zone's storage units are dispatched for reliability, in name order: they start each year empty, charge from any
surplus and discharge only during a shortfall. The state of charge has both a lower and an upper bound, which no window
function can express, so the margins of each zone and weather year are collected into an array and simulated in a loop.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from gridframe.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    over,
)
from gridframe.functions.numeric import exceeds, positive_part, snap_to_zero
from gridframe.keys import ZONE_KEY, ZONE_HOUR_KEY, ZONE_YEAR_KEY
from gridframe.operators.joins import hint_merge_join
from gridframe.operators.runs import (
    RUN_SCHEMA,
    Run,
    repartition_bundles,
    split_by_week,
    flat_map_rows,
    concat_runs,
    collect_runs_sql,
)
from gridframe.workspace import materialize

_RATING_COLUMNS = ("capacity_mw", "energy_mwh", "eff_in", "eff_out")


def storage_energy_need(margins: DataFrame) -> DataFrame:
    """Size the lossless, initially full storage that each zone would need to avoid any shortfall over all its years.

    Depletion is the drawdown of the cumulative margin from its running maximum, which turns the hourly recurrence into
    running aggregates. Each year is scanned independently; the same scan over the yearly totals then gives the
    depletion carried over into each year.
    """
    year_to_date_window = over(ZONE_YEAR_KEY, "ts", FRAME_THROUGH_CURRENT_ROW)
    prior_years_window = over(ZONE_KEY, "weather_year", FRAME_BEFORE_CURRENT_ROW)
    hourly_balances = materialize(
        margins.selectExpr(
            *ZONE_HOUR_KEY,
            "shortfall_mw",
            f"sum(margin_mw) {year_to_date_window} AS balance",
        ).selectExpr("*", f"max(balance) {year_to_date_window} AS highest")
    )
    carryover = (
        hourly_balances.groupBy(*ZONE_YEAR_KEY)
        .agg(*exprs("max_by(balance, ts) AS change", "max(balance) AS peak"))
        .selectExpr("*", f"coalesce(sum(change) {prior_years_window}, 0) AS opening")
        .selectExpr(
            *ZONE_YEAR_KEY,
            f"{positive_part(f'max(opening + peak) {prior_years_window}')} - opening AS inherited",
        )
    )
    return (
        hourly_balances.join(hint_merge_join(carryover), ZONE_YEAR_KEY)
        .selectExpr("*", "greatest(highest, inherited) - balance AS depletion")
        .groupBy(*ZONE_KEY)
        .agg(
            *exprs(
                f"{snap_to_zero('max(depletion)')} AS energy_need_mwh",
                "max(shortfall_mw) AS power_need_mw",
                f"{snap_to_zero('max_by(depletion, struct(weather_year, ts))')} AS end_depletion_mwh",
                f"count_if({exceeds('depletion')}) AS depleted_hours",
            )
        )
    )


def unserved_with_storage(margins: DataFrame, storage_units: DataFrame) -> DataFrame:
    """Compute each zone's yearly shortfall, storage charge and discharge, and remaining unserved energy."""

    @pandas_udf("charged double, discharged double, remaining double")
    def simulate_yearly_totals(
        yearly_margins: pd.Series, fleets: pd.Series
    ) -> pd.DataFrame:
        results = (
            _simulate_storage(hourly_margins, fleet)
            for hourly_margins, fleet in zip(yearly_margins, fleets)
        )
        totals = [
            (dispatch[dispatch > 0].sum(), -dispatch[dispatch < 0].sum(), remaining)
            for dispatch, remaining in results
        ]
        return pd.DataFrame(totals, columns=["charged", "discharged", "remaining"])

    return (
        _collect_zone_years(margins)
        .join(_collect_storage_fleets(storage_units), ZONE_KEY, "left")
        .selectExpr(
            "*", "if(stores IS NULL, array(), hours.margin_mw) AS stored_margins"
        )
        .withColumn(
            "used",
            simulate_yearly_totals("stored_margins", expr("coalesce(stores, array())")),
        )
        .selectExpr(
            *ZONE_YEAR_KEY,
            "shortfall_mwh",
            f"{snap_to_zero('used.charged')} AS charged_mwh",
            f"{snap_to_zero('used.discharged')} AS discharged_mwh",
            f"{snap_to_zero('shortfall_mwh - used.discharged')} AS nse_mwh",
            f"{snap_to_zero('used.remaining')} AS end_level_mwh",
        )
    )


def storage_schedule(margins: DataFrame, storage_units: DataFrame) -> DataFrame:
    """Compute each storage unit's dispatch as weekly runs, from the weekly runs of its zone's margin.

    Values are positive when charging and negative when discharging. Idle hours are omitted.
    """

    def dispatch_fleet(weekly_runs: list[Run], fleet: list[tuple]) -> Iterator[tuple]:
        timestamps, hourly_margins = concat_runs(weekly_runs)
        dispatch, _ = _simulate_storage(
            hourly_margins,
            [dict(zip(_RATING_COLUMNS, ratings)) for _, *ratings in fleet],
        )
        for (resource, *_), mw in zip(
            fleet, dispatch.reshape(len(fleet), len(timestamps))
        ):
            for weekly_run in split_by_week(timestamps[mw != 0], mw[mw != 0]):
                yield resource, *weekly_run

    zone_years = (
        repartition_bundles(margins, *ZONE_KEY)
        .groupBy(*ZONE_YEAR_KEY)
        .agg(*exprs(f"{collect_runs_sql()} AS weeks"))
    )
    with_fleets = zone_years.join(_collect_storage_fleets(storage_units), ZONE_KEY)
    return flat_map_rows(
        with_fleets,
        ZONE_YEAR_KEY,
        ["weeks", "stores"],
        dispatch_fleet,
        f"resource string, week bigint, {RUN_SCHEMA}",
    )


def filter_operable_storage(storage_units: DataFrame) -> DataFrame:
    """Keep the storage units whose power, energy and efficiencies are all positive."""
    return storage_units.where(
        " AND ".join(f"{rating} > 0" for rating in _RATING_COLUMNS)
    )


def _collect_zone_years(margins: DataFrame) -> DataFrame:
    return margins.groupBy(*ZONE_YEAR_KEY).agg(
        *exprs(
            "sum(shortfall_mw) AS shortfall_mwh",
            "sort_array(collect_list(struct(ts, margin_mw))) AS hours",
        )
    )


def _collect_storage_fleets(storage_units: DataFrame) -> DataFrame:
    sorted_fleet_sql = f"sort_array(collect_list(struct(resource, {', '.join(_RATING_COLUMNS)}))) AS stores"
    return hint_merge_join(
        filter_operable_storage(storage_units)
        .groupBy(*ZONE_KEY)
        .agg(*exprs(sorted_fleet_sql))
    )


def _simulate_storage(
    hourly_margins: np.ndarray, storage_units: Iterable[dict]
) -> tuple[np.ndarray, float]:
    """Return the hourly dispatch, concatenated unit by unit, and the total energy stored at the end of the year."""
    margins = hourly_margins.tolist()
    dispatch = []
    remaining = 0.0
    for unit in storage_units:
        power, energy, eff_in, eff_out = (unit[rating] for rating in _RATING_COLUMNS)
        level = 0.0
        for hour, margin in enumerate(margins):
            if margin >= 0:
                net_charge = min(margin, power, (energy - level) / eff_in)
                level = min(energy, level + net_charge * eff_in)
            else:
                net_charge = -min(-margin, power, level * eff_out)
                level = max(0.0, level + net_charge / eff_out)
            margins[hour] -= net_charge
            dispatch.append(net_charge)
        remaining += level
    return np.array(dispatch), remaining
