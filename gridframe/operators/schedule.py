"""Deduplicate repeated and corrected solver schedule records and join the latest values to the model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridframe.functions.expressions import exprs, sql_literal
from gridframe.functions.numeric import snap_to_zero
from gridframe.keys import (
    CASE_YEAR_KEY,
    HOUR_KEY,
    SCHEDULE_VALUE_KEY,
    UNIT_KEY,
    UNIT_HOUR_KEY,
)
from gridframe.operators.bundles import regrouped
from gridframe.operators.joins import hint_merge_join, union_by_name

ROUTE_KEY = ["case_id", "component", "quantity"]


def latest_attempts(
    feed: DataFrame, keys: Sequence[str] = SCHEDULE_VALUE_KEY
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the highest attempt even if its ``mw`` is null. This is idempotent."""
    return feed.groupBy(*keys).agg(
        *exprs(
            "max_by(mw, attempt) AS mw",
            "max(attempt) AS attempt",
            "max_by(written_at, attempt) AS written_at",
        )
    )


def repartition_by_route(schedule: DataFrame) -> DataFrame:
    """Repartition by ``ROUTE_KEY`` so that deduplicating attempts and joining routes need no further shuffle."""
    return regrouped(
        schedule,
        ROUTE_KEY,
        "ts",
        *(name for name in schedule.columns if name not in SCHEDULE_VALUE_KEY),
    )


def filter_quantity(
    schedule: DataFrame, quantity: str, component_col: str
) -> DataFrame:
    """Filter to one quantity and rename ``component`` to ``component_col``."""
    return (
        schedule.filter(f"quantity = {sql_literal(quantity)}")
        .drop("quantity")
        .withColumnRenamed("component", component_col)
    )


def get_latest_values(feed: DataFrame, quantity: str, component_col: str) -> DataFrame:
    """Return the values of one quantity from their highest attempt, dropping those that are null.

    The result is partitioned by case and component, so a subsequent join with units or lines needs no further shuffle.
    """
    keys = [*HOUR_KEY, component_col]
    attempts = regrouped(
        filter_quantity(feed, quantity, component_col),
        ["case_id", component_col],
        "ts",
        "mw",
        "attempt",
        "written_at",
    )
    return (
        latest_attempts(attempts, keys).filter("mw IS NOT NULL").selectExpr(*keys, "mw")
    )


def unit_routes(units: DataFrame) -> DataFrame:
    """Return one row per unit and schedulable quantity, mapped to its result ``variable``."""
    quantities_sql = (
        "if(kind = 'storage', array('charge', 'discharge'), array('output'))"
    )
    return (
        units.filter("kind NOT IN ('must_run', 'load')")
        .selectExpr(
            "*", "resource AS component", f"explode({quantities_sql}) AS quantity"
        )
        .selectExpr(
            "*",
            "CASE kind WHEN 'storage' THEN quantity WHEN 'vre' THEN 'renewable' ELSE 'thermal' END AS variable",
        )
    )


def routes(units: DataFrame, lines: DataFrame) -> DataFrame:
    """Union ``unit_routes`` with one flow route per line. Each row keeps the attributes of its unit or line."""
    line_routes = lines.selectExpr(
        "*", "line_name AS component", "'flow' AS quantity", "'flow' AS variable"
    )
    return unit_routes(units).unionByName(line_routes, allowMissingColumns=True)


def split_results(schedule: DataFrame, known_routes: DataFrame) -> DataFrame:
    """Look up each value's result variable in ``known_routes``, defaulting to ``unmatched``."""
    return schedule.join(known_routes, ROUTE_KEY, "left").selectExpr(
        *SCHEDULE_VALUE_KEY,
        "coalesce(variable, 'unmatched') AS variable",
        "kind",
        "zone_no",
        "mw",
    )


def yearly_energy(schedule: DataFrame, units: DataFrame) -> DataFrame:
    """Aggregate ``mwh`` and ``hours`` per unit, year and quantity, then join the unit attributes."""
    return (
        schedule.filter("quantity <> 'flow'")
        .groupBy(*CASE_YEAR_KEY, "component", "quantity")
        .agg(*exprs("sum(mw) AS mwh", "count(*) AS hours"))
        .join(hint_merge_join(unit_routes(units)), ROUTE_KEY)
    )


def curtailment(outputs: DataFrame, availability: DataFrame) -> DataFrame:
    """Compute hourly wind and solar curtailment. Dispatch above availability gives a negative value."""
    vre_availability = availability.filter("kind = 'vre' AND available_mw IS NOT NULL")
    combined = union_by_name(
        outputs.selectExpr(*UNIT_HOUR_KEY, "mw"),
        vre_availability.selectExpr(*UNIT_HOUR_KEY, "available_mw"),
    )
    return (
        regrouped(combined, UNIT_KEY, "ts", "mw", "available_mw")
        .groupBy(*UNIT_HOUR_KEY)
        .agg(
            *exprs(
                "max(available_mw) AS available_mw",
                "max(mw) AS mw",
                "max(available_mw IS NULL) AS scheduled",
            )
        )
        .filter("scheduled AND available_mw IS NOT NULL")
        .selectExpr(
            *UNIT_HOUR_KEY,
            "available_mw",
            "mw AS dispatched_mw",
            f"{snap_to_zero('available_mw - mw')} AS curtailed_mw",
        )
    )
