"""Resource adequacy metrics from case inputs: residual load, capacity credit, renewable droughts and firm capacity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridframe.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    FRAME_WHOLE_PARTITION,
    exprs,
    over,
)
from gridframe.functions.numeric import positive_part, safe_divide, snap_to_zero, total
from gridframe.keys import CASE_KEY, CASE_YEAR_KEY, HOUR_KEY, UNIT_KEY, ZONE_KEY
from gridframe.operators.sequences import group_consecutive_hours, rank_descending

PERCENTILE_LEVELS = (1, 5, 25, 50, 75, 95, 99)

# This accuracy bounds the quantile sketch's rank error at 0.05 percent of the value count.
_SKETCH_ACCURACY = 2000


def residual_load(inputs: DataFrame) -> DataFrame:
    """Compute each case's hourly demand minus the renewable availability in ``inputs``, summed over all zones."""
    return (
        inputs.groupBy(*HOUR_KEY)
        .agg(
            *exprs(
                "sum(demand_mw) AS demand_mw",
                f"{total('available_mw')} AS renewable_mw",
            )
        )
        .filter("demand_mw IS NOT NULL")
        .selectExpr("*", "round(demand_mw - renewable_mw, 6) AS residual_mw")
    )


def duration_curve(residual: DataFrame) -> DataFrame:
    """Rank each case's hours by residual load across all years, and add the ramp from the previous hour."""
    time_window = over(CASE_YEAR_KEY, "ts")
    previous_residual = f"if(ts - lag(ts) {time_window} = INTERVAL 1 HOUR, lag(residual_mw) {time_window}, NULL)"
    return _rank_by_residual_load(residual).selectExpr(
        *HOUR_KEY,
        "demand_mw",
        "renewable_mw",
        "residual_mw",
        "place AS duration_rank",
        "place / group_size AS exceedance",
        f"round(residual_mw - {previous_residual}, 6) AS ramp_mw",
    )


def residual_quantiles(
    residual: DataFrame, levels: Sequence[int] = PERCENTILE_LEVELS
) -> DataFrame:
    """Approximate each case's residual load percentiles with a mergeable sketch, which avoids sorting its hours."""
    levels_array = f"array({', '.join(map(str, levels))})"
    probabilities = ", ".join(f"{level}D / 100" for level in levels)
    percentiles_expr = (
        f"percentile_approx(residual_mw, array({probabilities}), {_SKETCH_ACCURACY})"
    )
    return (
        residual.groupBy("case_id")
        .agg(*exprs("count(*) AS hour_count", f"{percentiles_expr} AS points"))
        .selectExpr("*", "posexplode(points) AS (position, residual_mw)")
        .selectExpr(
            "case_id",
            f"{levels_array}[position] AS percent_level",
            "hour_count",
            "residual_mw",
        )
    )


def capacity_credit(
    availability: DataFrame, residual: DataFrame, peak_divisor: int = 20
) -> DataFrame:
    """Compute each unit's mean capacity factor in peak hours and in all hours.

    Peak hours are the top ``1 / peak_divisor`` of the case's hours by residual load.
    """
    peak_hours = (
        _rank_by_residual_load(residual)
        .filter(f"(place - 1) * {peak_divisor} < group_size")
        .selectExpr(*HOUR_KEY, "true AS is_peak")
    )
    return (
        availability.filter("cf IS NOT NULL")
        .join(peak_hours, HOUR_KEY, "left")
        .groupBy(*UNIT_KEY, "kind")
        .agg(
            *exprs(
                "count(is_peak) AS peak_hours",
                "avg(cf) FILTER (WHERE is_peak) AS peak_cf",
                "avg(cf) AS mean_cf",
                "avg(cf) FILTER (WHERE is_peak) * max(capacity_mw) AS credit_mw",
            )
        )
        .filter("peak_hours > 0")
    )


def renewable_droughts(
    availability: DataFrame, cf_threshold: float = 0.15, min_hours: int = 6
) -> DataFrame:
    """Find periods of at least ``min_hours`` with the wind and solar fleet's capacity factor below ``cf_threshold``."""
    low_output_hours = (
        availability.filter(
            "kind = 'vre' AND available_mw IS NOT NULL AND capacity_mw > 0"
        )
        .groupBy(*HOUR_KEY)
        .agg(*exprs("sum(available_mw) / sum(capacity_mw) AS factor"))
        .filter(f"round(factor, 9) < {cf_threshold}D")
    )
    periods = group_consecutive_hours(
        low_output_hours,
        CASE_YEAR_KEY,
        "avg(factor) AS mean_cf",
        "min(factor) AS min_cf",
    )
    return periods.filter(f"hour_count >= {min_hours}").drop("stretch_no")


def factor_quantiles(availability: DataFrame) -> DataFrame:
    """Approximate capacity factor quantiles by kind, prime mover and hour of day, across all cases."""
    return (
        availability.filter("cf IS NOT NULL")
        .selectExpr(
            "kind",
            "coalesce(prime_mover, 'unknown') AS prime_mover",
            "hour(ts) AS hour_of_day",
            "cf",
        )
        .groupBy("kind", "prime_mover", "hour_of_day")
        .agg(
            *exprs(
                "count(*) AS value_count",
                "avg(cf) AS mean_cf",
                f"percentile_approx(cf, array(0.1D, 0.5D, 0.9D), {_SKETCH_ACCURACY}) AS points",
            )
        )
        .selectExpr(
            "* EXCEPT (points)",
            "points[0] AS cf_p10",
            "points[1] AS cf_p50",
            "points[2] AS cf_p90",
        )
    )


def firm_capacity_need(margins: DataFrame, allowed_share: float = 0.001) -> DataFrame:
    """Compute the minimum firm capacity that limits each zone's unserved energy to ``allowed_share`` of its demand."""
    allowance_expr = positive_part(f"{allowed_share}D * basis_mwh")
    return _min_required_relief(
        margins, ZONE_KEY, "shortfall_mw", "demand_mw", allowance_expr
    ).selectExpr(
        *ZONE_KEY,
        f"{snap_to_zero('deficit_mwh')} AS nse_mwh",
        f"{snap_to_zero(allowance_expr)} AS allowed_mwh",
        "relief_mw AS firm_mw",
    )


def firm_equivalent(offers: DataFrame) -> DataFrame:
    """Compute the firm capacity that could replace each wind or solar unit without increasing unserved energy.

    ``offers`` contains each unit's hourly offer and its zone's margin.
    """
    unit_columns = [*UNIT_KEY, "zone_no", "capacity_mw"]
    shortfall_without_unit = positive_part("offer_mw - margin_mw")
    return _min_required_relief(
        offers.filter("kind = 'vre'"),
        unit_columns,
        shortfall_without_unit,
        "shortfall_mw",
        "basis_mwh",
    ).selectExpr(
        *unit_columns,
        "basis_mwh AS base_nse_mwh",
        "relief_mw AS equivalent_mw",
        f"{safe_divide('relief_mw', 'capacity_mw')} AS credit_share",
    )


def _rank_by_residual_load(residual: DataFrame) -> DataFrame:
    return rank_descending(residual, CASE_KEY, "residual_mw", "weather_year, ts")


def _min_required_relief(
    hourly_df: DataFrame,
    keys: Sequence[str],
    deficit_expr: str,
    basis_expr: str,
    allowance_expr: str,
) -> DataFrame:
    """Find the minimum ``relief_mw`` x such that the hourly deficits, each reduced by x, sum to at most the allowance.

    The k largest deficits require x >= (their sum - allowance) / k. The result is the maximum of these lower bounds,
    so no iterative search is needed. Equal deficits are pre-aggregated before the shuffle, which collapses all
    zero-deficit hours into a single row. A window partition therefore holds one row per shortfall hour of one zone or
    unit. ``allowance_expr`` is a SQL expression over ``basis_mwh``, the group's sum of ``basis_expr``.
    """
    cumulative_window = over(keys, "deficit DESC", FRAME_THROUGH_CURRENT_ROW)
    return (
        hourly_df.selectExpr(
            *keys, f"{deficit_expr} AS deficit", f"{basis_expr} AS basis"
        )
        .groupBy(*keys, "deficit")
        .agg(*exprs("count(*) AS hours", "sum(basis) AS basis"))
        .selectExpr(
            *keys,
            f"sum(deficit * hours) {cumulative_window} AS top_mwh",
            f"sum(hours) {cumulative_window} AS top_hours",
            f"sum(basis) {over(keys, 'deficit DESC', FRAME_WHOLE_PARTITION)} AS basis_mwh",
        )
        .groupBy(*keys)
        .agg(
            *exprs(
                "max(top_mwh) AS deficit_mwh",
                "max(basis_mwh) AS basis_mwh",
                f"{snap_to_zero(positive_part(f'max((top_mwh - {allowance_expr}) / top_hours)'))} AS relief_mw",
            )
        )
    )
