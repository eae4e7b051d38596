"""Generate synthetic weather years from a case's historical ones.

Each series is decomposed into a seasonal daily cycle and an anomaly. A synthetic block of days combines the anomalies
of two historical donor blocks from the same season with weights cos(a) and sin(a). All series of a case use the same
donors and weights, which preserves the means, the variances, the correlations between demand, wind, solar and hydro,
and the autocorrelation within a block. Unlike plain resampling, this also yields unobserved combinations and extremes.

Anomalies around a cycle fitted to n days understate the true variance by 1/n, and have none if there is only one day.
The missing variance is added back as noise with a typical spread, so even a short history yields distinct years.
"""

from pyspark.sql import DataFrame

from gridframe.functions.calendar import HOURS_PER_DAY, hour_to_timestamp
from gridframe.functions.expressions import exprs, sql_literal, over
from gridframe.keys import CASE_KEY, CASE_YEAR_KEY, HOUR_KEY, UNIT_KEY, ZONE_HOUR_KEY
from gridframe.operators.bundles import regrouped
from gridframe.operators.dispatch import supply_margin, union_with_demand
from gridframe.operators.joins import hint_merge_join
from gridframe.operators.timeseries import available_power
from gridframe.workspace import materialize, portioned

# Typical standard deviation of a day's level from its seasonal mean, as a fraction of that mean.
DEMAND_SPREAD = 0.05
WEATHER_SPREAD = 0.2

_SERIES_KEY = ["case_id", "kind", "series"]
_SEASON_KEY = [*_SERIES_KEY, "season"]
_BLOCK_KEY = [*CASE_YEAR_KEY, "block"]


def generate_synthetic_years(
    loads_df: DataFrame,
    factors_df: DataFrame,
    draws: int = 3,
    block_days: int = 3,
    season_blocks: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Generate ``draws`` years per case, with one ``value`` (MW or capacity factor) per ``draw_no``, ``hour_no`` and series.

    Every series covers every hour for which its case has demand. ``sample_days`` is the number of historical days a
    value is based on; when it is small, the spread is mostly assumed. Random numbers are derived by hashing the seed
    and the block, so the output is deterministic on any cluster.
    """
    block_hours = block_days * HOURS_PER_DAY
    index_cols = [
        *CASE_YEAR_KEY,
        "zone_no",
        f"hour_no div {block_hours} AS block",
        f"hour_no % {block_hours} AS hour",
    ]
    demand_df = loads_df.selectExpr(
        *index_cols, "'demand' AS kind", "load_name AS series", "demand_mw AS value"
    )
    weather_df = factors_df.selectExpr(
        *index_cols, "kind", "resource AS series", "coalesce(cf, 0D) AS value"
    )
    observed_df = materialize(
        demand_df.filter("value IS NOT NULL")
        .unionByName(weather_df)
        .groupBy(*_SERIES_KEY, "zone_no", "weather_year", "block")
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(hour, value))) AS by_hour",
                "avg(value) AS level",
            )
        )
    )
    blocks = observed_df.filter("kind = 'demand'").groupBy(*_BLOCK_KEY)
    blocks = materialize(
        blocks.agg(*exprs("max(array_max(map_keys(by_hour))) + 1 AS hours"))
    )
    noise_expr = f"({_seeded_uniform(seed, 'kind')} - 0.5) * sqrt(12) * if(kind = 'demand', {DEMAND_SPREAD}, {WEATHER_SPREAD})"
    donor_assignments = _sample_donor_blocks(
        blocks, draws, season_blocks, seed
    ).groupBy(*_BLOCK_KEY)
    donor_assignments = donor_assignments.agg(
        *exprs(
            "collect_list(struct(draw_no, target_block, target_hours, weight)) AS uses"
        )
    )
    return (
        _build_history(
            observed_df,
            blocks.join(donor_assignments, _BLOCK_KEY, "left"),
            season_blocks,
            draws,
        )
        .selectExpr("* EXCEPT (uses)", "inline(uses)")
        .filter("hour < target_hours")
        .groupBy(*_SEASON_KEY, "draw_no", "target_block", "hour", "zone_no")
        .agg(
            *exprs(
                "max(normal) AS normal",
                "sum(weight * (value - normal)) AS anomaly",
                "max(days) AS sample_days",
            )
        )
        .selectExpr(
            "*",
            f"greatest(0D, normal * (1 + {noise_expr} / sqrt(greatest(sample_days, 1))) + anomaly) AS drawn",
        )
        .selectExpr(
            "case_id",
            "draw_no",
            f"target_block * {block_hours} + hour AS hour_no",
            "kind",
            "series",
            "zone_no",
            "if(kind = 'demand', drawn, least(1D, drawn)) AS value",
            "sample_days",
        )
    )


def compute_synthetic_shortfalls(
    synthetic_df: DataFrame, resources_df: DataFrame
) -> DataFrame:
    """Return the number of hours with a shortfall in any zone, and the unserved energy, per case and synthetic year.

    Transmission and storage are ignored, as in the screening of historical years, so the results are comparable.
    """
    hourly_df = synthetic_df.selectExpr(
        "*", "draw_no AS weather_year", f"{hour_to_timestamp('2001', 'hour_no')} AS ts"
    )
    loads_df = hourly_df.filter("kind = 'demand'").selectExpr(
        *ZONE_HOUR_KEY, "value AS demand_mw"
    )
    factors_df = hourly_df.filter("kind <> 'demand'").selectExpr(
        *HOUR_KEY, "series AS resource", "value AS cf"
    )
    factors_df = regrouped(factors_df, UNIT_KEY, "ts", "cf")
    return (
        supply_margin(
            union_with_demand(
                loads_df,
                available_power(
                    factors_df.join(hint_merge_join(resources_df), UNIT_KEY)
                ),
            ),
            resources_df,
        )
        .groupBy(*HOUR_KEY)
        .agg(*exprs("sum(shortfall_mw) AS mw"))
        .groupBy(*CASE_YEAR_KEY)
        .agg(
            *exprs(
                "count(*) AS hour_count",
                "count_if(mw > 0) AS short_hours",
                "sum(mw) AS nse_mwh",
            )
        )
        .withColumnRenamed("weather_year", "draw_no")
    )


def _build_history(
    observed_df: DataFrame, blocks_df: DataFrame, season_blocks: int, draws: int
) -> DataFrame:
    """Return every hour of every series with its ``value`` and its ``normal``, the seasonal mean for that hour of day.

    Null capacity factors have already been set to zero, as in the screening of historical years. A missing hour is
    imputed with its ``normal``, which falls back to the series' mean level if that hour of day has no observations.

    Whole blocks, along with their donor assignments (``uses``), are partitioned by series and season. Donors come from
    the same season as their target, so hourly rows need no shuffle downstream.
    """
    series_cols = [*_SERIES_KEY, "zone_no"]
    cycle_window = over([*_SEASON_KEY, f"hour % {HOURS_PER_DAY}"])
    return (
        observed_df.groupBy(*series_cols)
        .agg(*exprs("round(avg(level), 9) AS mean_level"))
        .join(blocks_df, CASE_KEY)
        .join(
            observed_df.hint("merge"), [*series_cols, "weather_year", "block"], "left"
        )
        .selectExpr("*", f"block div {season_blocks} AS season")
        .transform(portioned, *_SEASON_KEY, growth=draws)
        .selectExpr("*", "explode(sequence(0, hours - 1)) AS hour")
        .selectExpr(
            *series_cols,
            "season",
            "uses",
            "hour",
            "mean_level",
            "try_element_at(by_hour, hour) AS real",
        )
        .selectExpr(
            "*",
            f"coalesce(avg(real) {cycle_window}, mean_level) AS normal",
            f"count(real) {cycle_window} AS days",
        )
        .selectExpr("*", "coalesce(real, normal) AS value")
    )


def _seeded_uniform(seed: int, salt_expr: str) -> str:
    return f"pmod(xxhash64({seed}, case_id, draw_no, target_block, {salt_expr}), 1000000) / 1e6"


def _sample_donor_blocks(
    blocks_df: DataFrame, draws: int, season_blocks: int, seed: int
) -> DataFrame:
    """For each draw and target block, sample two weighted historical blocks of the same season and sufficient length."""

    def build_donor_expr(salt: str, weight_func: str) -> str:
        angle_expr = f"({_seeded_uniform(seed, sql_literal('angle'))} - 0.5) * pi() / 2"
        return f"fitting[int({_seeded_uniform(seed, sql_literal(salt))} * size(fitting))], {weight_func}({angle_expr})"

    return (
        blocks_df.selectExpr("*", f"block div {season_blocks} AS season")
        .groupBy("case_id", "season")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(weather_year, block, hours))) AS pool"
            )
        )
        .selectExpr("*", "explode(array_distinct(pool.block)) AS target_block")
        .selectExpr(
            "*",
            "array_max(filter(pool, real -> real.block = target_block).hours) AS target_hours",
        )
        .selectExpr("*", "filter(pool, real -> real.hours >= target_hours) AS fitting")
        .selectExpr("*", f"explode(sequence(1, {draws})) AS draw_no")
        .selectExpr(
            "*",
            f"stack(2, {build_donor_expr('main', 'cos')}, {build_donor_expr('second', 'sin')}) AS (donor, weight)",
        )
        .selectExpr(
            "case_id",
            "donor.weather_year",
            "donor.block",
            "draw_no",
            "target_block",
            "target_hours",
            "weight",
        )
    )
