"""Order-dependent operators: gaps-and-islands grouping of hours, and ranking within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridframe.functions.calendar import HOURS_PER_DAY
from gridframe.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    over,
)

# Number of log-scale bands per factor of e, which makes each band about 3% wide.
_BANDS_PER_LOG_UNIT = 32


def group_consecutive_hours(
    df: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Group rows into consecutive sequences in which each ``ts`` is at most one hour after the previous one.

    Returns ``stretch_no`` (1-based, in time order), ``start_ts``, ``end_ts``, ``hour_count`` and the ``aggregates``.
    ``keys`` should identify a single weather year to bound the size of the window partition.
    """
    return (
        df.selectExpr(
            "*",
            f"coalesce(ts - lag(ts) {over(keys, 'ts')} > INTERVAL 1 HOUR, true) AS opens",
        )
        .selectExpr(
            "*",
            f"int(count_if(opens) {over(keys, 'ts', FRAME_THROUGH_CURRENT_ROW)}) AS stretch_no",
        )
        .groupBy(*keys, "stretch_no")
        .agg(
            *exprs(
                "min(ts) AS start_ts",
                "max(ts) AS end_ts",
                "count(*) AS hour_count",
                *aggregates,
            )
        )
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreaker: str
) -> DataFrame:
    """Add the 1-based rank ``place`` (by ``value_col`` descending, then by ``tiebreaker``) and ``group_size``.

    To avoid sorting a whole group in one task, values are binned into narrow bands, ranked within each band, and offset
    by the row count of the higher bands. ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    band_keys = [*keys, "band"]
    banded = df.selectExpr("*", _log_band_sql(value_col))
    offsets = (
        banded.groupBy(*band_keys)
        .count()
        .selectExpr(
            *band_keys,
            f"coalesce(sum(count) {over(keys, 'band DESC', FRAME_BEFORE_CURRENT_ROW)}, 0) AS higher",
            f"sum(count) {over(keys)} AS group_size",
        )
    )
    return banded.join(offsets, band_keys).selectExpr(
        "* EXCEPT (band, higher)",
        f"higher + row_number() {over(band_keys, f'{value_col} DESC, {tiebreaker}')} AS place",
    )


def lower_medians(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact lower ``median`` and ``group_size`` from distinct values and their ``count``.

    Cumulative band counts locate the band containing the median, so only that band is sorted. ``counts`` is read twice.
    """
    band_keys = [*keys, "band"]
    banded = counts.selectExpr("*", _log_band_sql(value_col))
    contains_median = "2 * lower < group_size AND 2 * (lower + count) >= group_size"
    median_bands = (
        banded.groupBy(*band_keys)
        .agg(*exprs("sum(count) AS count"))
        .selectExpr(
            "*",
            f"coalesce(sum(count) {over(keys, 'band', FRAME_BEFORE_CURRENT_ROW)}, 0) AS lower",
            f"sum(count) {over(keys)} AS group_size",
        )
        .filter(contains_median)
        .selectExpr(*band_keys, "lower AS in_lower_bands", "group_size")
    )
    return (
        banded.join(median_bands, band_keys)
        .selectExpr(
            "*",
            f"in_lower_bands + coalesce(sum(count) {over(band_keys, value_col, FRAME_BEFORE_CURRENT_ROW)}, 0) AS lower",
        )
        .filter(contains_median)
        .selectExpr(*keys, f"{value_col} AS median", "group_size")
    )


def assign_overlapping_blocks(
    cells: DataFrame, overlap: int, block_size: int
) -> DataFrame:
    """Add ``block`` and ``is_own``, replicating rows within ``overlap`` of a block boundary into the adjacent block.

    A window partitioned by block then includes ``overlap`` rows on either side of every ``is_own`` row, so a long
    series can be processed by many tasks.
    """
    blocks_sql = f"sequence(floor((row_idx - {overlap}) / {block_size}), floor((row_idx + {overlap}) / {block_size}))"
    return cells.selectExpr("*", f"explode({blocks_sql}) AS block").selectExpr(
        "*", f"block = floor(row_idx / {block_size}) AS is_own"
    )


def aggregate_across_blocks(
    cells: DataFrame, keys: Sequence[str], earlier_expr: str, later_expr: str
) -> DataFrame:
    """Compute the max ``earlier_expr`` of preceding blocks and min ``later_expr`` of following ones, per key and block.

    Joining the result back on ``block`` propagates a row number, or a struct starting with one, over any distance.
    """
    return (
        cells.groupBy(*keys, "block")
        .agg(
            *exprs(
                f"max({earlier_expr}) AS own_last", f"min({later_expr}) AS own_first"
            )
        )
        .selectExpr(
            *keys,
            "block",
            f"max(own_last) {over(keys, 'block', FRAME_BEFORE_CURRENT_ROW)} AS earlier",
            f"min(own_first) {over(keys, 'block DESC', FRAME_BEFORE_CURRENT_ROW)} AS later",
        )
    )


def shift_sql(value_expr: str, offset: int, window: str) -> str:
    """Build SQL that leads ``value_expr`` by ``offset`` rows in a ``window`` ordered by ``row_idx``; null over gaps."""
    return f"if(lead(row_idx, {offset}) {window} = row_idx + {offset}, lead({value_expr}, {offset}) {window}, NULL)"


def collect_complete_days(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collect each key's values per ``day_date`` into a time-ordered ``profile``, keeping only days with all 24."""
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .selectExpr("*", "date(ts) AS day_date")
        .groupBy(*keys, "day_date")
        .agg(
            *exprs(
                f"sort_array(collect_list(struct(ts, {value_col} AS value))).value AS profile"
            )
        )
        .filter(f"size(profile) = {HOURS_PER_DAY}")
    )


def _log_band_sql(value_col: str) -> str:
    return f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BANDS_PER_LOG_UNIT}) AS band"
