"""Data quality profiling of the hourly input columns, for review before they are used in a study."""

from pyspark.sql import DataFrame

from gridframe.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    sql_literal,
    over,
)
from gridframe.keys import SERIES_KEY
from gridframe.sources.layout import TIME_INDEX_HEADER

_BLOCK_KEY = [*SERIES_KEY, "block"]


def profile_series(cells: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Profile each series: nulls, range, out-of-range values, largest step and longest constant non-zero run.

    Cells are sorted only within blocks of ``block_rows``. The block summaries are then merged, so a long series is
    distributed over many tasks.
    """
    block_window = over(SERIES_KEY, "block")
    return (
        _summarize_blocks(cells, block_rows)
        .selectExpr(
            "*",
            f"if(lag(last_row) {block_window} = first_row - 1, lag(last_value) {block_window}, NULL) AS before",
        )
        .selectExpr(
            "*",
            "coalesce(before = first_value AND first_value <> 0, false) AS continues",
        )
        .selectExpr(
            "*",
            "if(continues AND tail_start = first_row, NULL, tail_start) AS own_start",
        )
        .selectExpr(
            "*",
            f"max(own_start) {over(SERIES_KEY, 'block', FRAME_BEFORE_CURRENT_ROW)} AS carried_start",
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *exprs(
                "sum(cell_count) AS cell_count",
                "sum(cell_count - value_count) AS null_count",
                "min(min_value) AS min_value",
                "max(max_value) AS max_value",
                "try_divide(sum(value_sum), sum(value_count)) AS mean_value",
                "sum(out_of_range) AS out_of_range",
                "max(greatest(max_step, abs(first_value - before))) AS max_step",
                "max(greatest(longest_stuck, if(continues, head_end - carried_start + 1, 0))) AS longest_stuck",
            )
        )
    )


def _summarize_blocks(cells: DataFrame, block_rows: int) -> DataFrame:
    """Compute per-block statistics, including where the first constant run ends and where the last one starts."""
    row_window = over(_BLOCK_KEY, "row_idx")
    is_fraction = f"sheet IN ('variability', 'budget') AND series <> {sql_literal(TIME_INDEX_HEADER)}"
    return (
        cells.selectExpr("*", f"floor(row_idx / {block_rows}) AS block")
        .selectExpr(
            "*",
            f"if(lag(row_idx) {row_window} = row_idx - 1, lag(cell_value) {row_window}, NULL) AS before",
        )
        .selectExpr(
            "*",
            f"max(if(before = cell_value, NULL, row_idx)) {over(_BLOCK_KEY, 'row_idx', FRAME_THROUGH_CURRENT_ROW)} AS start",
            f"min(row_idx) {over(_BLOCK_KEY, 'row_idx', FRAME_THROUGH_CURRENT_ROW)} AS block_start",
        )
        .groupBy(*_BLOCK_KEY)
        .agg(
            *exprs(
                "count(*) AS cell_count",
                "count(cell_value) AS value_count",
                "min(cell_value) AS min_value",
                "max(cell_value) AS max_value",
                "sum(cell_value) AS value_sum",
                f"count_if(cell_value < 0 OR cell_value > 1 AND {is_fraction}) AS out_of_range",
                "max(abs(cell_value - before)) AS max_step",
                "max(if(cell_value <> 0, row_idx - start + 1, 0)) AS longest_stuck",
                "min(row_idx) AS first_row",
                "min_by(cell_value, row_idx) AS first_value",
                "max(if(start = block_start, row_idx, NULL)) AS head_end",
                "max(row_idx) AS last_row",
                "max_by(cell_value, row_idx) AS last_value",
                "max(start) AS tail_start",
            )
        )
    )
