"""Row-order operators for list files, which have one row per zone, line or unit of a case."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridframe.functions.expressions import FRAME_BEFORE_CURRENT_ROW, exprs, over
from gridframe.keys import CASE_KEY


def keep_leading_rows(
    df: DataFrame,
    marker_col: str,
    file_key: Sequence[str] = CASE_KEY,
    block_rows: int = 65536,
) -> DataFrame:
    """Keep the first n rows of each file, where n is its number of non-null ``marker_col`` values.

    This lets lists of different lengths share a file and drops trailing blank lines. A blank row within a list is kept
    and displaces the last populated row, which validation reports as a gap.

    Each block's row limit is derived from per-block counts, so no task has to sort an entire file.
    """
    block_key = [*file_key, "block"]
    with_block = df.selectExpr("*", f"floor(row_idx / {block_rows}) AS block")
    preceding_count_sql = (
        f"coalesce(sum(held) {over(file_key, 'block', FRAME_BEFORE_CURRENT_ROW)}, 0)"
    )
    block_limits = (
        with_block.groupBy(*block_key)
        .agg(*exprs("count(*) AS held", f"count({marker_col}) AS marked"))
        .selectExpr(
            *block_key, f"sum(marked) {over(file_key)} - {preceding_count_sql} AS quota"
        )
    )
    ranked = with_block.join(block_limits, block_key).selectExpr(
        "*", f"row_number() {over(block_key, 'row_idx')} AS place"
    )
    return ranked.filter("place <= quota").select(*df.columns)


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row. Spark applies the limit both before and after the shuffle."""
    return (
        df.selectExpr("*", f"row_number() {over(keys, order_by)} AS place")
        .filter("place = 1")
        .drop("place")
    )
