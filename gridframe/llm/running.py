"""Running totals over arbitrarily large groups, without sorting an entire group in one task."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from gridframe.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    FRAME_WHOLE_PARTITION,
    exprs,
    over,
)
from gridframe.llm.frames import checkpoint_to_parquet

BLOCK_ROWS = 1 << 16

_MAX_BLOCKS = 100_000


def assign_ordered_blocks(
    df: DataFrame, group_col: str, order_cols: list[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add a ``block`` id that increases with ``order_cols`` within each group.

    ``df`` must be materialized and ``group_col`` must be non-null. Groups with more than ``block_rows`` rows are
    range-partitioned on the full sort key plus a tiebreaker, so blocks have about that size regardless of skew or
    ties. The block size grows as needed to stay within 100,000 blocks, which also bounds the number of broadcast keys.
    """
    block_rows = max(block_rows, math.ceil(df.count() / _MAX_BLOCKS))
    large_group_sizes = (
        df.groupBy(group_col).count().filter(col("count") > block_rows).toArrow()
    )
    if not large_group_sizes.num_rows:
        return df.withColumn("block", lit(0))
    large_keys_df = broadcast(
        df.sparkSession.createDataFrame(large_group_sizes.select([group_col]))
    )
    block_count = math.ceil(large_group_sizes["count"].to_numpy().sum() / block_rows)
    large_groups_df = df.join(large_keys_df, group_col, "left_semi").withColumn(
        "block", monotonically_increasing_id()
    )
    partitioned_df = large_groups_df.repartitionByRange(
        block_count, group_col, *order_cols, "block"
    )
    # Range boundaries are sampled and can change on recomputation, so checkpoint before using the block ids.
    blocks_df = checkpoint_to_parquet(
        partitioned_df.withColumn("block", spark_partition_id())
    )
    return (
        df.join(large_keys_df, group_col, "left_anti")
        .withColumn("block", lit(0))
        .unionByName(blocks_df)
    )


def add_running_totals(
    df: DataFrame,
    group_col: str,
    order_cols: list[str],
    agg_func: str,
    **value_exprs: str,
) -> DataFrame:
    """Add each expression's running ``sum`` or ``bit_xor`` per group, and its group total as ``final_<name>``.

    Each ``block`` is scanned independently, starting from the total of the preceding blocks. ``df`` is read twice.
    """
    block_keys = [group_col, "block"]
    preceding_window, group_window = (
        over([group_col], "block", frame)
        for frame in (FRAME_BEFORE_CURRENT_ROW, FRAME_WHOLE_PARTITION)
    )
    block_totals_df = df.groupBy(*block_keys).agg(
        *exprs(
            *(f"{agg_func}({value}) AS {name}" for name, value in value_exprs.items())
        )
    )
    block_offsets_df = block_totals_df.selectExpr(
        *block_keys,
        *(
            f"coalesce({agg_func}({name}) {preceding_window}, 0) AS start_{name}"
            for name in value_exprs
        ),
        *(f"{agg_func}({name}) {group_window} AS final_{name}" for name in value_exprs),
    )
    running_window = over(block_keys, ", ".join(order_cols), FRAME_THROUGH_CURRENT_ROW)
    combine_op = {"sum": "+", "bit_xor": "^"}[agg_func]
    return df.join(block_offsets_df.hint("merge"), block_keys).selectExpr(
        "*",
        *(
            f"start_{name} {combine_op} {agg_func}({value}) {running_window} AS {name}"
            for name, value in value_exprs.items()
        ),
    )
