"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Spark computes each group's total size and a histogram of those sizes. The packing is planned on the histogram and
joined back to the rows. Sizes are rounded up to ``precision_bits`` significant bits, so the histogram always has fewer
than ``32 * 2 ** precision_bits`` entries and no shard exceeds its planned size.
"""

import math
from bisect import insort
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from gridframe.llm.best_fit import BinPlan, size_histogram
from gridframe.llm.frames import (
    salted_left_join,
    numbered,
    checkpoint_to_parquet,
    unpack_row_struct,
    pack_row_struct,
)

_CAPACITY_TOLERANCE = 1e-4


def shard_by_capacity(
    df: DataFrame,
    group_col: str,
    size_col: str,
    order_cols: Sequence[str],
    capacity: int,
    precision_bits: int = 11,
) -> DataFrame:
    """Pack ``df`` into few shards of ``capacity``, adding ``shard`` and ``slot`` (consecutive from 0 in each shard).

    Rows with the same ``group_col`` value, including null, share a shard. A null or negative ``size_col`` counts as 0,
    and each group's size is at least 1. A group that exceeds the capacity gets its own shard. All rows are returned,
    including duplicates, and slots are ordered by ``order_cols``. Ties in size are broken by a hash of the group key.
    Other columns pass through; existing ``shard`` and ``slot`` columns are replaced. Empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return _assign_shards(
        df,
        group_col,
        size_col,
        order_cols,
        precision_bits,
        BinPlan(capacity).best_fit_decreasing,
    )


def shard_evenly(
    df: DataFrame,
    group_col: str,
    size_col: str,
    order_cols: Sequence[str],
    shard_count: int,
    precision_bits: int = 11,
) -> DataFrame:
    """Shard like ``shard_by_capacity``, using roughly the smallest capacity that fits ``df`` in ``shard_count`` shards.

    Best fit fills some shards to capacity and may leave others empty, so the plan is then passed to
    ``rebalance_plan``. A shard stays empty only if there are fewer groups than shards.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be positive")

    def build_plan(histogram: dict[int, int]) -> BinPlan:
        return rebalance_plan(
            find_min_capacity_plan(histogram, shard_count), shard_count
        )

    return _assign_shards(
        df, group_col, size_col, order_cols, precision_bits, build_plan
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows with ``shard`` and ``slot`` columns to ``path`` as Parquet, partitioned into ``shard=<n>`` directories.

    Reading a shard's files in name order yields its rows in slot order. Each task writes a range of slots, so large
    shards are written in parallel. Fails if ``path`` already exists. Empty input creates no partition directories.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path, mode="errorifexists")


def find_min_capacity_plan(histogram: dict[int, int], bin_count: int) -> BinPlan:
    """Find a near-minimal-capacity plan for ``bin_count`` bins by exponential then binary search from the mean load."""

    def try_capacity(capacity: int) -> BinPlan | None:
        plan = BinPlan(capacity).best_fit_decreasing(histogram)
        return plan if plan.bin_count <= bin_count else None

    lower_bound = _balanced_bin_load(histogram, bin_count) - 1
    step = tolerance = max(1, int(lower_bound * _CAPACITY_TOLERANCE))
    while not (best_plan := try_capacity(lower_bound + step)):
        lower_bound, step = lower_bound + step, 2 * step
    while best_plan.capacity - lower_bound > tolerance:
        midpoint = (best_plan.capacity + lower_bound) // 2
        if plan := try_capacity(midpoint):
            best_plan = plan
        else:
            lower_bound = midpoint
    return best_plan


def rebalance_plan(plan: BinPlan, bin_count: int) -> BinPlan:
    """Rebalance ``plan`` over ``bin_count`` bins, moving items from the fullest to the emptiest while the gap narrows.

    In the result, no bin holds an item smaller than the difference between its load and the minimum load.
    """
    bins = plan.contents() + [Counter() for _ in range(bin_count - plan.bin_count)]
    sorted_loads = sorted(
        (sum(size * count for size, count in size_counts.items()), bin_id)
        for bin_id, size_counts in enumerate(bins)
    )
    while len(sorted_loads) > 1:
        (min_load, target_bin), (max_load, source_bin) = (
            sorted_loads[0],
            sorted_loads.pop(),
        )
        gap = max_load - min_load
        moves = [
            (size, min(max(gap // (2 * size), 1), count))
            for size, count in bins[source_bin].items()
            if size < gap
        ]
        if moves:
            size, count = min(moves, key=lambda move: abs(gap - 2 * math.prod(move)))
            bins[source_bin] -= {size: count}
            bins[target_bin] += {size: count}
            del sorted_loads[0]
            insort(sorted_loads, (min_load + size * count, target_bin))
            insort(sorted_loads, (max_load - size * count, source_bin))
    return BinPlan.of_contents(plan.capacity, bins)


def _balanced_bin_load(histogram: dict[int, int], bin_count: int) -> int:
    """Return the mean load of the remaining bins after giving each item larger than that mean its own bin."""
    total = sum(size * count for size, count in histogram.items())
    for size in sorted(histogram, reverse=True):
        if size * bin_count <= total:
            break
        total = total - size * histogram[size]
        bin_count = bin_count - histogram[size]
    return max(1, math.ceil(total / bin_count))


def _assign_shards(
    df: DataFrame,
    group_col: str,
    size_col: str,
    order_cols: Sequence[str],
    precision_bits: int,
    build_plan: Callable[[dict[int, int]], BinPlan],
) -> DataFrame:
    keyed_df = checkpoint_to_parquet(pack_row_struct(df)).withColumn(
        "group", struct(col("row")[group_col].alias("name"))
    )
    group_size = greatest(F.sum(greatest(col("row")[size_col], lit(0))), lit(1)).cast(
        "long"
    )
    dropped_bits = f"greatest(length(bin(total)) - {precision_bits}, 0)"
    group_sizes_df = checkpoint_to_parquet(
        keyed_df.groupBy("group")
        .agg(group_size.alias("total"), F.count("*").alias("rows"))
        .selectExpr(
            "group",
            "rows",
            f"shiftleft(shiftright(total - 1, {dropped_bits}) + 1, {dropped_bits}) AS planned",
        )
    )
    plan = build_plan(size_histogram(group_sizes_df, col("planned")))
    assignments_df = checkpoint_to_parquet(
        plan.assign(group_sizes_df, col("planned"), ["group"]).selectExpr(
            "row.group", "row.rows", "int(bin) bin"
        )
    )
    joined_df = salted_left_join(
        keyed_df,
        assignments_df,
        "group",
        "rows",
        struct(*(col("row")[name] for name in order_cols)),
    )
    return unpack_row_struct(
        numbered(
            checkpoint_to_parquet(unpack_row_struct(joined_df, shard=col("bin"))),
            col("shard"),
            order_cols,
        ),
        slot=col("number"),
    )
