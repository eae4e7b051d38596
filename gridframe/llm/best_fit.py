"""Best-fit bin packing, planned on a histogram of item sizes and applied with Spark.

Items of the same size are interchangeable, as are bins with the same contents. The plan therefore works with runs of
consecutive bins and item counts. Its length depends on the number of distinct sizes, not on the number of items: each
size splits at most two runs, and each placement at least halves the free space of the bins that it fills.
"""

from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from gridframe.llm.arrays import column_to_numpy, lengths_to_offsets
from gridframe.llm.balanced_tree import BalancedTree
from gridframe.llm.frames import numbered


class BinPlan:
    """An assignment of items to bins. An item is identified by its size and its rank among the items of that size."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.bin_count = 0
        self.placed: Counter[int] = Counter()
        self._placements: list[tuple[int, int, int, int, int, int]] = []
        self._runs = BalancedTree()

    @classmethod
    def of_contents(cls, capacity: int, bins: Sequence[Counter[int]]) -> "BinPlan":
        """Build a finished plan from each bin's item counts by size."""
        plan = cls(capacity)
        plan.bin_count = len(bins)
        for bin_index, size_counts in enumerate(bins):
            free_space = capacity
            for size, count in size_counts.items():
                free_space = plan._place(size, count, free_space, bin_index, 1)
        return plan

    def contents(self) -> list[Counter[int]]:
        """Return each bin's item counts by size."""
        bins = [Counter() for _ in range(self.bin_count)]
        for size, _, item_count, first_bin, per_bin, _ in self._placements:
            for size_counts in bins[first_bin : first_bin + item_count // per_bin]:
                size_counts[size] += per_bin
        return bins

    def open_bins(self, num_bins: int, sizes: Iterable[int]) -> None:
        """Add ``num_bins`` bins that each hold one item of every size in ``sizes``."""
        first_bin = self.bin_count
        free_space = self.capacity
        self.bin_count += num_bins
        for size in sizes:
            free_space = self._place(size, 1, free_space, first_bin, num_bins)
        self._offer(free_space, first_bin, num_bins)

    def best_fit(self, size: int, count: int) -> None:
        """Place ``count`` items in turn, each into the bin with the least free space that fits it.

        Ties go to the lowest bin index. An item that fits in no bin opens a new one, even if it exceeds the capacity.
        """
        while count:
            run = self._runs.take_ceiling((size,))
            free_space, first_bin, num_bins = run or (
                self.capacity,
                self.bin_count,
                count,
            )
            per_bin = min(max(free_space // size, 1), count)
            num_filled = min(num_bins, count // per_bin)
            if run:
                self._offer(free_space, first_bin + num_filled, num_bins - num_filled)
            else:
                self.bin_count += num_filled
            self._offer(
                self._place(size, per_bin, free_space, first_bin, num_filled),
                first_bin,
                num_filled,
            )
            count -= num_filled * per_bin

    def best_fit_decreasing(self, histogram: dict[int, int]) -> "BinPlan":
        """Pack all unplaced items of ``histogram`` with best fit, largest first."""
        for size in sorted(histogram, reverse=True):
            self.best_fit(size, histogram[size] - self.placed[size])
        return self

    def seating(self) -> tuple[np.ndarray, ...]:
        """Return the plan as the columnar lookup table used by ``assign_bin_slots``."""
        sizes, _, item_counts, first_bins, per_bin, offsets = (
            np.array(sorted(self._placements)).reshape(-1, 6).T.copy()
        )
        return sizes, lengths_to_offsets(item_counts), first_bins, per_bin, offsets

    def assign(
        self, items_df: DataFrame, size: Column, order_by: Sequence[str]
    ) -> DataFrame:
        """Return each item as a ``row`` struct with its ``bin`` and ``offset``. ``order_by`` must uniquely identify items."""
        broadcast_lookup = items_df.sparkSession.sparkContext.broadcast(self.seating())

        @arrow_udf("bin long, offset long")
        def lookup_slots(item_sizes: pa.Array, item_ranks: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                assign_bin_slots(
                    broadcast_lookup.value,
                    column_to_numpy(item_sizes),
                    column_to_numpy(item_ranks),
                ),
                ["bin", "offset"],
            )

        return (
            numbered(items_df, size, order_by)
            .select("row", lookup_slots("key", "number").alias("seat"))
            .select("row", "seat.*")
        )

    def _place(
        self, size: int, per_bin: int, free_space: int, first_bin: int, num_bins: int
    ) -> int:
        self._placements.append(
            (
                size,
                self.placed[size],
                per_bin * num_bins,
                first_bin,
                per_bin,
                self.capacity - free_space,
            )
        )
        self.placed[size] += per_bin * num_bins
        return free_space - per_bin * size

    def _offer(self, free_space: int, first_bin: int, num_bins: int) -> None:
        if free_space > 0 and num_bins:
            self._runs.insert((free_space, first_bin, num_bins))


def assign_bin_slots(
    lookup_table: tuple[np.ndarray, ...], item_sizes: np.ndarray, item_ranks: np.ndarray
) -> list[np.ndarray]:
    """Return the bin and offset of each item, given its size and its zero-based rank among the items of that size."""
    sizes, cumulative_counts, first_bins, per_bin, offsets = lookup_table
    item_indices = cumulative_counts[np.searchsorted(sizes, item_sizes)] + item_ranks
    placement_indices = np.searchsorted(cumulative_counts, item_indices, "right") - 1
    relative_bins, slot_indices = np.divmod(
        item_indices - cumulative_counts[placement_indices], per_bin[placement_indices]
    )
    return [
        first_bins[placement_indices] + relative_bins,
        offsets[placement_indices] + slot_indices * sizes[placement_indices],
    ]


def size_histogram(items_df: DataFrame, size: Column) -> dict[int, int]:
    """Collect item counts by size to the driver. The caller must bound the number of distinct sizes."""
    return dict(items_df.groupBy(size.alias("size")).count().collect())
