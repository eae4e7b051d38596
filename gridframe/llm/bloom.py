"""Blocked Bloom filter (Putze, Sanders and Singler, 2007) that stores all bits for a key in one cache line."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, transform, xxhash64

from gridframe.llm.arrays import flatten_lists, to_list_array, mix64, column_to_numpy

BLOOM_FILTER_BYTES = 64 << 20

# Each key sets one bit in every word of its block. At 32 keys per block, the false positive rate is about 0.1%.
_WORD_COLUMNS = [f"word{i}" for i in range(8)]
_KEYS_PER_BLOCK = 32


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Bloom filter stored in ``blocks``, a broadcast matrix of 64-bit words with one row per block."""

    blocks: Broadcast

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_col: str,
        num_keys: int,
        max_bytes: int = BLOOM_FILTER_BYTES,
    ) -> "BlockedBloomFilter":
        """Build a filter on the executors from ``key_col``, sized for about ``num_keys`` values.

        The size is capped at ``max_bytes``. Past that the false positive rate rises, but there are no false negatives.
        """
        block_count = max(
            1,
            min(
                math.ceil(num_keys / _KEYS_PER_BLOCK),
                max_bytes // (8 * len(_WORD_COLUMNS)),
            ),
        )

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_ids, masks = _bit_positions(
                    column_to_numpy(batch["hash"]), block_count
                )
                yield pa.record_batch([block_ids, *masks.T], ["block", *_WORD_COLUMNS])

        schema = ", ".join(f"{name} long" for name in ["block", *_WORD_COLUMNS])
        masks_df = df.select(xxhash64(key_col).alias("hash")).mapInArrow(
            compute_masks, schema
        )
        block_table = (
            masks_df.groupBy("block")
            .agg(*(bit_or(word).alias(word) for word in _WORD_COLUMNS))
            .toArrow()
        )
        blocks = np.zeros((block_count, len(_WORD_COLUMNS)), np.int64)
        blocks[column_to_numpy(block_table["block"])] = np.column_stack(
            [column_to_numpy(block_table[word]) for word in _WORD_COLUMNS]
        )
        return cls(df.sparkSession.sparkContext.broadcast(blocks))

    def passes(self, keys: Column | str) -> Column:
        """Return a boolean array indicating whether each key in the ``keys`` array might be in the filter."""
        blocks = self.blocks

        @arrow_udf("array<boolean>")
        def might_contain(hash_lists: pa.Array) -> pa.Array:
            hashes, offsets = flatten_lists(hash_lists)
            block_ids, masks = _bit_positions(hashes, len(blocks.value))
            return to_list_array(
                (blocks.value[block_ids] & masks == masks).all(axis=1), offsets
            )

        return might_contain(transform(keys, lambda key: xxhash64(key)))


def _bit_positions(
    hashes: np.ndarray, block_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index of each hash and its single-bit mask for every word in that block."""
    bit_indices = (
        mix64(hashes.view(np.uint64)).view(np.int64)[:, None]
        >> 6 * np.arange(len(_WORD_COLUMNS))
        & 63
    )
    return hashes % block_count, 1 << bit_indices
