"""Count-min sketch (Cormode and Muthukrishnan, 2005) for identifying keys that occur exactly once.

The sketch never underestimates a count, so an estimate of one guarantees that the key is unique. Higher counts need not
be distinguished, so counters effectively saturate at two and the final sketch stores one bit per counter.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from gridframe.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    column_to_numpy,
    is_run_start,
)

SKETCH_BYTES = 64 << 20

# With these settings, about 1% of unique keys are misreported as duplicates.
_SKETCH_DEPTH = 3
_COUNTERS_PER_KEY = 4

_STRIPE_COUNTERS = 1 << 21


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch with ``width`` counters per row. The ``above_one`` bitmap marks the counters that exceed one."""

    width: int
    above_one: Broadcast

    @classmethod
    def of(
        cls, df: DataFrame, key_col: str, max_bytes: int = SKETCH_BYTES
    ) -> "CountMinSketch":
        """Build a sketch from the fingerprints in ``key_col``. ``df`` should already be materialised.

        The size scales with the row count up to ``max_bytes``. Past that fewer unique keys are identified, but a
        duplicate is never reported as unique. Each stripe of counters is aggregated separately and receives at most two
        increments per counter from each batch.
        """
        width = max(
            1, min(_COUNTERS_PER_KEY * df.count(), 8 * max_bytes // _SKETCH_DEPTH)
        )
        stripe_size = min(_STRIPE_COUNTERS, 8 * math.ceil(_SKETCH_DEPTH * width / 8))

        def emit_increments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counter_ids, counts = np.unique(
                    _counter_indices(batch[key_col], width), return_counts=True
                )
                stripe_ids, positions = np.divmod(
                    np.repeat(counter_ids, np.minimum(counts, 2)), stripe_size
                )
                starts = np.flatnonzero(is_run_start(stripe_ids))
                packed_positions = to_binary_array(
                    positions.astype(np.uint32), np.append(starts, len(positions))
                )
                yield pa.record_batch(
                    {"stripe": stripe_ids[starts], "places": packed_positions}
                )

        def aggregate_stripe(
            stripe_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(stripe_size, np.int64)
            for batch in batches:
                np.add.at(counts, flatten_bytes(batch["places"])[0].view(np.uint32), 1)
            yield pa.record_batch(
                {
                    "stripe": stripe_key,
                    "bits": [np.packbits(counts > 1, bitorder="little").tobytes()],
                }
            )

        increments_df = df.select(key_col).mapInArrow(
            emit_increments, "stripe long, places binary"
        )
        stripe_table = (
            increments_df.groupBy("stripe")
            .applyInArrow(aggregate_stripe, "stripe long, bits binary")
            .toArrow()
        )
        bitmap = np.zeros(
            (math.ceil(_SKETCH_DEPTH * width / stripe_size), stripe_size // 8), np.uint8
        )
        bitmap[column_to_numpy(stripe_table["stripe"])] = flatten_bytes(
            stripe_table["bits"]
        )[0].reshape(-1, bitmap.shape[1])
        return cls(width, df.sparkSession.sparkContext.broadcast(bitmap.ravel()))

    def is_single(self, key_col: Column | str) -> Column:
        """Return whether a key's estimated count is one. Only valid for keys that were added to the sketch."""
        width, above_one = self.width, self.above_one

        @arrow_udf("boolean")
        def estimate_is_one(keys: pa.Array) -> pa.Array:
            counter_ids = _counter_indices(keys, width)
            return pa.array(
                ~(above_one.value[counter_ids >> 3] >> (counter_ids & 7) & 1).all(
                    axis=0
                )
            )

        return estimate_is_one(key_col)


def _counter_indices(keys: pa.StructArray, width: int) -> np.ndarray:
    """Return each key's counter index in every row of the sketch, using double hashing."""
    hash1, hash2 = (column_to_numpy(field).view(np.uint64) for field in keys.flatten())
    rows = np.arange(_SKETCH_DEPTH, dtype=np.uint64)[:, None]
    return ((hash1 + rows * hash2) % np.uint64(width) + rows * np.uint64(width)).astype(
        np.int64
    )
