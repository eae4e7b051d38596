"""Byte n-grams packed into integers. The last byte is least significant, so ``gram >> 8`` is its preceding context."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.arrays import flatten_bytes
from gridframe.llm.frames import slice_batches

MAX_ORDER = 7

_COUNT_BUFFER_ROWS = 1 << 20


def suffix_mask(order: int) -> int:
    """Return the bit mask that selects the last ``order`` bytes of an n-gram."""
    return (1 << 8 * order) - 1


def extract_byte_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Return the n-gram ending at each byte. Texts are left-padded with 0xFF, which never occurs in UTF-8."""
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    ngrams = np.ndarray(len(data), ">i8", padded, 1, (1,)) & suffix_mask(order)
    lengths = np.diff(offsets)
    for position in range(order - 1):
        ngrams[offsets[:-1][lengths > position] + position] |= suffix_mask(
            order
        ) - suffix_mask(position + 1)
    return ngrams


def count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` per ``label`` over all of ``text``. Labels must be non-null strings."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"grams hold 1 to {MAX_ORDER} bytes")

    def merge_counts(count_tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(count_tables)
            .group_by(["label", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.select(["label", "gram", "count_sum"]).rename_columns(
            ["label", "gram", "count"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tables = []
        for batch in slice_batches(batches, "text"):
            for label in batch["label"].unique():
                ngrams = extract_byte_ngrams(
                    *flatten_bytes(
                        batch["text"].filter(pc.equal(batch["label"], label))
                    ),
                    order,
                )
                ngrams, counts = np.unique(ngrams, return_counts=True)
                count_tables.append(
                    pa.table(
                        {
                            "label": pa.repeat(label, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )
                )
            if sum(map(len, count_tables)) > _COUNT_BUFFER_ROWS:
                count_tables = [merge_counts(count_tables)]
                if len(count_tables[0]) > _COUNT_BUFFER_ROWS // 2:
                    yield from count_tables.pop().to_batches()
        if count_tables:
            yield from merge_counts(count_tables).to_batches()

    partial_counts_df = texts_df.select("label", "text").mapInArrow(
        count_partition, "label string, gram long, count long"
    )
    return partial_counts_df.groupBy("label", "gram").agg(F.sum("count").alias("count"))
