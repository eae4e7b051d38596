"""An interpolated modified Kneser-Ney model of byte n-grams (Chen and Goodman, 1998), stored as a table of counts.

Byte n-grams need no vocabulary or word boundaries, so one model covers every script. Counts are sharded by the two
bytes before the predicted byte (Brants et al., 2007) and salted by the preceding byte to reduce skew from frequent
pairs. Order 3 is replicated to every salt, so each prediction needs only one shard plus orders 1 and 2, which have at
most 65,792 entries and are broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least, lit

from gridframe.llm.arrays import (
    distinct,
    factorize,
    lookup_sorted,
    column_to_numpy,
    lengths_to_offsets,
    iter_chunk_ranges,
    segment_sums,
)
from gridframe.llm.byte_grams import extract_byte_ngrams, count_ngrams, suffix_mask
from gridframe.llm.exchange import (
    Blocks,
    process_shards_with_table,
    estimate_block_count,
    group_round_robin,
)
from gridframe.llm.frames import (
    SLICE_SIZE,
    derive_columns,
    checkpoint_to_parquet,
    estimate_task_count,
)
from gridframe.llm.words import count_repeated_word_bytes

_BROADCAST_ORDER = 2
_NUM_SALTS = 16
_SHARD_FACTOR = 1_327_217_885
_SHARD_MODULUS = 2**31 - 1

# Fallback discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
_DEFAULT_DISCOUNTS = (0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """``counts`` has ``n``, ``gram`` and ``count``: raw counts at the highest order, continuation counts below it."""

    order: int
    counts: DataFrame
    discounts: dict[int, np.ndarray]
    size: int

    @classmethod
    def fit(cls, reference_df: DataFrame, order: int = 5) -> "KneserNeyModel":
        """Fit the model on the full ``text`` of every row. With no text, it is uniform over the 256 byte values."""
        highest_df = checkpoint_to_parquet(
            count_ngrams(reference_df.selectExpr("'' AS label", "text"), order).drop(
                "label"
            )
        )
        counts = highest_df.selectExpr(f"{order} AS n", "gram", "count")
        if order > 1:
            suffixes = ", ".join(
                f"{n}, gram & {suffix_mask(n + 1)}L" for n in range(1, order)
            )
            extensions_df = highest_df.selectExpr(
                f"stack({order - 1}, {suffixes}) AS (n, gram)"
            ).distinct()
            lower_df = extensions_df.groupBy(
                "n", expr("gram & (shiftleft(1L, 8 * n) - 1)").alias("gram")
            ).count()
            counts = counts.unionByName(checkpoint_to_parquet(lower_df))
        count_of_counts = np.zeros((order + 1, 6))
        for n, count, num_ngrams in (
            counts.groupBy("n", least("count", lit(5))).count().collect()
        ):
            count_of_counts[n, count] = num_ngrams
        return cls(
            order,
            counts,
            {n: _estimate_discounts(count_of_counts[n]) for n in range(1, order + 1)},
            int(count_of_counts.sum()),
        )

    def score(
        self,
        df: DataFrame,
        block_bytes: int = 32 << 20,
        shard_ngrams: int = 2_000_000,
        blocks_per_replica: int = 512,
    ) -> DataFrame:
        """Score rows of ``key`` (any type) and ``text``, returning ``key``, byte ``size`` and code length in ``bits``.

        ``echoed`` counts the bytes that only repeat the previous word, which the n-gram context is too short to detect.

        Each block of text requests the code lengths of its distinct n-grams from the shards. Shards are replicated once
        per ``blocks_per_replica`` blocks, so the number of requests per task does not grow with the corpus.
        """
        spark = df.sparkSession
        order = self.order
        discounts = self.discounts
        num_blocks = max(estimate_block_count(df, block_bytes), 1)
        num_shards = max(
            estimate_task_count(spark, self.size, shard_ngrams),
            min(num_blocks, blocks_per_replica),
        )
        num_replicas = -(-num_blocks // blocks_per_replica)
        low_order_counts = spark.sparkContext.broadcast(
            self.counts.filter(f"n <= {_BROADCAST_ORDER}").toArrow()
        )

        def build_requests(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            requested = np.zeros(0, np.int64)
            for data, offsets in _iter_block_slices(block):
                requested = distinct(
                    np.concatenate(
                        [requested, extract_byte_ngrams(data, offsets, order)]
                    )
                )
            shard_ids = (
                (requested >> 8)
                % (_NUM_SALTS << 16)
                * _SHARD_FACTOR
                % _SHARD_MODULUS
                % num_shards
            )
            shard_order = np.argsort(shard_ids, kind="stable")
            return shard_ids[shard_order], requested[shard_order]

        def score_ngrams(requested: np.ndarray, shard: pa.Table) -> np.ndarray:
            ngrams, inverse = factorize(requested)
            probability = np.full(len(ngrams), 1 / 256)
            for n in range(1, order + 1):
                counts = low_order_counts.value if n <= _BROADCAST_ORDER else shard
                counts = counts.filter(pc.equal(counts["n"], n)).sort_by("gram")
                _interpolate(probability, ngrams & suffix_mask(n), counts, discounts[n])
            return -np.log2(probability).astype(np.float32)[inverse]

        def aggregate_scores(block: pa.Table, costs: np.ndarray) -> dict:
            _, requested = build_requests(block)
            request_order = np.argsort(requested)
            requested = requested[request_order]
            costs = costs[request_order]
            bits = []
            repeated_bytes = []
            for data, offsets in _iter_block_slices(block):
                ngrams, inverse = factorize(extract_byte_ngrams(data, offsets, order))
                sort_order = np.argsort(ngrams)
                slice_costs = np.empty(len(ngrams), np.float32)
                slice_costs[sort_order] = costs[
                    np.searchsorted(requested, ngrams[sort_order])
                ]
                bits.append(segment_sums(slice_costs.take(inverse), offsets))
                repeated_bytes.append(count_repeated_word_bytes(data, offsets))
            metrics = {
                "bits": np.concatenate(bits),
                "echoed": np.concatenate(repeated_bytes),
            }
            return {"key": block["key"], "size": block["size"], **metrics}

        compressed_df = derive_columns(
            df.select("key", "text"),
            ["text"],
            "size long, packed binary",
            _make_compressor,
        )
        blocks = Blocks.deal(compressed_df, ["key", "size"], num_blocks)
        context_expr = (
            f"(shiftright(gram, 8) + shiftleft(salt, 16)) % {_NUM_SALTS << 16}"
        )
        shard_expr = (
            f"{context_expr} * {_SHARD_FACTOR} % {_SHARD_MODULUS} % {num_shards}"
        )
        all_shards_expr = f"array_distinct(transform(sequence(0, if(n = 3, {_NUM_SALTS - 1}, 0)), salt -> {shard_expr}))"
        shards_df = (
            self.counts.filter(f"n > {_BROADCAST_ORDER}")
            .selectExpr("*", f"explode({all_shards_expr}) AS shard")
            .selectExpr("*", f"explode(sequence(0, {num_replicas - 1})) AS replica")
            .selectExpr(
                "n", "gram", "count", f"int(replica * {num_shards} + shard) AS task"
            )
        )
        requests_df = blocks.ask(build_requests).selectExpr(
            "*", f"block % {num_replicas} * {num_shards} + shard AS task"
        )
        num_tasks = num_shards * num_replicas
        responses_df = process_shards_with_table(
            group_round_robin(requests_df, "task", num_tasks),
            group_round_robin(shards_df, "task", num_tasks),
            np.int64,
            score_ngrams,
        )
        schema = f"key {df.schema['key'].dataType.simpleString()}, size long, bits double, echoed long"
        return blocks.meet(responses_df, np.float32, aggregate_scores, schema)


def _estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if count_of_counts[1:5].all():
        counts = np.arange(1, 4)
        scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        discounts = (
            counts - (counts + 1) * scale * count_of_counts[2:5] / count_of_counts[1:4]
        )
        if (discounts > 0).all():
            return np.array([0, *discounts])
    return np.array(_DEFAULT_DISCOUNTS)


def _interpolate(
    probability: np.ndarray, ngrams: np.ndarray, table: pa.Table, discounts: np.ndarray
) -> None:
    """Update ``probability`` in place to the next order: discounted count plus backoff mass times the lower order."""
    keys = column_to_numpy(table["gram"])
    counts = column_to_numpy(table["count"])
    ngram_discounts = discounts[np.minimum(counts, 3)]
    contexts, context_ids = np.unique(keys >> 8, return_inverse=True)
    discounted_counts = np.zeros(len(ngrams))
    has_ngram, indices = lookup_sorted(keys, ngrams)
    discounted_counts[has_ngram] = (counts - ngram_discounts)[indices]
    has_context, indices = lookup_sorted(contexts, ngrams >> 8)
    backoff_mass = np.bincount(context_ids, ngram_discounts)[indices]
    totals = np.bincount(context_ids, counts)[indices]
    probability[has_context] = (
        discounted_counts[has_context] + backoff_mass * probability[has_context]
    ) / totals


def _make_compressor():
    """Return a zstd compressor for shuffled texts, since Spark's default shuffle codec has no entropy coding."""
    compress = zstandard.ZstdCompressor(level=1).compress

    def compress_texts(texts: pa.Array) -> list[list]:
        values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return [list(map(len, values)), list(map(compress, values))]

    return compress_texts


def _iter_block_slices(block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the decompressed bytes and offsets of a block's texts, one slice at a time."""
    decompress = zstandard.ZstdDecompressor().decompress
    offsets = lengths_to_offsets(column_to_numpy(block["size"]))
    for start, end in iter_chunk_ranges(offsets, SLICE_SIZE):
        data = b"".join(map(decompress, block["packed"][start:end].to_pylist()))
        yield np.frombuffer(data, np.uint8), offsets[start : end + 1] - offsets[start]
