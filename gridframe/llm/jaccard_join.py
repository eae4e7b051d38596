"""Exact Jaccard similarity self-join on documents' word n-grams (shingles), using prefix filtering.

1. Count each n-gram's document frequency across the corpus and sort each set by ascending frequency.
2. Deduplicate identical sets, and prune sets whose prefix contains only n-grams that no other document has.
3. Partition the remaining sets into small tiles, colocating similar sets, and join the tiles on their prefix n-grams.
4. For each candidate tile pair, apply the length, positional and suffix filters and verify the remaining set pairs.
   Each set pair belongs to exactly one tile pair, so it is verified once.

Pairs are never materialized as rows: a task emits each set's link count and one set that it is connected to. Counting
links is quadratic in the size of a cluster of near-duplicate sets, and that work is distributed over the tile pairs.
When only the clusters are needed, a linear first pass connects most of such a cluster, and only the remaining sets are
compared with all of its members.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit
from pyspark.sql.types import LongType, StructField, StructType

from gridframe.llm.arrays import (
    combine_hashes,
    distinct,
    flatten_bytes,
    flatten_lists,
    groups,
    to_list_array,
    column_to_numpy,
    lengths_to_offsets,
    is_run_start,
    segment_sums,
)
from gridframe.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    classes,
    connected_components,
    summarize_edges,
)
from gridframe.llm.exchange import (
    Blocks,
    process_shards,
    estimate_block_count,
    fingerprint_shards,
)
from gridframe.llm.frames import (
    salted_left_join,
    checkpoint_to_parquet,
    estimate_task_count,
)
from gridframe.llm.prefix_index import PrefixIndex
from gridframe.llm.set_filters import (
    RankedSets,
    PriorPassState,
    prefix_lengths,
    find_similar_pairs,
)
from gridframe.llm.words import fingerprint_windows, fingerprint_text_words

# Within a shard, frequencies are keyed by 32 bits of the fingerprint. Colliding n-grams share a frequency, which can
# change the token order within sets but never the result. Counts above 255 are split across multiple records.
_KEY_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "u1")])
_SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, digest binary, signature long, tokens array<long>"
)

# A token packs an n-gram's 7-bit frequency bucket above 56 bits of its fingerprint, so rare n-grams sort first.
_FINGERPRINT_BITS = 56
_EXACT_FREQUENCY_LIMIT = 64


def cluster_by_jaccard(
    documents: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 6 << 20,
    tile_sets: int = 512,
    tile_tokens: int = 200_000,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``n_shingles``, ``component_id`` and ``n_links`` per ``doc_id``.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its distinct
    sequences of ``ngram`` words, or its entire word sequence if it is shorter. Two documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``. ``n_links`` is the number of other documents linked to it, and
    ``component_id`` is the smallest ``doc_id`` in its connected component. A tile holds at most ``tile_sets`` sets and
    about ``tile_tokens`` n-grams; like ``block_bytes``, these settings never affect the result. If ``count_links`` is
    false, ``n_links`` is omitted and the other columns are unchanged.

    Null, empty or blank text produces an empty set with no links. Rows sharing a ``doc_id`` are treated as one document
    with the union of their sets, and rows with a null ``doc_id`` are dropped. Other columns are ignored. Empty input
    produces empty output. Texts are never truncated.
    """
    if not 0 < threshold <= 1 or ngram < 1:
        raise ValueError(
            "threshold must lie above 0 and up to 1, and ngram must be positive"
        )
    threshold_fraction = Fraction(threshold).limit_denominator(10**6)
    texts_df = documents.selectExpr("bigint(doc_id) AS doc_id", "text").dropna(
        subset="doc_id"
    )
    sets_df = checkpoint_to_parquet(
        _build_ranked_sets(texts_df, ngram, threshold_fraction, block_bytes)
    )
    distinct_sets_df = checkpoint_to_parquet(
        sets_df.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )
    tiled_df = checkpoint_to_parquet(
        _assign_tiles(
            _filter_joinable_sets(sets_df, distinct_sets_df, threshold_fraction),
            tile_sets,
            tile_tokens,
        )
    )
    index = PrefixIndex.build(tiled_df, threshold_fraction)
    output_exprs = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
    ]
    if count_links:
        labels_df = classes(
            distinct_sets_df,
            _verify_tile_pairs(tiled_df, index.all_meetings(), threshold_fraction),
        )
        output_exprs.append("coalesce(n_links, 0) AS n_links")
    else:
        labels_df = distinct_sets_df.join(_roots(tiled_df, index), "node", "left")
        labels_df = labels_df.withColumn("component_id", coalesce("root", "node"))
    doc_digests_df = sets_df.select("doc_id", "size", "digest")
    labelled_df = salted_left_join(
        doc_digests_df.filter("size > 0"),
        checkpoint_to_parquet(labels_df),
        "digest",
        "copies",
        col("doc_id"),
    )
    return labelled_df.unionByName(
        doc_digests_df.filter("size = 0"), allowMissingColumns=True
    ).selectExpr(*output_exprs)


def _build_shingle_sets(
    block: pa.Table, ngram: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a block's distinct document ids in ascending order, and each document's sorted n-gram fingerprints."""
    word_hashes, word_offsets = fingerprint_text_words(
        *flatten_bytes(pc.ascii_lower(block["text"]))
    )
    window_hashes = fingerprint_windows(word_hashes, ngram)
    sets_by_doc: dict[int, np.ndarray] = {}
    for doc_id, (start, end) in zip(
        block["doc_id"].to_pylist(), pairwise(word_offsets.tolist())
    ):
        if end - start >= ngram:
            shingles = window_hashes[start : end - ngram + 1]
        else:
            shingles = combine_hashes(
                fingerprint_windows(~word_hashes[start:end], end - start),
                np.uint64(end - start),
            )
        sets_by_doc[doc_id] = distinct(
            np.concatenate([sets_by_doc[doc_id], shingles])
            if doc_id in sets_by_doc
            else shingles
        )
    doc_ids = sorted(sets_by_doc)
    return np.array(doc_ids, np.int64), [sets_by_doc[doc_id] for doc_id in doc_ids]


def _build_ranked_sets(
    texts_df: DataFrame, ngram: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each document's set ``size`` and ``digest``, plus its ``signature`` and shared ``tokens`` where needed.

    The last two are computed only for the first of any identical sets in a block, and only if its prefix contains a
    shared n-gram. The signature is the smallest fingerprint among the n-grams at least as frequent as the last prefix
    token, so edits unique to a near-duplicate do not change it.
    """
    blocks = Blocks.deal(
        texts_df, ["doc_id"], max(estimate_block_count(texts_df, block_bytes), 1)
    )
    shard_count = blocks.count

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles = np.sort(np.concatenate(_build_shingle_sets(block, ngram)[1]))
        starts = np.flatnonzero(_is_record_start(shingles))
        records = np.empty(len(starts), _KEY_COUNT_DTYPE)
        records["key"], records["count"] = shingles[starts], np.diff(
            starts, append=len(shingles)
        )
        return fingerprint_shards(shingles[starts], shard_count), records

    def rank_shingles(block: pa.Table, record_frequencies: np.ndarray) -> dict:
        doc_ids, sets = _build_shingle_sets(block, ngram)
        shingles = np.concatenate(sets)
        sizes = np.array(list(map(len, sets)))
        order = np.argsort(shingles)
        offsets = lengths_to_offsets(sizes)
        frequencies = np.empty(len(shingles), np.uint8)
        frequencies[order] = record_frequencies[
            np.cumsum(_is_record_start(shingles[order])) - 1
        ]
        prefix_sizes = prefix_lengths(
            sizes, segment_sums(frequencies > 1, offsets, np.int64), threshold
        )
        digests = list(map(xxhash.xxh3_128_digest, sets))
        tokens = [np.zeros(0, np.int64)] * len(sets)
        signatures = np.zeros(len(sets), np.uint64)
        for i in {digests[i]: i for i in np.flatnonzero(prefix_sizes)[::-1]}.values():
            set_frequencies = frequencies[offsets[i] : offsets[i + 1]].astype(np.int64)
            set_tokens = set_frequencies << _FINGERPRINT_BITS | (
                sets[i] >> np.uint64(64 - _FINGERPRINT_BITS)
            ).view(np.int64)
            tokens[i] = np.sort(set_tokens[set_frequencies > 1])
            signatures[i] = sets[i][
                np.argmax(
                    set_frequencies
                    >= tokens[i][prefix_sizes[i] - 1] >> _FINGERPRINT_BITS
                )
            ]
        return {
            "doc_id": doc_ids,
            "size": sizes,
            "digest": digests,
            "signature": signatures.view(np.int64),
            "tokens": to_list_array(
                np.concatenate(tokens), lengths_to_offsets(list(map(len, tokens)))
            ),
        }

    return blocks.meet(
        process_shards(
            blocks.ask(count_shingles),
            shard_count,
            _KEY_COUNT_DTYPE,
            _bucket_document_frequencies,
        ),
        np.uint8,
        rank_shingles,
        _SHINGLE_SET_SCHEMA,
    )


def _is_record_start(shingles: np.ndarray) -> np.ndarray:
    is_start = is_run_start(shingles)
    is_start[::255] = True
    return is_start


def _bucket_document_frequencies(records: np.ndarray) -> np.ndarray:
    """Return each record's document frequency bucket: exact up to ``_EXACT_FREQUENCY_LIMIT``, log-scaled above it."""
    keys = np.ascontiguousarray(records["key"])
    order = np.argsort(keys)
    offsets = np.append(np.flatnonzero(is_run_start(keys[order])), len(records))
    frequencies = np.diff(lengths_to_offsets(records["count"][order])[offsets])
    is_frequent = frequencies > _EXACT_FREQUENCY_LIMIT
    frequencies[is_frequent] = _EXACT_FREQUENCY_LIMIT + np.log2(
        frequencies[is_frequent]
    )
    buckets = np.empty(len(records), np.uint8)
    buckets[order] = np.repeat(frequencies.astype(np.uint8), np.diff(offsets))
    return buckets


def _filter_joinable_sets(
    sets_df: DataFrame, distinct_sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets whose ``prefix`` contains an n-gram that also occurs outside their exact duplicates."""
    min_shared_token_expr = (
        f"shiftleft(least(copies, {_EXACT_FREQUENCY_LIMIT}) + 1, {_FINGERPRINT_BITS})"
    )
    min_overlap_expr = f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    return (
        sets_df.filter("size(tokens) > 0")
        .selectExpr("doc_id AS node", "size", "signature", "tokens")
        .join(distinct_sets_df.drop("digest").hint("merge"), "node")
        .withColumn(
            "tokens",
            expr(
                f"if(copies > 1, filter(tokens, token -> token >= {min_shared_token_expr}), tokens)"
            ),
        )
        .withColumn("prefix", expr(f"int(size(tokens) - {min_overlap_expr} + 1)"))
        .filter("prefix > 0")
    )


def _assign_tiles(sets_df: DataFrame, tile_sets: int, tile_tokens: int) -> DataFrame:
    """Add a ``tile`` column, identifying each tile by the node id of its first set.

    Sets are sorted by signature, which similar sets are likely to share, and split into tiles in that order.
    This is only an optimization: any tile assignment produces the same links.
    """

    def add_tile_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.maximum(
                column_to_numpy(batch["tokens"].value_lengths()),
                -(-tile_tokens // tile_sets),
            )
            tile_starts = np.maximum.accumulate(
                np.arange(len(batch))
                * is_run_start(lengths_to_offsets(weights)[:-1] // tile_tokens)
            )
            yield batch.append_column("tile", batch["node"].take(tile_starts))

    sorted_df = (
        sets_df.hint("rebalance", "signature")
        .sortWithinPartitions("signature", "size", "node")
        .drop("signature")
    )
    return sorted_df.mapInArrow(
        add_tile_ids, StructType([*sorted_df.schema, StructField("tile", LongType())])
    )


def _roots(tiled_df: DataFrame, index: PrefixIndex) -> DataFrame:
    """Map each linked non-root ``node`` to its ``root``, the component's smallest node, without verifying every link."""
    if index.crowded.isEmpty():
        return connected_components(
            _verify_tile_pairs(tiled_df, index.all_meetings(), index.threshold)
        )
    first_pass_candidates_df = checkpoint_to_parquet(index.first_meetings())
    roots_df = connected_components(
        _verify_tile_pairs(tiled_df, first_pass_candidates_df, index.threshold)
    )
    labelled_df = tiled_df.select("tile", "node").join(roots_df, "node", "left")
    labelled_df = checkpoint_to_parquet(
        labelled_df.withColumn("root", coalesce("root", "node"))
    )
    remaining_candidates_df = (
        index.remaining_meetings(labelled_df)
        .join(
            first_pass_candidates_df.withColumn("met", lit(True)),
            ["high", "low", "node"],
            "left",
        )
        .fillna(False, "met")
        .join(labelled_df.drop("tile"), "node")
    )
    return connected_components(
        roots_df.unionByName(
            _verify_tile_pairs(tiled_df, remaining_candidates_df, index.threshold).drop(
                "links"
            )
        )
    )


def _verify_tile_pairs(
    tiled_df: DataFrame, candidates_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify the candidates in each tile pair and return their edge summaries.

    If ``candidates_df`` has ``root`` and ``met`` columns, set pairs already resolved by the prior pass are skipped.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_pair in groups(batches, "high", "low"):
            tile_ids = column_to_numpy(tile_pair["tile"])
            sets = RankedSets(
                *flatten_lists(tile_pair["tokens"]), column_to_numpy(tile_pair["size"])
            )
            prior_state = (
                PriorPassState(
                    column_to_numpy(tile_pair["root"]),
                    column_to_numpy(tile_pair["met"]),
                )
                if "root" in tile_pair.schema.names
                else None
            )
            side_indices = np.flatnonzero(tile_ids == tile_ids[-1]), np.flatnonzero(
                tile_ids == tile_ids[0]
            )
            edges = find_similar_pairs(sets, *side_indices, threshold, prior_state)
            yield summarize_edges(
                column_to_numpy(tile_pair["node"]),
                column_to_numpy(tile_pair["copies"]),
                *edges,
            )

    return (
        candidates_df.join(tiled_df.drop("prefix").hint("merge"), "node")
        .repartition(estimate_task_count(tiled_df.sparkSession), "high", "low")
        .sortWithinPartitions("high", "low", "tile", "node")
        .mapInArrow(verify_partition, EDGE_SUMMARY_SCHEMA)
    )
