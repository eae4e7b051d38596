"""Bin packing of tokenised documents into fixed-length sequences using linear grouping.

Large pieces are sorted and split into groups of equal cardinality, and each is rounded up to the longest length in its
group. The few rounded sizes are packed by solving the configuration LP, actual pieces replace the rounded ones, and
small pieces fill the remaining space by best fit (Fernandez de la Vega and Lueker, 1981).

The plan is global but is computed from the histogram of lengths, which has at most ``capacity`` entries.
"""

import os
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, when
from tokenizers import Tokenizer, models, pre_tokenizers

from gridframe.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from gridframe.llm.best_fit import BinPlan, size_histogram
from gridframe.llm.configurations import solve_configurations
from gridframe.llm.frames import slice_batches, checkpoint_to_parquet, unpack_row_struct
from gridframe.llm.token_cache import ENCODING_SLICE, Encoder, make_cached_encoder


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenise ``text``, append ``eos_id`` and split into pieces of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit). Null text is treated as
    empty and yields a single one-token piece. Special tokens in the text are encoded as ordinary text. Each row is
    split independently, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        (tokenizer, _token_byte_lengths(tokenizer))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _make_encoder(*broadcast_tokenizer.value)
        for batch in slice_batches(batches, "text", ENCODING_SLICE):
            ids, offsets = encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
            doc_index = offsets_to_segment_ids(piece_offsets)
            piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
            first_length = (token_counts[doc_index] - 1) % capacity + 1
            length = np.where(piece_index, capacity, first_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": first_length + piece_index * capacity - length,
                    "length": length,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], eos_id).astype("<u4"),
                        lengths_to_offsets(length),
                    ),
                }
            )

    texts_df = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    num_groups: int = 512,
    small_fraction: float = 1 / 4,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to pieces with ``doc_id``, ``piece`` and ``length``.

    Pieces up to ``small_fraction`` of the capacity count as small. Rounding to ``num_groups`` sizes costs at most one
    group's worth of extra sequences, and small pieces reclaim much of that space. A length that is null or outside 1 to
    ``capacity`` raises ``ValueError``. Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``, and
    duplicate rows are packed separately. Other columns pass through; existing ``sequence_id`` and ``offset`` columns
    are overwritten. Empty input gives an empty result.
    """
    pieces = checkpoint_to_parquet(pieces)
    length = when(col("length").between(1, capacity), col("length").cast("long"))
    histogram = size_histogram(pieces, length)
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    assignments_df = plan_linear_grouping(
        histogram, capacity, num_groups, small_fraction
    ).assign(pieces, length, ["doc_id", "piece"])
    return unpack_row_struct(
        assignments_df, sequence_id=col("bin"), offset=col("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_linear_grouping(
    histogram: dict[int, int], capacity: int, num_groups: int, small_fraction: float
) -> BinPlan:
    """Plan bins for all items in ``histogram``. Large items left over after rounding down the LP use best fit."""
    plan = BinPlan(capacity)
    if large_sizes := sorted(
        (size for size in histogram if size > capacity * small_fraction), reverse=True
    ):
        # Large items are indexed longest first; those of length large_sizes[i] span size_starts[i]:size_starts[i + 1].
        size_starts = lengths_to_offsets(
            [histogram[size] for size in large_sizes]
        ).tolist()
        group_starts = np.arange(0, size_starts[-1], -(-size_starts[-1] // num_groups))
        rounded_sizes = np.array(large_sizes)[
            np.searchsorted(size_starts, group_starts, "right") - 1
        ]
        negated_sizes, first_groups = np.unique(-rounded_sizes, return_index=True)
        bounds = [*group_starts[first_groups].tolist(), size_starts[-1]]
        configurations, bin_counts = solve_configurations(
            -negated_sizes, np.diff(bounds), capacity
        )
        next_item, group_ends = bounds[:-1], bounds[1:]
        for configuration, num_bins in zip(
            configurations.tolist(), np.floor(bin_counts).astype(np.int64).tolist()
        ):
            group_slots = {
                group: slots for group, slots in enumerate(configuration) if slots
            }
            num_bins = min(
                num_bins,
                *(
                    (group_ends[group] - next_item[group]) // slots
                    for group, slots in group_slots.items()
                ),
            )
            slot_starts = [
                next_item[group] + num_bins * slot
                for group, slots in group_slots.items()
                for slot in range(slots)
            ]
            for group, slots in group_slots.items():
                next_item[group] += num_bins * slots
            _open_bins_with_items(plan, num_bins, slot_starts, large_sizes, size_starts)
    return plan.best_fit_decreasing(histogram)


def _open_bins_with_items(
    plan: BinPlan,
    num_bins: int,
    slot_starts: list[int],
    large_sizes: list[int],
    size_starts: list[int],
) -> None:
    """Open ``num_bins`` bins, where bin n holds each item ``slot_start + n``, in runs with identical item lengths."""
    run_boundaries = {0, num_bins}
    for slot_start in slot_starts:
        starts_in_range = size_starts[
            bisect_right(size_starts, slot_start) : bisect_right(
                size_starts, slot_start + num_bins
            )
        ]
        run_boundaries.update(start - slot_start for start in starts_in_range)
    for start, end in pairwise(sorted(run_boundaries)):
        plan.open_bins(
            end - start,
            [
                large_sizes[bisect_right(size_starts, slot_start + start) - 1]
                for slot_start in slot_starts
            ],
        )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token id for plain byte-level BPE, which allows per-word caching, else None."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(char in vocabulary for char in pre_tokenizer.alphabet())
    )
    if not is_plain_bpe:
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths


def _make_encoder(tokenizer: Tokenizer, byte_lengths: np.ndarray | None) -> Encoder:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer.encode_special_tokens = True

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    return (
        encode_texts
        if byte_lengths is None
        else make_cached_encoder(encode_texts, byte_lengths)
    )
