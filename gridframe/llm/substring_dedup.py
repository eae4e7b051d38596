"""Substring deduplication: remove passages that also occur in an earlier document, using window-length doubling.

A window of words can be a duplicate only if every shorter window inside it is. The first level therefore checks all
short windows and keeps only the text fragments in which every window is repeated. Each later level doubles the window
length and checks the remaining fragments, until none are left. One step is shortened to land exactly on the dedup
length, which determines what is removed. Levels above it measure the length of the shared passages.

Windows are compared by fingerprint: 96 bits within a shard at the dedup length, and 64 bits above it. Lower levels are
only prefilters. They use 32 bits and ignore which document a repeat is in, since their output is checked again.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    md5,
    sort_array,
    struct,
    unhex,
    when,
)

from gridframe.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    column_to_numpy,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from gridframe.llm.exchange import (
    Blocks,
    process_shards,
    estimate_block_count,
    fingerprint_shards,
)
from gridframe.llm.frames import (
    derive_columns,
    checkpoint_to_parquet,
    unpack_row_struct,
    pack_row_struct,
)
from gridframe.llm.words import (
    find_marked_runs,
    fingerprint_windows,
    find_word_bounds,
    fingerprint_text_words,
)

_TEXT_KEY = ["doc_id", "text_hash"]
_RUNS_SCHEMA = (
    "doc_id long, text_hash long, start int, end int, removed boolean, text binary"
)

# Window status returned by a shard: found in one document, in several, or in an earlier document of another block.
_ALONE, _SHARED, _PRECEDED = 0, 1, 2


def remove_repeated_passages(
    documents_df: DataFrame,
    window: int = 50,
    first_length: int = 7,
    max_length: int | None = None,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared byte for byte. Windows are matched against the original input.
    Each word is removed with its trailing whitespace, and the rest of the text is unchanged. Adds ``n_words``,
    ``n_removed`` and ``longest_shared``: the largest length ``window * 2 ** k`` at which the document shares a passage
    with any other, or 0. Doubling runs from ``first_length`` until no duplicates remain or ``max_length`` is reached;
    neither parameter affects what is removed. Texts are never truncated, and each is processed within a single task.

    Null text stays null and has zero words. Rows with the same ``doc_id`` are not deduplicated against each other, and
    rows with a null ``doc_id`` are excluded from matching and left unchanged. All rows are returned, and other columns
    pass through unless an output column has the same name. Empty input gives empty output.
    """
    keyed_df = pack_row_struct(documents_df).selectExpr(
        "bigint(row.doc_id) AS doc_id", "xxhash64(row.text) AS text_hash", "row"
    )
    with_spans_df = keyed_df.join(
        find_repeated_spans(
            documents_df, window, first_length, max_length, block_bytes
        ),
        _TEXT_KEY,
        "left",
    ).select(
        col("row").withField("text", lit("")).alias("row"),
        coalesce("longest_shared", lit(0)).alias("longest_shared"),
        col("row.text").alias("text"),
        "spans",
    )
    deduped_df = derive_columns(
        with_spans_df,
        ["text", "spans"],
        "text string, n_words long, n_removed long",
        lambda: _remove_spans,
    )
    deduped_df = deduped_df.withColumn("row", col("row").withField("text", col("text")))
    return unpack_row_struct(
        deduped_df,
        **{name: col(name) for name in ("n_words", "n_removed", "longest_shared")},
    )


def find_repeated_spans(
    documents_df: DataFrame,
    window: int,
    first_length: int,
    max_length: int | None,
    block_bytes: int,
) -> DataFrame:
    """Return the ``spans`` to remove and ``longest_shared`` for each ``doc_id`` and ``text_hash`` with a shared window.

    A span is a zero-based, half-open word range ``[start, end)``. See ``remove_repeated_passages`` for the rules.
    """
    if min(window, first_length) < 1:
        raise ValueError("a window holds at least one word")
    texts_df = documents_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "binary(text) AS text",
    )
    fragments_df = texts_df.dropna().selectExpr(*_TEXT_KEY, "0 AS start", "text")
    matches_df = fragments_df.limit(0).selectExpr(
        *_TEXT_KEY, "start", "0 AS end", "false AS removed", "0L AS length"
    )
    length = min(first_length, window)
    while length <= max(window, max_length or length) and (
        block_count := estimate_block_count(fragments_df, block_bytes)
    ):
        next_length = min(2 * length, window) if length < window else 2 * length
        level_cls = (
            _PrefilterLevel
            if length < window
            else _DedupLevel if length == window else _MatchLengthLevel
        )
        runs_df = checkpoint_to_parquet(
            _find_repeated_runs(
                Blocks.deal(fragments_df, ["doc_id"], block_count),
                level_cls,
                length,
                next_length,
            )
        )
        if length >= window:
            matches_df = matches_df.union(
                runs_df.drop("text").withColumn("length", lit(length))
            )
        fragments_df = runs_df.dropna(subset="text")
        if length == window and max_length is None:
            fragments_df, duplicates_df = _split_duplicate_fragments(fragments_df)
            match_length = expr(
                f"shiftleft({window}L, length(bin((end - start) div {window})) - 1)"
            )
            matches_df = matches_df.union(
                duplicates_df.withColumn("length", match_length)
            )
        fragments_df = fragments_df.select(*_TEXT_KEY, "start", "text")
        length = next_length
    return matches_df.groupBy(*_TEXT_KEY).agg(
        sort_array(collect_set(when(col("removed"), struct("start", "end")))).alias(
            "spans"
        ),
        F.max("length").alias("longest_shared"),
    )


def _split_duplicate_fragments(fragments_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the fragments for the next level, and the exact cross-document duplicates without their text.

    Exact duplicates match at every window length that fits in them. One document's copy is kept so other fragments can
    still match it. The aggregate is checkpointed before the join; otherwise Spark could not split the skewed partition
    of a fragment that occurs in very many documents.
    """
    hashed_df = fragments_df.withColumn("digest", unhex(md5("text")))
    doc_id_ranges_df = hashed_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    flagged_df = hashed_df.join(
        checkpoint_to_parquet(doc_id_ranges_df.filter("first < last")).hint("merge"),
        "digest",
        "left",
    )
    flagged_df = checkpoint_to_parquet(
        flagged_df.withColumn("text", expr("if(doc_id > first, NULL, text)")).drop(
            "digest", "last"
        )
    )
    return flagged_df.dropna(subset="text").drop("first"), flagged_df.dropna(
        subset="first"
    ).drop("first", "text")


class _WindowLevel:
    """Fixed-length word windows in a block of fragments. Each distinct window has a record and a shard routing key."""

    record: np.dtype
    routes: np.ndarray
    records: np.ndarray

    def __init__(self, block: pa.Table, length: int):
        self.data, self.offsets = flatten_bytes(block["text"])
        self.words, self.word_offsets = fingerprint_text_words(self.data, self.offsets)
        self.length, self.counts = length, np.maximum(
            np.diff(self.word_offsets) - length + 1, 0
        )
        self.places = concat_ranges(self.word_offsets[:-1], self.counts)
        self.prints = fingerprint_windows(self.words, length)[self.places]

    def runs(self, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word positions of each run of consecutive ``selected`` windows."""
        mask = np.zeros(len(self.words), bool)
        mask[self.places[selected]] = True
        starts, ends = find_marked_runs(mask, self.word_offsets)
        return starts, ends + self.length - 1

    def removed(self, statuses: np.ndarray) -> np.ndarray:
        """Return the indices of the windows to remove; none by default."""
        return np.zeros(0, int)


class _PrefilterLevel(_WindowLevel):
    """Level below the dedup length: a cheap filter that allows false positives but no false negatives."""

    record = np.dtype([("key", "<u4"), ("shared", "?")])

    def __init__(self, block: pa.Table, length: int):
        super().__init__(block, length)
        sorted_fingerprints = np.sort(self.prints)
        is_group_start = is_run_start(sorted_fingerprints)
        self.routes = sorted_fingerprints[is_group_start]
        self.records = np.empty(len(self.routes), self.record)
        self.records["key"], self.records["shared"] = (
            self.routes,
            ~np.roll(is_group_start, -1)[is_group_start],
        )

    def recurring(self, statuses: np.ndarray) -> np.ndarray:
        """Return a mask of the windows that occur more than once, with a false positive rate of about 1%."""
        shared_fingerprints = self.routes[statuses != _ALONE].view(np.int64)
        bitmap = np.zeros(
            1 << min((64 * len(shared_fingerprints)).bit_length(), 24), bool
        )
        bitmap[shared_fingerprints & len(bitmap) - 1] = True
        return bitmap[self.prints.view(np.int64) & len(bitmap) - 1]


class _MatchLengthLevel(_WindowLevel):
    """Level above the dedup length: finds the windows that also occur in another document."""

    record = np.dtype([("key", "<u8"), ("shared", "?")])

    def __init__(self, block: pa.Table, length: int):
        super().__init__(block, length)
        keys = self._keys()
        self.order, starts = _group_by_key_pair(self.prints, keys)
        self.doc_ids = np.repeat(column_to_numpy(block["doc_id"]), self.counts)[
            self.order
        ]
        self.group_sizes, self.routes = (
            np.diff(starts, append=len(keys)),
            self.prints[self.order[starts]],
        )
        self.first_docs = np.minimum.reduceat(self.doc_ids, starts)
        self.records = np.empty(len(starts), self.record)
        self.records["key"] = keys[self.order[starts]]
        self.records["shared"] = (
            np.maximum.reduceat(self.doc_ids, starts) > self.first_docs
        )

    def recurring(self, statuses: np.ndarray) -> np.ndarray:
        """Return the indices of the windows that also occur in another document."""
        return self.order[np.repeat(statuses != _ALONE, self.group_sizes)]

    def _keys(self) -> np.ndarray:
        return self.prints


class _DedupLevel(_MatchLengthLevel):
    """Level at the dedup length: adds a second fingerprint and tracks the first document containing each window."""

    record = np.dtype(
        [("key", "<u8"), ("check", "<u4"), ("shared", "?"), ("first_doc", "<i8")]
    )

    def __init__(self, block: pa.Table, length: int):
        super().__init__(block, length)
        self.records["check"], self.records["first_doc"] = self.routes, self.first_docs

    def removed(self, statuses: np.ndarray) -> np.ndarray:
        """Return the indices of the windows that also occur in an earlier document."""
        is_later_doc = self.doc_ids > np.repeat(self.first_docs, self.group_sizes)
        return self.order[
            is_later_doc | np.repeat(statuses == _PRECEDED, self.group_sizes)
        ]

    def _keys(self) -> np.ndarray:
        return fingerprint_windows(~self.words, self.length)[self.places]


def _group_by_key_pair(
    primary_keys: np.ndarray, secondary_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order grouping equal key pairs, and each group's start. The primary key almost always suffices."""
    order = np.argsort(primary_keys)
    is_group_start = is_run_start(primary_keys[order])
    if (
        secondary_keys is not primary_keys
        and (is_run_start(secondary_keys[order]) & ~is_group_start).any()
    ):
        order = np.lexsort([secondary_keys, primary_keys])
        is_group_start = is_run_start(primary_keys[order], secondary_keys[order])
    return order, np.flatnonzero(is_group_start)


def _find_repeated_runs(
    blocks: Blocks, level_cls: type[_WindowLevel], length: int, next_length: int
) -> DataFrame:
    """Return one level's runs of words whose windows are all repeated, with their text if the next level needs it.

    The dedup level also emits the runs to delete, flagged as ``removed``.
    """
    shard_count = blocks.count

    def build_requests(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        windows = level_cls(block, length)
        return fingerprint_shards(windows.routes, shard_count), windows.records

    def build_runs(block: pa.Table, statuses: np.ndarray) -> dict:
        windows = level_cls(block, length)
        starts, ends = windows.runs(windows.recurring(statuses))
        if level_cls is _PrefilterLevel:
            starts, ends = (
                starts[ends - starts >= next_length],
                ends[ends - starts >= next_length],
            )
        word_starts, word_ends, _ = find_word_bounds(windows.data, windows.offsets)
        texts = [
            (
                windows.data[word_starts[start] : word_ends[end - 1]].tobytes()
                if end - start >= next_length
                else None
            )
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        starts, ends = np.concatenate(
            [(starts, ends), windows.runs(windows.removed(statuses))], axis=1
        )
        fragment_indices = np.searchsorted(windows.word_offsets, starts, "right") - 1
        shift = (
            column_to_numpy(block["start"])[fragment_indices]
            - windows.word_offsets[fragment_indices]
        )
        return {
            **{name: block[name].take(fragment_indices) for name in _TEXT_KEY},
            "start": starts + shift,
            "end": ends + shift,
            "removed": np.arange(len(starts)) >= len(texts),
            "text": texts + [None] * (len(starts) - len(texts)),
        }

    return blocks.meet(
        process_shards(
            blocks.ask(build_requests),
            shard_count,
            level_cls.record,
            _resolve_window_status,
        ),
        np.uint8,
        build_runs,
        _RUNS_SCHEMA,
    )


def _resolve_window_status(records: np.ndarray) -> np.ndarray:
    """Return a status for each record, based on the records that all blocks sent for the same window."""
    is_dedup_level = "check" in records.dtype.names
    keys = np.ascontiguousarray(records["key"])
    order, starts = _group_by_key_pair(
        keys, records["check"] if is_dedup_level else keys
    )
    group_sizes = np.diff(starts, append=len(records))
    statuses = np.where(records["shared"], np.uint8(_SHARED), np.uint8(_ALONE))
    statuses[order[np.repeat(group_sizes > 1, group_sizes)]] = _SHARED
    if is_dedup_level:
        first_docs = records["first_doc"][order]
        statuses[
            order[
                first_docs
                > np.repeat(np.minimum.reduceat(first_docs, starts), group_sizes)
            ]
        ] = _PRECEDED
    return statuses


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    """Return the texts with their spans removed, the original word counts and the removed word counts."""
    data, offsets = flatten_bytes(texts)
    word_starts, _, word_offsets = find_word_bounds(data, offsets)
    span_offsets = lengths_to_offsets(
        column_to_numpy(spans.value_lengths().fill_null(0))
    )
    text_indices = offsets_to_segment_ids(span_offsets)
    span_starts, span_ends = (
        word_offsets[text_indices] + column_to_numpy(spans.flatten().field(name))
        for name in ("start", "end")
    )
    # Spans are sorted and may overlap, but are never nested.
    span_starts[1:] = np.maximum(span_starts[1:], span_ends[:-1])
    word_starts = np.append(word_starts, len(data))
    removed_bytes = (
        np.minimum(word_starts[span_ends], offsets[text_indices + 1])
        - word_starts[span_starts]
    )
    deduped_texts = to_binary_array(
        np.delete(data, concat_ranges(word_starts[span_starts], removed_bytes)),
        offsets - lengths_to_offsets(removed_bytes)[span_offsets],
    )
    deduped_texts = pc.if_else(
        texts.is_valid(), deduped_texts.cast(pa.string(), safe=False), None
    )
    return [
        deduped_texts,
        np.diff(word_offsets),
        segment_sums(span_ends - span_starts, span_offsets, np.int64),
    ]
