"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; escape method C).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed, after an escape from every longer one, and bytes ruled out by a longer context are excluded from shorter
ones. Counts are not updated during encoding. The predicted language is the one with the shortest code length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod, xxhash64

from gridframe.llm.arrays import (
    factorize,
    flatten_bytes,
    lookup_sorted,
    column_to_numpy,
    segment_sums,
)
from gridframe.llm.byte_grams import extract_byte_ngrams, count_ngrams, suffix_mask
from gridframe.llm.frames import derive_columns, checkpoint_to_parquet

UNDETERMINED = "und"

_LETTER_PATTERN = regex.compile(r"\p{L}")


class _ContextLevel(NamedTuple):
    """All contexts of one length. ``covered`` is the total count of their next bytes in the next shorter context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    covered: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, each stored as a list of levels from the empty context to the longest."""

    depth: int
    trees: dict[str, list[tuple[np.ndarray, ...]]]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        depth: int = 3,
        max_examples: int = 200_000,
        max_nodes: int = 8_000_000,
    ) -> "LanguageModel":
        """Count contexts of up to ``depth`` bytes in the full ``text`` of the examples with a non-null ``lang``.

        At most about ``max_examples`` labelled rows are used: the most frequent languages are downsampled to equal
        sizes by a hash of the text, and the rest are kept in full. Examples are not deduplicated. No contexts are
        pruned, so code lengths are exact. The model uses up to 48 bytes per node on every executor, and a
        ``ValueError`` is raised before it is collected if it has more than ``max_nodes`` nodes.
        """
        labelled_df = examples.selectExpr("string(lang) AS label", "text").dropna(
            subset="label"
        )
        ngram_counts_df = count_ngrams(
            _downsample_by_label(labelled_df, max_examples).dropna(), depth + 1
        )
        suffixes = ", ".join(
            f"{length}, gram & {suffix_mask(length + 1)}L"
            for length in range(depth + 1)
        )
        nodes_df = checkpoint_to_parquet(
            ngram_counts_df.selectExpr(
                "label", "count", f"stack({depth + 1}, {suffixes}) AS (level, gram)"
            )
            .groupBy("label", "level", "gram")
            .agg(F.sum("count").alias("count"))
        )
        if (node_count := nodes_df.count()) > max_nodes:
            raise ValueError(
                f"The trees have {node_count} nodes. Lower max_examples or depth, or raise max_nodes."
            )
        node_table = nodes_df.toArrow().sort_by("gram")
        languages = sorted(node_table["label"].unique().to_pylist())
        return cls(
            depth,
            {
                lang: _tree(node_table.filter(pc.field("label") == lang), depth)
                for lang in languages
            },
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language (column, in ``trees`` order)."""
        return _code_lengths(self.trees, self.depth, texts)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``lang_pred``, its posterior ``score`` under a uniform prior, and ``bits_per_byte``.

        Texts that are null or contain no letters get ``und``, a score of 0 and null ``bits_per_byte``, as do all texts
        if the model has no languages. Texts are never truncated, and ties are broken by language name. All rows are
        returned, including duplicates, and other columns pass through unless an output column has the same name.
        """
        trees = df.sparkSession.sparkContext.broadcast(self.trees)
        depth = self.depth

        def classify(texts: pa.Array) -> list:
            if not trees.value:
                return [
                    [UNDETERMINED] * len(texts),
                    np.zeros(len(texts)),
                    [None] * len(texts),
                ]
            no_letters = np.array(
                [not _LETTER_PATTERN.search(text or "") for text in texts.to_pylist()]
            )
            bits = _code_lengths(trees.value, depth, texts)
            min_bits = bits.min(axis=1)
            return [
                np.where(
                    no_letters,
                    UNDETERMINED,
                    np.array(list(trees.value), object)[bits.argmin(axis=1)],
                ),
                np.where(
                    no_letters, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
                ),
                pa.array(
                    min_bits
                    / np.maximum(
                        column_to_numpy(pc.binary_length(texts).fill_null(0)), 1
                    ),
                    mask=no_letters,
                ),
            ]

        return derive_columns(
            df,
            ["text"],
            "lang_pred string, score double, bits_per_byte double",
            lambda: classify,
        )


def _downsample_by_label(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most about ``max_rows`` rows, keeping small labels in full and capping the rest at an equal quota."""
    label_sizes_df = checkpoint_to_parquet(
        labelled_df.groupBy("label").agg(count("*").alias("rows"))
    )
    size_histogram = sorted(label_sizes_df.groupBy("rows").count().collect())
    labels_left = sum(num_labels for _, num_labels in size_histogram)
    rows_left = max_rows
    if labels_left > max_rows:
        raise ValueError(
            f"{labels_left} languages cannot be learned from {max_rows} examples"
        )
    for label_size, num_labels in size_histogram:
        if label_size * labels_left <= rows_left:
            labels_left = labels_left - num_labels
            rows_left = rows_left - label_size * num_labels
    quota = rows_left / labels_left if labels_left else max_rows
    # There are at most ``max_rows`` labels, which bounds the size of the broadcast.
    sampled_df = labelled_df.join(broadcast(label_sizes_df), "label").filter(
        pmod(xxhash64("text"), col("rows")) < quota
    )
    return sampled_df.drop("rows")


def _tree(nodes: pa.Table, depth: int) -> list[tuple[np.ndarray, ...]]:
    levels: list[_ContextLevel] = []
    for length in range(depth + 1):
        level = nodes.filter(pc.field("level") == length)
        ngrams = column_to_numpy(level["gram"])
        counts = column_to_numpy(level["count"]).astype(float)
        contexts, context_ids, num_successors = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        suffix_counts = (
            levels[-1].counts[
                np.searchsorted(levels[-1].grams, ngrams & suffix_mask(length))
            ]
            if levels
            else counts
        )
        levels.append(
            _ContextLevel(
                ngrams,
                counts,
                contexts,
                np.bincount(context_ids, counts),
                num_successors,
                np.bincount(context_ids, suffix_counts),
            )
        )
    return [tuple(level) for level in levels]


def _code_lengths(trees: dict[str, list], depth: int, texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    ngrams, inverse = factorize(extract_byte_ngrams(data, offsets, depth + 1))
    sort_order = np.argsort(ngrams)
    bits = np.empty((len(trees), len(ngrams)))
    bits[:, sort_order] = [
        _ngram_code_lengths(tree, ngrams[sort_order]) for tree in trees.values()
    ]
    return np.column_stack(
        [segment_sums(costs.take(inverse), offsets) for costs in bits]
    )


def _ngram_code_lengths(
    tree: list[tuple[np.ndarray, ...]], ngrams: np.ndarray
) -> np.ndarray:
    """Return the code length of each n-gram's last byte given the preceding bytes."""
    probability = np.ones(len(ngrams))
    pending = np.ones(len(ngrams), bool)
    excluded_count = np.zeros(len(ngrams))
    excluded_bytes = np.zeros(len(ngrams))
    for length in reversed(range(len(tree))):
        level = _ContextLevel(*tree[length])
        rows = np.flatnonzero(pending)
        has_context, context_ids = lookup_sorted(
            level.contexts, ngrams[rows] >> 8 & suffix_mask(length)
        )
        rows = rows[has_context]
        escape_counts = level.followers[context_ids] - excluded_bytes[rows]
        denominator = level.totals[context_ids] - excluded_count[rows] + escape_counts
        has_ngram, node_ids = lookup_sorted(
            level.grams, ngrams[rows] & suffix_mask(length + 1)
        )
        numerator = escape_counts.copy()
        numerator[has_ngram] = level.counts[node_ids]
        # A context whose next bytes are all excluded is skipped at no cost.
        probability[rows] *= np.divide(
            numerator, denominator, out=np.ones(len(rows)), where=escape_counts > 0
        )
        excluded_count[rows], excluded_bytes[rows] = (
            level.covered[context_ids],
            level.followers[context_ids],
        )
        pending[rows[has_ngram]] = False
    probability[pending] /= 256 - excluded_bytes[pending]
    return -np.log2(probability)
