"""Test the Kneser-Ney and PPM models against reference implementations, and the classifiers on held-out text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gridframe.llm.arrays import flatten_bytes
from gridframe.llm.kneser_ney import KneserNeyModel
from gridframe.llm.language_id import LanguageModel
from gridframe.llm.quality import classify_quality
from gridframe.llm.words import count_repeated_word_bytes
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TEXTS_SCHEMA,
    with_extra_columns,
    random_text,
    table,
)
from tests.tables import collect_rows


def extract_ngrams(data, order):
    padded = b"\xff" * (order - 1) + data
    return [padded[i : i + order] for i in range(len(data))]


def group_by_context(counts):
    counts_by_context = defaultdict(Counter)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]][ngram[-1]] = count
    return counts_by_context


def reference_kneser_ney(texts, order):
    """Return a function giving the probability of an n-gram's last byte under interpolated modified Kneser-Ney smoothing."""
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounts = {}
    for n, ngram_counts in counts.items():
        count_of_counts = Counter(ngram_counts.values())
        discounts[n] = [0, 0.5, 1, 1.5]
        if all(count_of_counts[count] for count in (1, 2, 3, 4)):
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimated = [
                count
                - (count + 1)
                * scale
                * count_of_counts[count + 1]
                / count_of_counts[count]
                for count in (1, 2, 3)
            ]
            discounts[n] = [0, *estimated] if min(estimated) > 0 else discounts[n]
    counts_by_context = group_by_context(sum(counts.values(), Counter()))

    def probability(ngram):
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (byte_counts := counts_by_context.get(ngram[:-1])):
            return lower_order_prob
        byte_discounts = {
            byte: discounts[len(ngram)][min(count, 3)]
            for byte, count in byte_counts.items()
        }
        return (
            byte_counts[ngram[-1]]
            - byte_discounts.get(ngram[-1], 0)
            + sum(byte_discounts.values()) * lower_order_prob
        ) / byte_counts.total()

    return probability


def reference_ppm(texts, depth):
    """Return a function giving the probability of an n-gram's last byte under PPM escape method C with exclusion."""
    ngrams = [ngram for text in texts for ngram in extract_ngrams(text, depth + 1)]
    counts_by_context = group_by_context(
        Counter(ngram[start:] for ngram in ngrams for start in range(depth + 1))
    )

    def probability(ngram):
        prob, excluded = 1, set()
        for start in range(depth + 1):
            if candidates := {
                byte: count
                for byte, count in counts_by_context[ngram[start:-1]].items()
                if byte not in excluded
            }:
                prob *= candidates.get(ngram[-1], len(candidates)) / (
                    sum(candidates.values()) + len(candidates)
                )
                if ngram[-1] in candidates:
                    return prob
                excluded |= candidates.keys()
        return prob / (256 - len(excluded))

    return probability


def utf8(text):
    return (text or "").encode()


@pytest.mark.parametrize("order, blocks_per_replica", [(5, 512), (3, 3), (1, 512)])
def test_sharded_scores_match_reference_kneser_ney(spark, order, blocks_per_replica):
    rng = random.Random(order)
    train_texts = [
        random_text(rng, 25, lang) for lang in list(SYLLABLES) * 8
    ] + EDGE_CASE_TEXTS[:9]
    texts = [
        *train_texts[:3],
        *(random_text(rng, 30, lang) for lang in SYLLABLES),
        *EDGE_CASE_TEXTS,
        "ka ka ka",
    ]
    probability = reference_kneser_ney(list(map(utf8, train_texts)), order)
    assert sum(
        probability(b"kave"[5 - order :] + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    model = KneserNeyModel.fit(
        table(spark, TEXTS_SCHEMA, enumerate(train_texts)), order
    )
    texts_df = table(spark, "key long, text string", enumerate(texts))
    scores_df = model.score(
        texts_df, block_bytes=1000, blocks_per_replica=blocks_per_replica
    )
    expected = [
        (
            key,
            len(data),
            pytest.approx(
                -sum(
                    math.log2(probability(ngram))
                    for ngram in extract_ngrams(data, order)
                )
            ),
        )
        for key, data in enumerate(map(utf8, texts))
    ]
    assert collect_rows(scores_df, "key", "size", "bits") == expected


def test_repeated_word_bytes_counts_only_consecutive_repeats_within_a_text():
    assert count_repeated_word_bytes(
        *flatten_bytes(pa.array(["so so\n so to so go go", None, "go on"]))
    ).tolist() == [10, 0, 0]


def test_quality_keeps_unseen_prose_and_rejects_junk_using_per_language_thresholds(
    spark,
):
    rng = random.Random(7)
    rows = [
        (doc_id, random_text(rng, 120, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 80)
    ]
    rows += [
        (300, random_text(rng, 50_000), "north"),
        (None, rows[0][1], None),
        rows[200],
        (301, rows[0][1], "west"),
    ]
    # Synthetic text, deliberately corrupted for this test.
    junk_texts = [
        rows[0][1].upper(),
        rows[0][1].replace(" ", "### "),
        "skol " * 80 + "ka " * 80,
        rng.randbytes(90).hex(),
    ]
    rows += [
        (doc_id, text, "north")
        for doc_id, text in enumerate([*junk_texts, None, ""], start=1000)
    ]
    trusted_df = table(
        spark,
        "doc_id long",
        [(doc_id,) for doc_id in [*range(180), 5, 1002, None, 9999]],
    )
    results = classify_quality(
        with_extra_columns(table(spark, DOCUMENTS_SCHEMA, rows), "keep", "key"),
        trusted_df,
    ).collect()
    assert len(results) == len(rows)
    assert sorted(row.doc_id for row in results if not row.keep) == list(
        range(1000, 1006)
    )
    thresholds = {row.lang: row.max_perplexity for row in results}
    assert (
        thresholds["east"] < min(thresholds["north"], thresholds["south"])
        and thresholds[None] == thresholds["west"] > thresholds["east"]
    )


def test_quality_thresholds_use_quantiles_and_each_rejection_reason_has_a_column(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, random_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 100)
    ]
    # Synthetic text, deliberately corrupted for this test.
    rows += [(300, "skol " * 99, "north"), (301, rows[0][1].upper(), "north")]
    trusted_df = spark.range(300).toDF("doc_id")
    *clean_rows, repetitive_row, uppercase_row = sorted(
        classify_quality(
            table(spark, DOCUMENTS_SCHEMA, rows), trusted_df, quantile=0.7
        ).collect()
    )
    for lang in SYLLABLES:
        held_out = [
            row for row in clean_rows if row.lang == lang and row.text_hash % 5 == 0
        ]
        threshold = 1.8 * 2 ** np.quantile(
            np.log2([row.perplexity for row in held_out]), 0.7
        )
        assert held_out[0].max_perplexity == pytest.approx(threshold, rel=1e-3)
    assert [
        (row.fluent, row.varied, row.keep) for row in (repetitive_row, uppercase_row)
    ] == [(1, 0, 0), (0, 1, 0)]


def test_quality_without_trusted_documents_keeps_all_rows_with_text(spark):
    documents_df = table(
        spark, DOCUMENTS_SCHEMA, [(1, "word", "north"), (2, None, None)]
    )
    empty_df = table(spark, TEXTS_SCHEMA, [])
    results = collect_rows(
        classify_quality(documents_df, empty_df), "perplexity", "max_perplexity", "keep"
    )
    assert results == [(256, None, True), (None, None, False)]
    assert classify_quality(documents_df.limit(0), empty_df).collect() == []


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(11)
    return [
        (None, random_text(rng, 40, lang), lang) for lang in list(SYLLABLES) * 10
    ] + [(1, None, "x"), (2, "abc", None)]


@pytest.mark.parametrize("depth", [0, 3])
def test_code_lengths_match_reference_ppm(spark, examples, depth):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(random.Random(1), 30, lang) for lang in SYLLABLES),
    ]
    model = LanguageModel.fit(table(spark, DOCUMENTS_SCHEMA, examples), depth)
    assert list(model.trees) == sorted(SYLLABLES)
    for lang, bits in zip(model.trees, model.code_lengths(pa.array(texts)).T):
        probability = reference_ppm(
            [
                text.encode()
                for _, text, example_lang in examples
                if example_lang == lang
            ],
            depth,
        )
        assert sum(
            probability(b"ska"[3 - depth :] + bytes([byte])) for byte in range(256)
        ) == pytest.approx(1)
        ngrams_per_text = [
            extract_ngrams((text or "").encode(), depth + 1) for text in texts
        ]
        assert bits.tolist() == pytest.approx(
            [
                -sum(math.log2(probability(ngram)) for ngram in ngrams)
                for ngrams in ngrams_per_text
            ]
        )


def test_fit_downsamples_only_frequent_languages_and_raises_instead_of_truncating(
    spark,
):
    rows = [
        (None, f"{n:04}", lang)
        for lang, count in [("a", 3000), ("b", 900), ("c", 90)]
        for n in range(count)
    ]
    examples_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        rows + [(None, "1234", f"stray {i}") for i in range(10)],
    )
    model = LanguageModel.fit(examples_df, max_examples=700)
    sample_counts = {lang: tree[0][1].sum() / 4 for lang, tree in model.trees.items()}
    assert (sample_counts["c"], sample_counts["stray 0"]) == (90, 1)
    assert [sample_counts["a"], sample_counts["b"]] == pytest.approx([300] * 2, 0.15)
    assert all(
        level[1].sum() == 4 * sample_counts[lang]
        for lang, tree in model.trees.items()
        for level in tree
    )
    with pytest.raises(ValueError, match="max_nodes"):
        LanguageModel.fit(examples_df, max_nodes=300)


@pytest.mark.parametrize("max_examples", [200_000, 16])
def test_predicts_language_of_held_out_text(spark, examples, max_examples):
    rng = random.Random(12)
    rows = [
        (1, random_text(rng, n_words, lang), lang)
        for n_words in (3, 3, 20, 100_000)
        for lang in SYLLABLES
    ]
    rows += [(None, text, "und") for text in (None, "", " 123 ... 🙂")]
    model = LanguageModel.fit(
        table(spark, DOCUMENTS_SCHEMA, examples), max_examples=max_examples
    )
    predictions = model.predict(
        with_extra_columns(table(spark, DOCUMENTS_SCHEMA, rows), "score")
    ).collect()
    assert [row.lang_pred for row in predictions] == [lang for _, _, lang in rows]
    assert all(
        row.score == 0 if row.lang == "und" else 0.9 < row.score <= 1
        for row in predictions
    )


def test_language_model_handles_ties_and_empty_training_set(spark):
    tied_df = table(
        spark, DOCUMENTS_SCHEMA, [(1, "same text", "b"), (2, "same text", "a")]
    )
    assert (
        collect_rows(LanguageModel.fit(tied_df).predict(tied_df), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )
    empty_model = LanguageModel.fit(tied_df.limit(0))
    assert (
        collect_rows(empty_model.predict(tied_df), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert empty_model.predict(tied_df.limit(0)).collect() == []
