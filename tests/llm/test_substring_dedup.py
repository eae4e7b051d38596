"""Test the removal of passages found in earlier documents against a brute-force search over all windows."""

import random
from collections import Counter, defaultdict

import pytest

from gridframe.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    with_extra_columns,
    apply_random_edits,
    random_text,
    table,
    split_words,
)
from tests.tables import collect_rows


def index_substrings(documents, length):
    doc_ids_by_substring = defaultdict(set)
    for doc_id, words in documents:
        for start in range(len(words) - length + 1):
            doc_ids_by_substring[tuple(words[start : start + length])].add(doc_id)
    return doc_ids_by_substring


def brute_force_dedup(rows, window):
    documents = [(doc_id, split_words(text)) for doc_id, text in rows]
    longest_shared, length = Counter(), window
    while overlapping_ids := {
        doc_id
        for ids in index_substrings(documents, length).values()
        if len(ids) > 1
        for doc_id in ids
    }:
        longest_shared |= Counter(dict.fromkeys(overlapping_ids, length))
        length *= 2
    first_doc_ids = {
        passage: min(ids)
        for passage, ids in index_substrings(documents, window).items()
    }
    expected = {}
    for doc_id, words in documents:
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if first_doc_ids[tuple(words[i : i + window])] < doc_id
        ]
        removed_positions = {
            i for start in duplicate_starts for i in range(start, start + window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        expected[doc_id] = (
            remaining_words,
            len(words),
            len(removed_positions),
            longest_shared[doc_id],
        )
    return expected


def assert_matches_brute_force(spark, rows, window):
    deduped_rows = remove_repeated_passages(
        table(spark, TEXTS_SCHEMA, rows), window, first_length=2, block_bytes=1000
    ).collect()
    actual = {
        row.doc_id: (
            split_words(row.text),
            row.n_words,
            row.n_removed,
            row.longest_shared,
        )
        for row in deduped_rows
    }
    assert len(deduped_rows) == len(rows) and actual == brute_force_dedup(rows, window)


def test_handles_duplicates_near_duplicates_and_shared_passages(spark):
    rng = random.Random(1)
    passages = [random_text(rng, length) for length in (12, 13, 14, 26, 60)]
    texts = [
        f"{random_text(rng, rng.randrange(30))} {rng.choice(passages)}\n{random_text(rng, 9)}"
        for _ in range(60)
    ]
    texts += (
        [texts[3]] * 30
        + [apply_random_edits(rng, text, 2) for text in texts[:20]]
        + EDGE_CASE_TEXTS * 2
        + passages
    )
    texts.append(" ".join([random_text(rng, 40)] * 3))
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(zip(range(-50, 10**6, 7), texts)), 13)


@pytest.mark.parametrize("window", [1, 6])
def test_handles_small_vocabulary_where_all_short_windows_repeat(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(25))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na  b\tc\ny \n"),
        (3, "z a b c"),
        (4, "A B C"),
        (5, None),
        (None, "a b c"),
    ]
    rows += [(0, "p q r"), (0, "p q r"), (0, "p q r s"), (6, "p q r"), (6, "p q r")]
    documents_df = with_extra_columns(
        table(spark, TEXTS_SCHEMA, rows),
        "row",
        "spans",
        "text_hash",
        "N_WORDS",
        "dotted.name",
    )
    deduped_df = remove_repeated_passages(documents_df, window=3, max_length=3)
    assert collect_rows(deduped_df, "doc_id", "text", "n_words", "n_removed") == [
        (0, "p q r", 3, 0),
        (0, "p q r", 3, 0),
        (0, "p q r s", 4, 0),
        (1, "a b c", 3, 0),
        (2, " x\n\ny \n", 5, 3),
        (3, "z ", 4, 3),
        (4, "A B C", 3, 0),
        (5, None, 0, 0),
        (6, "", 3, 3),
        (6, "", 3, 3),
        (None, "a b c", 3, 0),
    ]
    assert deduped_df.first()[2:6] == ("row", "spans", "text_hash", "dotted.name")


def test_removes_passage_at_end_of_very_long_text(spark):
    long_text = " ".join(f"w{i}" for i in range(300_000))
    deduped_df = remove_repeated_passages(
        table(spark, TEXTS_SCHEMA, [(1, long_text[-479:]), (2, long_text)]),
        50,
        max_length=50,
    )
    assert collect_rows(deduped_df, "n_words", "n_removed") == [(60, 0), (300_000, 60)]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(table(spark, TEXTS_SCHEMA, [])).collect() == []
