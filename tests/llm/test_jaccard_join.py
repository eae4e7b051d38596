"""Tests that the Jaccard similarity join finds exactly the same pairs as a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridframe.llm.arrays import lengths_to_offsets
from gridframe.llm.components import connected_components
from gridframe.llm.jaccard_join import cluster_by_jaccard
from gridframe.llm.prefix_index import PrefixIndex
from gridframe.llm.set_filters import RankedSets, PriorPassState, find_similar_pairs
from tests import tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    with_extra_columns,
    apply_random_edits,
    reference_connected_components,
    random_text,
    table,
    split_words,
)
from tests.tables import collect_rows


def shingles(text, ngram):
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + ngram]) for i in range(max(len(words) - ngram + 1, 1))}
        if words
        else set()
    )


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


@pytest.mark.parametrize(
    "ngram, threshold, tile_sets", [(3, "0.9", 512), (5, "0.8", 7), (1, "0.5", 2)]
)
def test_clusters_match_brute_force(spark, ngram, threshold, tile_sets):
    rng = random.Random(ngram)
    originals = [
        random_text(rng, length) for length in (3, 8, 20, 45, 45, 90, 200, 200)
    ]
    texts = [
        apply_random_edits(rng, text, rng.randrange(min(len(text) // 15 + 1, 7)))
        for text in originals * 20
    ]
    texts += [originals[3]] * 300 + [
        originals[4].upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{originals[2]} {random_text(rng, rng.randrange(6))}" for _ in range(30)]
    rng.shuffle(texts)
    shingle_sets = {
        doc_id: shingles(text, ngram) for doc_id, text in enumerate(texts, start=-9)
    }
    edges = [
        pair
        for pair in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(*map(shingle_sets.get, pair), Fraction(threshold))
    ]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), *degree_and_root)
        for doc_id, degree_and_root in reference_connected_components(
            shingle_sets, edges
        ).items()
    ]
    clusters_df = cluster_by_jaccard(
        table(spark, TEXTS_SCHEMA, zip(shingle_sets, texts)),
        ngram,
        float(threshold),
        40_000,
        tile_sets,
    )
    assert (
        collect_rows(clusters_df, "doc_id", "n_shingles", "n_links", "component_id")
        == expected
    )


def test_clusters_match_brute_force_without_link_counts(spark):
    rng = random.Random(8)
    original = random_text(rng, 60)
    variant = apply_random_edits(rng, original, 6)
    texts = [
        apply_random_edits(rng, text, rng.randrange(1, 5))
        for text in [original, original, variant] * 110
    ] + EDGE_CASE_TEXTS
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in enumerate(texts)}
    edges = [
        pair
        for pair in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(*map(shingle_sets.get, pair), Fraction("0.8"))
    ]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, (_, root) in reference_connected_components(
            shingle_sets, edges
        ).items()
    ]
    documents_df = table(spark, TEXTS_SCHEMA, enumerate(texts))
    assert (
        collect_rows(
            cluster_by_jaccard(documents_df, 3, 0.8, tile_sets=2, count_links=False)
        )
        == expected
    )


def test_large_group_compares_spanning_tree_pairs_then_only_unconnected_tiles(spark):
    tile_count = 400
    select_exprs = [
        "id AS node",
        "id AS tile",
        "10L AS size",
        "sequence(1L, 10L) AS tokens",
        "3 AS prefix",
    ]
    index = PrefixIndex.build(
        spark.range(tile_count).selectExpr(*select_exprs), Fraction("0.8")
    )
    first_pass_pairs = set(collect_rows(index.first_meetings(), "high", "low"))
    degrees, roots = zip(
        *reference_connected_components(range(tile_count), first_pass_pairs).values()
    )
    assert (
        len(first_pass_pairs) == tile_count - 1
        and set(roots) == {0}
        and max(degrees) < tile_count / 5
    )
    labelled_df = spark.range(tile_count).selectExpr(
        "id AS node", "id AS tile", "if(id = 7, id, 0) AS root"
    )
    remaining_pairs = set(
        collect_rows(index.remaining_meetings(labelled_df), "high", "low")
    )
    assert remaining_pairs == {
        (max(tile, 7), min(tile, 7)) for tile in range(tile_count) if tile != 7
    }


def test_skips_pairs_already_connected_or_compared():
    sizes, all_indices = np.ones(4, int), np.arange(4)
    prior_state = PriorPassState(
        roots=np.array([0, 0, 2, 3]), met=np.array([True, False, True, False])
    )
    pairs = find_similar_pairs(
        RankedSets(sizes, lengths_to_offsets(sizes), sizes),
        all_indices,
        all_indices,
        Fraction(1),
        prior_state,
    )
    assert list(zip(*pairs)) == [(2, 1), (3, 0), (3, 1), (3, 2)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=9),
    st.integers(1, 10),
)
def test_filters_return_every_similar_pair_exactly_once(token_sets, threshold_tenths):
    sizes = np.array(list(map(len, token_sets)))
    all_indices = np.arange(len(token_sets))
    threshold = Fraction(threshold_tenths, 10)
    ranked_sets = RankedSets(
        np.array([token for tokens in token_sets for token in sorted(tokens)]),
        lengths_to_offsets(sizes),
        sizes,
    )
    expected = [
        (b, a)
        for b in all_indices
        for a in range(b)
        if meets_jaccard_threshold(token_sets[a], token_sets[b], threshold)
    ]
    assert (
        list(zip(*find_similar_pairs(ranked_sets, all_indices, all_indices, threshold)))
        == expected
    )


def test_handles_threshold_ties_null_and_duplicate_ids_and_extra_columns(spark):
    nine_words = "a b c d e f g h i"
    long_text = " ".join(f"w{i}" for i in range(150_000))
    rows = [
        (1, nine_words),
        (2, f"{nine_words} j"),
        (3, f"{nine_words} k l"),
        (None, nine_words),
        (4, "x"),
        (4, "y"),
        (5, "Y x"),
        (5, "x y"),
    ]
    rows += [(6, long_text), (7, f"{long_text} more"), (8, None), (9, None)]
    clusters_df = cluster_by_jaccard(
        with_extra_columns(
            table(spark, TEXTS_SCHEMA, rows), "size", "block", "n_links"
        ),
        1,
        0.9,
    )
    assert clusters_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert collect_rows(clusters_df) == [
        (1, 9, 1, 1),
        (2, 10, 1, 1),
        (3, 11, 3, 0),
        (4, 2, 4, 1),
        (5, 2, 4, 1),
        (6, 150_000, 6, 1),
        (7, 150_001, 6, 1),
        (8, 0, 8, 0),
        (9, 0, 9, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(table(spark, TEXTS_SCHEMA, [])).collect() == []


def test_connected_components_handles_chains_and_hubs_spanning_partitions(spark):
    nodes = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((999, node) for node in nodes[200:290]),
        (nodes[295], nodes[295]),
    ]
    expected = [
        (node, root)
        for node, (_, root) in reference_connected_components(
            [*range(300), 999], edges
        ).items()
        if node != root
    ]
    with tables.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert (
            collect_rows(
                connected_components(table(spark, "node long, root long", edges))
            )
            == expected
        )
