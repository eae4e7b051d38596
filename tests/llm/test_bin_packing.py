"""Tests for histogram-based best-fit bin packing, sequence packing and sharding."""

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from gridframe.llm.balanced_tree import BalancedTree
from gridframe.llm.best_fit import BinPlan, assign_bin_slots
from gridframe.llm.configurations import solve_configurations
from gridframe.llm.packing import assemble_sequences, plan_linear_grouping, pack_pieces
from gridframe.llm.queries import document_shards
from gridframe.llm.sharding import (
    rebalance_plan,
    shard_by_capacity,
    shard_evenly,
    find_min_capacity_plan,
    write_shards,
)
from tests import tables
from tests.llm.corpus import TEXTS_SCHEMA, with_extra_columns, table
from tests.tables import collect_rows

PIECES_SCHEMA = "doc_id long, piece int, length long, ids binary"
MEMBERS_SCHEMA = "doc_id long, owner string, size long"


def contents(plan, sizes):
    """Return the item sizes in each bin, asserting that their offsets are contiguous."""
    items = np.array(
        [
            (size, rank)
            for size, count in Counter(sizes).items()
            for rank in range(count)
        ]
    )
    bins = [[] for _ in range(plan.bin_count)]
    for bin_no, offset, size in sorted(
        zip(*assign_bin_slots(plan.seating(), *items.T), items[:, 0])
    ):
        assert offset == sum(bins[bin_no])
        bins[bin_no].append(size)
    return bins


def reference_best_fit_decreasing(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidate_bins := [
            bin_items for bin_items in bins if sum(bin_items) + size <= capacity
        ]:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def enumerate_bin_loads(sizes, bin_count):
    """Return the sorted bin loads for every assignment of the items to ``bin_count`` bins."""
    all_loads = {(0,) * bin_count}
    for size in sizes:
        all_loads = {
            tuple(sorted([*loads[:i], loads[i] + size, *loads[i + 1 :]]))
            for loads in all_loads
            for i in range(bin_count)
        }
    return all_loads


def test_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(0)
    tree = BalancedTree()
    keys = []
    for key in [*range(2000), *rng.sample(range(2000, 9000), 3000)]:
        tree.insert(key)
        insort(keys, key)
        if rng.random() < 0.4:
            idx = bisect_left(keys, bound := rng.randrange(9500))
            assert tree.take_ceiling(bound) == (
                keys.pop(idx) if idx < len(keys) else None
            )
        assert tree.height <= 1.45 * np.log2(len(keys) + 2)


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=80))
def test_histogram_best_fit_matches_per_item_reference(sizes):
    assert contents(
        BinPlan(20).best_fit_decreasing(Counter(sizes)), sizes
    ) == reference_best_fit_decreasing(sizes, 20)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40), min_size=1),
    st.integers(1, 30),
)
def test_linear_grouping_assigns_every_item_within_capacity(histogram, group_count):
    bins = contents(
        plan_linear_grouping(histogram, 60, group_count, 1 / 8),
        Counter(histogram).elements(),
    )
    assert all(0 < sum(bin_items) <= 60 for bin_items in bins)


def test_linear_grouping_is_usually_optimal_and_uses_at_most_one_extra_bin():
    rng = random.Random(1)
    extra_bin_counts = Counter()
    for _ in range(150):
        sizes = rng.choices(range(3, 31), k=rng.randint(1, 8))
        min_bins = min(
            np.count_nonzero(loads)
            for loads in enumerate_bin_loads(sizes, len(sizes))
            if loads[-1] <= 40
        )
        extra_bin_counts[
            plan_linear_grouping(Counter(sizes), 40, 512, 1 / 4).bin_count - min_bins
        ] += 1
    assert extra_bin_counts.keys() <= {0, 1} and extra_bin_counts[0] >= 145


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=8), st.integers(1, 4))
def test_rebalanced_plan_is_close_to_brute_force_optimum(sizes, bin_count):
    bins = contents(
        rebalance_plan(find_min_capacity_plan(Counter(sizes), bin_count), bin_count),
        sizes,
    )
    loads = sorted(map(sum, bins))
    assert len(bins) == bin_count and loads[-1] <= 1.22 * min(
        candidate[-1] for candidate in enumerate_bin_loads(sizes, bin_count)
    )
    assert all(
        sum(bin_items) - loads[0] <= min(bin_items) for bin_items in bins if bin_items
    )


@pytest.mark.parametrize("texts", [39, 41, 100, 1001, 10**12 + 1])
def test_shard_counts_differ_by_one_for_equal_size_groups(texts):
    counts = [
        size_counts.total()
        for size_counts in rebalance_plan(
            find_min_capacity_plan({26: texts}, 40), 40
        ).contents()
    ]
    assert (len(counts), sum(counts)) == (40, texts) and max(counts) - min(counts) == 1


def test_shards_null_empty_duplicate_and_equal_length_texts(spark, tmp_path):
    texts = [None, "", "é", "é", *(f"{i:020}" for i in range(98))]
    table(spark, TEXTS_SCHEMA, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(document_shards(spark, str(tmp_path)).collect())
    assert [(row.size, row.text_crc32) for row in rows[:3]] == [
        (16, 0),
        (16, 0),
        (18, zlib.crc32("é".encode())),
    ]
    assert rows[0].shard == rows[1].shard and rows[2].shard == rows[3].shard
    groups_per_shard = Counter(row.shard for row in [rows[0], *rows[3:]])
    assert sorted(groups_per_shard) == list(range(40)) and set(
        groups_per_shard.values()
    ) == {2, 3}


def test_configuration_solver_finds_perfect_packing_missed_by_best_fit_decreasing():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    configurations, bin_counts = solve_configurations(
        np.array(list(histogram)), np.array(list(histogram.values())), 100
    )
    used_configurations = {
        tuple(row): round(count)
        for row, count in zip(configurations.tolist(), bin_counts)
        if count > 0.5
    }
    assert used_configurations == {(1, 0, 1, 1): 600, (0, 2, 0, 2): 300}
    assert plan_linear_grouping(histogram, 100, 5, 1 / 8).bin_count == 900
    assert BinPlan(100).best_fit_decreasing(histogram).bin_count == 1100


def test_plan_for_billions_of_pieces_is_compact_and_wastes_less_than_one_group():
    histogram = {
        length: int(4e7 * np.exp(-length / 150)) + 1 for length in range(1, 513)
    }
    plan = plan_linear_grouping(histogram, 512, 128, 1 / 8)
    assert plan.placed == histogram and len(plan.seating()[0]) < 20_000
    assert plan.bin_count * 512 < (1 + 1 / 128) * sum(
        length * count for length, count in histogram.items()
    )


def test_packed_pieces_are_contiguous_within_sequences(spark):
    rng = random.Random(2)
    lengths = [rng.choice([64, 7, rng.randint(1, 64)]) for _ in range(900)]
    rows = [
        (doc_id or None, 0, length, bytes([doc_id % 256]) * 4 * length)
        for doc_id, length in enumerate(lengths)
    ]
    rows += rows[:5]
    packed_df = pack_pieces(
        with_extra_columns(table(spark, PIECES_SCHEMA, rows), "offset", "row", "key"),
        64,
    ).cache()
    assert collect_rows(packed_df, "doc_id", "piece", "length", "ids") == collect_rows(
        table(spark, PIECES_SCHEMA, rows)
    )
    assert collect_rows(packed_df.select("row", "key").distinct()) == [("row", "key")]
    expected = defaultdict(bytes)
    for sequence_id, offset, ids in collect_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert 4 * offset == len(expected[sequence_id])
        expected[sequence_id] += ids
    assert (
        dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
        == expected
    )
    assert (
        max(map(len, expected.values())) == 4 * 64
        and len(expected) < 1.01 * sum(row[2] for row in rows) / 64
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_pack_pieces_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 64"):
        pack_pieces(table(spark, PIECES_SCHEMA, [(1, 0, length, b"")]), 64)


def test_shard_by_capacity_assigns_groups_by_best_fit_decreasing(spark):
    rows = [
        (1, "a", 3),
        (2, "a", 4),
        (3, "b", 6),
        (4, None, 2),
        (5, None, 2),
        (6, "c", 25),
        (7, "d", 2),
    ]
    rows += [(7, "d", None), (None, "e", -5)]
    sharded_df = shard_by_capacity(
        with_extra_columns(table(spark, MEMBERS_SCHEMA, rows), "slot", "row"),
        "owner",
        "size",
        ["doc_id"],
        10,
    )
    assert sharded_df.columns == ["doc_id", "owner", "size", "row", "shard", "slot"]
    assert dict(collect_rows(sharded_df, "owner", "shard")) == {
        "c": 0,
        "a": 1,
        "d": 1,
        "e": 1,
        "b": 2,
        None: 2,
    }
    assert collect_rows(sharded_df, "shard", "slot") == [
        (0, 0),
        *((1, n) for n in range(5)),
        *((2, n) for n in range(3)),
    ]


def test_shard_evenly_isolates_skewed_group_and_balances_other_shards(spark):
    rng = random.Random(4)
    rows = [
        (n, f"text {n // 2}", rng.randrange(20, 9000)) if n % 3 else (n, "copy", 4000)
        for n in range(3000)
    ]
    loads = Counter()
    shards_by_owner = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in shard_evenly(
        table(spark, MEMBERS_SCHEMA, rows), "owner", "size", ["doc_id"], 9
    ).collect():
        loads[row.shard] += row.size
        shards_by_owner[row.owner].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert (
        all(len(shards) == 1 for shards in shards_by_owner.values())
        and loads.pop(0) == 4000 * 1000
    )
    assert sorted(loads) == list(range(1, 9)) and max(loads.values()) < 1.005 * min(
        loads.values()
    )
    assert sum(map(len, slots_by_shard.values())) == 3000 and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_write_shards_orders_by_slot_and_splits_large_shard_across_tasks(
    spark, tmp_path
):
    sharded_df = spark.range(2000).selectExpr(
        "int(id < 100) AS shard", "if(id < 100, id, 1999 - id) AS slot"
    )
    with tables.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_shards(sharded_df, f"{tmp_path}/shards")
    files = [
        sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")) for shard in range(2)
    ]
    slots = [
        [
            slot
            for file in shard_files
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        for shard_files in files
    ]
    assert slots == [list(range(1900)), list(range(100))] and len(files[0]) > 4
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, f"{tmp_path}/shards")
    write_shards(sharded_df.limit(0), f"{tmp_path}/none")
    assert not list(tmp_path.glob("none/shard=*"))


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(table(spark, PIECES_SCHEMA, [])).collect() == []
    assert (
        shard_evenly(
            table(spark, MEMBERS_SCHEMA, []), "owner", "size", ["doc_id"], 4
        ).collect()
        == []
    )
