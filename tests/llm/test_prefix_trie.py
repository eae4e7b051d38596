"""Test the conversation trie against an in-memory reference, and its count-min sketch. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from gridframe.llm.count_min import CountMinSketch
from gridframe.llm.frames import fingerprint128, checkpoint_to_parquet
from gridframe.llm.prefix_trie import NODE_STAT_COLUMNS, build_prefix_trie
from tests.llm.corpus import with_extra_columns, table
from tests.tables import collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in conv_ids_by_prefix if prefix)

    def compute_node_stats(prefix):
        subtree = [
            other for other in conv_ids_by_prefix if other[: len(prefix)] == prefix
        ]
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids_by_prefix[prefix]
            if len(conversations[conv_id]) == len(prefix)
        )
        return (
            conv_ids_by_prefix[prefix][0],
            len(prefix),
            conv_ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(conv_ids_by_prefix[prefix]),
            child_counts[prefix],
            sum(not child_counts[other] for other in subtree),
            sum(
                (len(conv_ids_by_prefix[other]) - 1) * len(other[-1][1].encode())
                for other in subtree
                if other
            ),
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )

    return sorted(map(compute_node_stats, conv_ids_by_prefix), key=lambda row: row[:2])


def build_trie(spark, conversations, **options):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    conv_ids_df = table(
        spark, "conv_id long", [(conv_id,) for conv_id in conversations]
    )
    return build_prefix_trie(table(spark, TURNS_SCHEMA, rows), conv_ids_df, **options)


def collect_node_stats(trie):
    return collect_rows(trie.with_ending_hashes(), *NODE_STAT_COLUMNS, "ends_sha256")


@pytest.mark.parametrize(
    "sketch_bytes", [1, 400, 1 << 20], ids=["saturated", "crowded", "roomy"]
)
def test_trie_matches_reference_regardless_of_sketch_size(spark, sketch_bytes):
    rng = random.Random(5)
    turn_choices = [
        ("user", "hi"),
        ("user", "héllo"),
        ("assistant", "hi"),
        ("userh", "i"),
        ("", ""),
    ]
    conversations = {
        conv_id: rng.choices(turn_choices, [8, 2, 2, 1, 1], k=rng.randrange(9))
        for conv_id in rng.sample(range(-20_000, 20_000), 300)
    }
    assert collect_node_stats(
        build_trie(spark, conversations, sketch_bytes=sketch_bytes)
    ) == reference_trie(conversations)


def test_only_possibly_shared_prefixes_are_grouped(spark):
    conversations = {
        n: [("system", "be brief"), *(("user", f"{n} {i}") for i in range(5))]
        for n in range(1000)
    }
    trie = build_trie(spark, conversations)
    assert trie.nodes.count() == 5002
    assert 2 <= trie.grouped.count() < 60


def test_handles_skew_from_heavily_duplicated_conversation(spark):
    common_turns = [("user", "ping"), ("assistant", "pong")]
    conversations = {
        n: common_turns if n % 3 == 0 else [common_turns[0], ("assistant", str(n % 40))]
        for n in range(15_000)
    }
    assert collect_node_stats(build_trie(spark, conversations)) == reference_trie(
        conversations
    )


def test_long_conversations_split_into_blocks_match_reference(spark):
    long_conversation = [("user", str(i % 7)) for i in range(300)]
    conversations = {
        n: [*long_conversation[: 5 * (n % 9)], ("assistant", str(n % 4))]
        for n in range(20)
    }
    conversations |= {
        7: long_conversation,
        11: [*long_conversation[:250], ("user", "bye")],
        12: [],
    }
    assert collect_node_stats(
        build_trie(spark, conversations, block_turns=8)
    ) == reference_trie(conversations)


def test_equal_prefixes_merge_regardless_of_block_boundaries(spark):
    turn_numbers_by_conv = {
        1: [None, -9, 0, 1],
        2: [0, 1, 2, 3],
        3: [3, 4, 100, 1 << 62],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
        for turn, text in zip(turn_numbers, "abcd")
    ]
    expected = reference_trie(
        dict.fromkeys(turn_numbers_by_conv, [("user", text) for text in "abcd"])
    )
    assert (
        collect_node_stats(
            build_prefix_trie(table(spark, TURNS_SCHEMA, rows), block_turns=4)
        )
        == expected
    )


def test_block_splitting_handles_identical_turn_numbers(spark):
    user_turn = ("user", "again")
    assistant_turn = ("assistant", "yes")
    conversations = {
        1: [assistant_turn] * 40 + [user_turn] * 110,
        2: [assistant_turn] * 40 + [user_turn] * 70,
        3: [assistant_turn, user_turn],
    }
    rows = [
        (conv_id, None, *turn)
        for conv_id, turns in conversations.items()
        for turn in turns
    ]
    random.Random(4).shuffle(rows)
    assert collect_node_stats(
        build_prefix_trie(table(spark, TURNS_SCHEMA, rows), block_turns=30)
    ) == reference_trie(conversations)


def test_handles_nulls_duplicates_long_texts_and_extra_columns(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, -1, "", ""),
        (2, 7, "user", long_text),
        (2, 7, "user", long_text),
        (3, 0, None, ""),
        (3, 1, "user", long_text + "!"),
        (None, 0, "user", "lost"),
    ]
    empty_turn = ("", "")
    long_turn = ("user", long_text)
    expected = reference_trie(
        {
            1: [empty_turn, long_turn],
            2: [empty_turn, long_turn, long_turn],
            3: [empty_turn, ("user", long_text + "!")],
        }
    )
    assert (
        collect_node_stats(
            build_prefix_trie(
                with_extra_columns(
                    table(spark, TURNS_SCHEMA, rows),
                    "depth",
                    "depth",
                    "digest",
                    "content",
                )
            )
        )
        == expected
    )


def test_tied_turns_are_ordered_deterministically(spark):
    tied_turns = [(0, "user", "b"), (0, "user", "a"), (0, "assistant", "c")]
    trie = build_prefix_trie(
        table(
            spark,
            TURNS_SCHEMA,
            [(1, *turn) for turn in tied_turns]
            + [(2, *turn) for turn in tied_turns[::-1]],
        )
    )
    nodes = collect_rows(trie.with_turns(), "depth", "n_convs", "role")
    assert nodes == [(0, 2, None), (1, 2, "assistant"), (2, 2, "user"), (3, 2, "user")]


def test_conversations_can_be_reconstructed_from_nodes(spark):
    rng = random.Random(2)
    conversations = {
        n: [("user", rng.choice("ab")) for _ in range(rng.randrange(7))]
        for n in range(60)
    }
    trie = build_trie(spark, conversations)
    nodes = trie.with_turns().collect()
    nodes_by_digest = {node.digest: node for node in nodes}
    nodes_by_key = {(node.conv_id, node.depth): node for node in nodes}

    def reconstruct_turns(node):
        return (
            [
                *reconstruct_turns(nodes_by_key[node.parent_conv_id, node.depth - 1]),
                (node.role, node.text),
            ]
            if node.depth
            else []
        )

    assert {
        ending.conv_id: reconstruct_turns(nodes_by_digest[ending.digest])
        for ending in trie.endings.collect()
    } == conversations


@pytest.mark.parametrize(
    "conversations", [{}, {4: []}, {4: [("user", "a"), ("user", "a")]}], ids=str
)
def test_handles_zero_or_one_conversation(spark, conversations):
    assert collect_node_stats(build_trie(spark, conversations)) == reference_trie(
        conversations
    )


def test_multi_stripe_sketch_never_reports_duplicate_key_as_unique(spark):
    ids_df = spark.range(0, 400_000, 1, 4).selectExpr("id % 300000 AS id")
    keys_df = checkpoint_to_parquet(ids_df.withColumn("key", fingerprint128("id")))
    flagged_df = keys_df.withColumn(
        "single", CountMinSketch.of(keys_df, "key").is_single("key")
    )
    counts = flagged_df.selectExpr(
        "count_if(single AND id < 100000)", "count_if(single AND id >= 100000)"
    ).first()
    assert counts[0] == 0 and counts[1] > 0.98 * 200_000
