"""A prefix trie of conversations, showing which prefixes they share and how much text deduplicating them would save.

Most prefixes are unique to one conversation. A count-min sketch of the prefix digests proves this for nearly all of
them, so their nodes are written without a shuffle. Only the remaining prefixes are shuffled and grouped exactly.

The trie is never traversed level by level. A node is *owned* by its member with the smallest id, so each conversation
owns at most one contiguous *branch* at the end of its path. A node's subtree is the rest of its owner's branch plus the
full branches of its other members, so every subtree total can be computed as a sum over members.

Nor are whole conversations collected: depths, digests and savings are running totals over blocks of turns.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length

from gridframe.functions.expressions import exprs
from gridframe.llm.count_min import SKETCH_BYTES, CountMinSketch
from gridframe.llm.frames import (
    fingerprint128,
    salted_left_join,
    slice_batches,
    checkpoint_to_parquet,
)
from gridframe.llm.running import BLOCK_ROWS, assign_ordered_blocks, add_running_totals

NODE_STAT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]

_NODE_COLUMNS = [*NODE_STAT_COLUMNS, "n_ends", "digest"]
_TURN_ORDER = ["turn", "role", "content"]
_IDS_PER_CHUNK = 4096
_HASHES_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """Trie nodes, split into those ``grouped`` exactly and the ``singles`` that the sketch proved unique.

    A node is identified by the ``digest`` of its turns, or by ``conv_id`` (its smallest member) and ``depth``. It has
    ``n_convs`` members, of which ``n_ends`` end at the node, and ``n_children`` children. Its subtree, including
    itself, has ``n_leaves`` leaves and saves ``saved_tokens``: the sum of each node's text size in UTF-8 bytes times
    ``n_convs - 1``. ``parent_conv_id`` is null for the root. ``endings`` maps each ``conv_id`` to its final ``digest``,
    ``places`` maps each ``conv_id`` and ``depth`` to a ``content`` hash, and ``turns`` maps hashes to role and text.
    """

    grouped: DataFrame
    singles: DataFrame
    endings: DataFrame
    places: DataFrame
    turns: DataFrame

    @property
    def nodes(self) -> DataFrame:
        """All nodes of the trie."""
        return self.grouped.unionByName(self.singles)

    def with_turns(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn: the prefix-deduplicated conversations."""
        nodes_df = self.nodes.join(
            self.places.hint("merge"), ["conv_id", "depth"], "left"
        )
        texts_df = checkpoint_to_parquet(
            self.turns.groupBy("content", "role", "text").count()
        )
        return salted_left_join(
            nodes_df, texts_df, "content", "count", col("digest")
        ).drop("content", "count")

    def with_ending_hashes(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-separated ids ending at each node."""
        hashes_df = _hash_conv_ids(self.endings.filter("NOT is_single"))
        grouped_df = self.grouped.join(hashes_df.hint("merge"), "digest", "left")
        return grouped_df.selectExpr(
            *_NODE_COLUMNS, "coalesce(sha256, sha2('', 256)) AS ends_sha256"
        ).unionByName(
            self.singles.selectExpr(
                *_NODE_COLUMNS,
                "sha2(if(n_ends = 1, string(conv_id), ''), 256) AS ends_sha256",
            )
        )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    sketch_bytes: int = SKETCH_BYTES,
    block_turns: int = BLOCK_ROWS,
) -> PrefixTrie:
    """Build the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with one node per distinct prefix.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then by a hash of the text. A null role or
    text is treated as empty, and a duplicate row counts as another turn. Rows with a null ``conv_id`` and all other
    columns are ignored. Texts are hashed in full on the map side and never shuffled. ``conv_ids`` may include
    conversations with no turns, which end at the root. Empty input gives no nodes. Each task sorts about
    ``block_turns`` turns of a conversation at a time, even if they all have the same turn number. The result does not
    depend on ``block_turns`` or ``sketch_bytes``.
    """
    hashed_df = _hash_turns(turns)
    blocks_df = assign_ordered_blocks(
        checkpoint_to_parquet(hashed_df.drop("text")),
        "conv_id",
        _TURN_ORDER,
        block_turns,
    )
    prefixes_df = checkpoint_to_parquet(_build_prefix_rows(blocks_df, conv_ids))
    sketch = CountMinSketch.of(prefixes_df, "digest", sketch_bytes)
    in_tail = (col("depth") > 0) & sketch.is_single("parent")
    flagged_df = checkpoint_to_parquet(
        prefixes_df.withColumns(
            {"in_tail": in_tail, "is_single": in_tail | sketch.is_single("digest")}
        )
    )

    members_df = flagged_df.filter("NOT is_single")
    branch_nodes_df = checkpoint_to_parquet(
        _build_branch_nodes(members_df, flagged_df.filter("is_single AND NOT in_tail"))
    )
    totals_df = checkpoint_to_parquet(
        _with_subtree_totals(branch_nodes_df, members_df, block_turns)
    )
    heads_df = _to_singleton_nodes(branch_nodes_df.filter("is_single"))
    tails_df = _to_singleton_nodes(flagged_df.filter("in_tail")).selectExpr(
        "*", "conv_id AS parent_conv_id"
    )
    linked_df = checkpoint_to_parquet(
        _add_parent_conv_id(totals_df.unionByName(heads_df), totals_df)
    )
    return PrefixTrie(
        grouped=linked_df.filter("NOT is_single").select(*_NODE_COLUMNS),
        singles=linked_df.filter("is_single")
        .select(*_NODE_COLUMNS)
        .unionByName(tails_df.select(*_NODE_COLUMNS)),
        endings=flagged_df.filter("n_ends = 1").select(
            "conv_id", "digest", "is_single"
        ),
        places=_with_depths(blocks_df).select("conv_id", "depth", "content"),
        turns=hashed_df.select("content", "role", "text"),
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's ``content`` hash and its text size in ``bytes``."""
    normalized_df = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    return normalized_df.withColumns(
        {
            "content": fingerprint128("role", "text"),
            "bytes": octet_length("text").cast("long"),
        }
    )


def _with_depths(hashed_df: DataFrame) -> DataFrame:
    return add_running_totals(hashed_df, "conv_id", _TURN_ORDER, "sum", depth="1")


def _build_prefix_rows(hashed_df: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one row per conversation and depth from 0. A prefix digest XORs the hashes of (depth, content) pairs."""
    turn_hashes_df = _with_depths(hashed_df).withColumn(
        "link", fingerprint128("depth", "content")
    )
    prefixes_df = add_running_totals(
        turn_hashes_df,
        "conv_id",
        ["depth"],
        "bit_xor",
        high="link.high",
        low="link.low",
    ).selectExpr(
        "conv_id",
        "depth",
        "bytes",
        "struct(high, low) AS digest",
        "struct(high ^ link.high AS high, low ^ link.low AS low) AS parent",
        "bigint(depth = final_depth) AS n_ends",
    )
    ids_df = hashed_df.selectExpr("conv_id", "0L AS n_ends")
    if conv_ids is not None:
        ids_df = ids_df.union(conv_ids.selectExpr("bigint(conv_id)", "1L").dropna())
    zero_digest = "struct(0L AS high, 0L AS low)"
    roots_df = ids_df.groupBy("conv_id").agg(F.min("n_ends").alias("n_ends"))
    return prefixes_df.unionByName(
        roots_df.selectExpr(
            "*",
            "0L AS depth",
            "0L AS bytes",
            f"{zero_digest} AS digest",
            f"{zero_digest} AS parent",
        )
    )


def _build_branch_nodes(members_df: DataFrame, heads_df: DataFrame) -> DataFrame:
    """Group members into nodes, add the first node of each unique suffix, and compute the bytes ``saved`` per node."""
    grouped_df = members_df.groupBy(
        "digest", "parent", "depth", "bytes", "is_single"
    ).agg(
        *exprs(
            "min(conv_id) AS conv_id", "count(*) AS n_convs", "sum(n_ends) AS n_ends"
        )
    )
    return grouped_df.unionByName(
        heads_df.selectExpr("* EXCEPT (in_tail)", "1L AS n_convs")
    ).selectExpr("* EXCEPT (bytes)", "(n_convs - 1) * bytes AS saved")


def _with_subtree_totals(
    branch_nodes_df: DataFrame, members_df: DataFrame, block_turns: int
) -> DataFrame:
    """Return the grouped nodes with subtree totals. A member adds a child if it continues and owns the next node."""
    branches_df = branch_nodes_df.groupBy("conv_id").agg(
        *exprs(
            "sum(saved) AS branch_saved",
            "max(n_convs IN (1, n_ends)) AS has_leaf",
            "min(depth) AS branch_depth",
        )
    )
    block_expr = f"depth div {block_turns} AS block"
    members_df = members_df.selectExpr("*", block_expr)
    replicated_df = (
        members_df.select("conv_id", "block")
        .distinct()
        .join(branches_df.hint("merge"), "conv_id")
    )
    member_totals_df = (
        members_df.join(replicated_df.hint("merge"), ["conv_id", "block"])
        .groupBy("digest")
        .agg(
            *exprs(
                "count_if(n_ends = 0 AND branch_depth <= depth + 1) AS n_children",
                "count_if(has_leaf) AS n_leaves",
                "sum(branch_saved) AS members_saved",
            )
        )
    )
    grouped_df = branch_nodes_df.filter("NOT is_single").selectExpr("*", block_expr)
    return (
        add_running_totals(
            grouped_df, "conv_id", ["depth"], "sum", saved_so_far="saved"
        )
        .join(member_totals_df.hint("merge"), "digest")
        .selectExpr(
            *branch_nodes_df.columns,
            "n_children",
            "n_leaves",
            "members_saved - saved_so_far + saved AS saved_tokens",
        )
        .drop("saved")
    )


def _to_singleton_nodes(prefixes_df: DataFrame) -> DataFrame:
    stat_exprs = (
        "1L AS n_convs",
        "1 - n_ends AS n_children",
        "1L AS n_leaves",
        "0L AS saved_tokens",
    )
    return prefixes_df.selectExpr(
        "digest", "parent", "depth", "is_single", "conv_id", "n_ends", *stat_exprs
    )


def _add_parent_conv_id(nodes_df: DataFrame, grouped_df: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. An ungrouped parent has only one member, so it shares the node's ``conv_id``."""
    parents_df = grouped_df.selectExpr(
        "digest AS parent", "conv_id AS owner", "n_children AS siblings"
    )
    return salted_left_join(
        nodes_df, parents_df, "parent", "siblings", col("conv_id")
    ).selectExpr(
        "* EXCEPT (parent, owner, siblings)",
        "if(depth > 0, coalesce(owner, conv_id), NULL) AS parent_conv_id",
    )


def _hash_conv_ids(endings_df: DataFrame) -> DataFrame:
    """Return the ``sha256`` of each digest's ids. Chunks are sorted and serialised in parallel, then hashed in order."""

    def iter_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row for batch in slice_batches(batches, "ids") for row in batch.to_pylist()
        )
        for digest, chunks in groupby(rows, itemgetter("digest")):
            hasher = hashlib.sha256(next(chunks)["ids"])
            for chunk in chunks:
                hasher.update(b"," + chunk["ids"])
            yield {"digest": digest, "sha256": hasher.hexdigest()}

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_hashes(batches), _HASHES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows))

    chunks_df = endings_df.groupBy(
        "digest", expr(f"conv_id div {_IDS_PER_CHUNK}").alias("chunk")
    ).agg(
        expr(
            "binary(array_join(cast(sort_array(collect_list(conv_id)) AS array<string>), ',')) AS ids"
        )
    )
    sorted_df = chunks_df.repartition("digest").sortWithinPartitions("digest", "chunk")
    return sorted_df.mapInArrow(
        hash_chunks, "digest struct<high: long, low: long>, sha256 string"
    )
