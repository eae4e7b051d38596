"""Candidate generation for a set similarity join: find the tiles of ranked sets that share prefix n-grams.

Candidates list the sets (``node``) to compare for each tile pair (``high``, ``low``). An n-gram that occurs in many
tiles is a hot key: its tiles are hashed into salted splits (``share``), and it is joined one split at a time.

Counting similar pairs requires ``all_meetings``. Finding connected components needs far fewer comparisons in a large
cluster of near-duplicates: its tiles are first compared along a tree, and then only the sets still outside its
component are compared with the rest.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    max_by,
    min_by,
    struct,
)

from gridframe.llm.frames import checkpoint_to_parquet

_TILES_PER_SPLIT = 16


@dataclass(frozen=True)
class PrefixIndex:
    """``postings`` lists the ``nodes`` per prefix ``token`` and ``tile``; ``shared`` keeps only multi-tile tokens."""

    postings: DataFrame
    shared: DataFrame
    threshold: Fraction

    @classmethod
    def build(cls, tiled_df: DataFrame, threshold: Fraction) -> "PrefixIndex":
        """Build an inverted index of sets with ``tile``, ``node``, ``size``, ranked ``tokens`` and ``prefix`` length."""
        postings = checkpoint_to_parquet(
            tiled_df.selectExpr(
                "tile",
                "node",
                "size",
                "size(tokens) AS stored",
                "slice(tokens, 1, prefix) AS prefix",
            )
            .selectExpr(
                "tile", "node", "size", "stored", "posexplode(prefix) AS (place, token)"
            )
            .groupBy("token", "tile")
            .agg(
                F.min("size").alias("smallest"),
                F.max("size").alias("largest"),
                F.max(expr("bigint(stored - place)")).alias("rest"),
                collect_list("node").alias("nodes"),
            )
        )
        split_counts = postings.groupBy("token").count().filter("count > 1")
        split_counts = checkpoint_to_parquet(
            split_counts.selectExpr(
                "token", f"ceil(count / {_TILES_PER_SPLIT}) AS shares"
            )
        )
        shared = checkpoint_to_parquet(postings.join(split_counts, "token"))
        return cls(
            postings,
            shared.selectExpr("*", "pmod(xxhash64(tile), shares) AS share"),
            threshold,
        )

    @property
    def crowded(self) -> DataFrame:
        """The postings of hot n-grams, which have more than one split."""
        return self.shared.filter("shares > 1")

    def all_meetings(self) -> DataFrame:
        """Return candidates covering every pair of sets that can reach the similarity threshold."""
        return _collect_tile_pair_nodes(
            self._across(self.shared, _replicate_across_splits(self.shared)).union(
                self._within()
            )
        )

    def first_meetings(self) -> DataFrame:
        """Like ``all_meetings``, but for a hot n-gram, pair each tile only with the first tile of its parent split.

        Split n is the parent of splits 2n and 2n + 1, which limits the number of pairs per tile.
        """
        non_hot_df = self.shared.filter("shares = 1")
        first_tiles_df = self.crowded.groupBy("token", "share").agg(
            min_by(struct("*"), "tile").alias("first")
        )
        parents_df = first_tiles_df.select("first.*").withColumn(
            "share", expr("explode(array(2 * share, 2 * share + 1))")
        )
        tree_pairs_df = self._across(self.crowded, parents_df, "a.tile <> b.tile")
        return _collect_tile_pair_nodes(
            self._across(non_hot_df, non_hot_df)
            .union(tree_pairs_df)
            .union(self._within())
        )

    def remaining_meetings(self, components_df: DataFrame) -> DataFrame:
        """Return candidates covering every pair skipped by ``first_meetings``, unless both sets have the same root.

        ``components_df`` gives the ``tile`` and component ``root`` of every ``node``. Each hot n-gram has one dominant
        root. Sets with other roots (``strays``) are compared with all sets of that n-gram. The choice of dominant root
        affects only performance.
        """
        dominant_roots_df = checkpoint_to_parquet(
            self.crowded.selectExpr(
                "token", "array_min(nodes) AS node", "size(nodes) AS weight"
            )
            .join(components_df, "node")
            .groupBy("token", "root")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("token")
            .agg(max_by("root", struct("weight", "root")).alias("root"))
        )
        members_df = components_df.groupBy("tile", "root").agg(
            collect_list("node").alias("members")
        )
        hot_postings_df = checkpoint_to_parquet(
            self.crowded.join(dominant_roots_df, "token")
            .join(members_df, ["tile", "root"], "left")
            .selectExpr(
                "* EXCEPT (root, members)",
                "array_except(nodes, coalesce(members, array())) AS strays",
            )
        )
        non_dominant_df = hot_postings_df.filter("size(strays) > 0").withColumn(
            "nodes", col("strays")
        )
        dedup_condition = (
            "a.tile > b.tile OR a.tile < b.tile AND size(a.strays) < size(a.nodes)"
        )
        return _collect_tile_pair_nodes(
            self._across(
                hot_postings_df,
                _replicate_across_splits(non_dominant_df),
                dedup_condition,
            )
        )

    def _within(self) -> DataFrame:
        return self.postings.filter("size(nodes) > 1").selectExpr(
            "tile AS high", "tile AS low", "nodes"
        )

    def _across(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        pair_condition: str = "a.tile > b.tile",
    ) -> DataFrame:
        """Return the pairs of postings that satisfy ``pair_condition`` and pass the length and positional filters."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        join_condition = f"""a.token = b.token AND a.share = b.share AND ({pair_condition})
            AND {denominator} * least(a.largest, b.largest) >= {numerator} * greatest(a.smallest, b.smallest)
            AND {numerator + denominator} * least(a.rest, b.rest) >= {numerator} * (a.smallest + b.smallest)"""
        pair_exprs = [
            "greatest(a.tile, b.tile) AS high",
            "least(a.tile, b.tile) AS low",
            "concat(a.nodes, b.nodes) AS nodes",
        ]
        return (
            left_df.alias("a")
            .join(right_df.alias("b"), expr(join_condition))
            .selectExpr(*pair_exprs)
        )


def _replicate_across_splits(postings: DataFrame) -> DataFrame:
    return postings.withColumn("share", expr("explode(sequence(0L, shares - 1))"))


def _collect_tile_pair_nodes(pairs_df: DataFrame) -> DataFrame:
    distinct_nodes = array_distinct(flatten(collect_set("nodes")))
    grouped_df = pairs_df.groupBy("high", "low").agg(distinct_nodes.alias("nodes"))
    return grouped_df.select("high", "low", explode("nodes").alias("node"))
