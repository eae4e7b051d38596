"""Connected components using alternating star operations (Kiveris et al., 2014) with partition-local contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from gridframe.llm.arrays import column_to_numpy
from gridframe.llm.frames import checkpoint_to_parquet

EDGE_SUMMARY_SCHEMA = "node long, root long, links long"


def connected_components(
    edges_df: DataFrame, edges_per_chunk: int = 1 << 20
) -> DataFrame:
    """Given (``node``, ``root``) edges, map each ``node`` to its component's minimum as ``root``, omitting the roots.

    Tasks contract about ``edges_per_chunk`` edges at a time, so a component never has to fit in one task's memory. The
    number of iterations is logarithmic in the component size, and each iteration is checkpointed.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield _contract_to_stars(pa.concat_batches(buffer))
                # Carry over the last edge in case its node has more edges in the next chunk.
                buffer = [batch[-1:]]
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    edges_df = edges_df.filter("node <> root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while True:
        sorted_df = edges_df.hint("rebalance", "node").sortWithinPartitions("node")
        edges_df = checkpoint_to_parquet(
            sorted_df.mapInArrow(contract_partition, "node long, root long").distinct()
        )
        endpoints_df = edges_df.selectExpr(
            "root AS low", "stack(2, node, 1, root, 0) AS (id, up)"
        )
        node_stats_df = endpoints_df.groupBy("id").agg(
            F.min("low").alias("low"),
            F.sum("up").alias("up"),
            count("*").alias("degree"),
        )
        if node_stats_df.filter("up > 0 AND degree > 1").isEmpty():
            return edges_df
        min_neighbours_df = node_stats_df.selectExpr("id AS root", "low")
        edges_df = (
            edges_df.join(min_neighbours_df, "root")
            .selectExpr("node", "low AS root")
            .distinct()
        )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node in ``range(num_nodes)``, given (``left``, ``right``) edges."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def summarize_edges(
    ids: np.ndarray, copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce edges to one row per connected ``node``, with a reachable ``root`` and its degree (``links``).

    ``left`` and ``right`` are indices into ``ids``. Each node represents ``copy_counts`` identical items, each of which
    adds to its neighbours' degrees. The summary preserves the connectivity of the input edges.
    """
    degrees = np.zeros(len(ids), np.int64)
    np.add.at(degrees, left, copy_counts[right])
    np.add.at(degrees, right, copy_counts[left])
    connected = np.flatnonzero(degrees)
    roots = find_local_roots(len(ids), left, right)
    return pa.record_batch(
        {
            "node": ids[connected],
            "root": ids[roots[connected]],
            "links": degrees[connected],
        }
    )


def classes(nodes_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``nodes_df`` (``node``, ``copies``), given all of its edge summaries."""
    summaries_df = checkpoint_to_parquet(
        summaries_df.groupBy("node", "root").agg(F.sum("links").alias("links"))
    )
    degrees_df = summaries_df.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        nodes_df.join(degrees_df, "node", "left")
        .join(connected_components(summaries_df), "node", "left")
        .withColumns(
            {
                "n_links": expr("copies - 1 + coalesce(links, 0)"),
                "component_id": coalesce("root", "node"),
            }
        )
        .drop("links", "root")
    )


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    ids, indices = np.unique(
        np.concatenate(
            [column_to_numpy(edges["node"]), column_to_numpy(edges["root"])]
        ),
        return_inverse=True,
    )
    roots = ids[
        find_local_roots(len(ids), indices[: len(edges)], indices[len(edges) :])
    ]
    return pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})
