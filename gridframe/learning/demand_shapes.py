"""Cluster daily demand shapes across all cases and zones with k-means.

MLlib's k-means uses a random initialization that depends on the partitioning. Initializing from the daily peak hour
instead makes the clusters deterministic, and at least as compact as grouping by peak hour alone.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridframe.functions.calendar import HOURS_PER_DAY
from gridframe.functions.expressions import exprs
from gridframe.keys import ZONE_YEAR_KEY
from gridframe.operators.sequences import collect_complete_days
from gridframe.sources.stored import StoredTable
from gridframe.workspace import materialize

Labeller = Callable[[np.ndarray], np.ndarray]

_SAME_SHAPE_TOLERANCE = 1e-18


@dataclass(frozen=True)
class _Clustering:
    """A cluster assignment function and its statistics from one pass over all shapes."""

    labeller: Labeller
    labels: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    relabelled_share: float
    outliers: list[list[float]]


def cluster_demand_shapes(
    loads: DataFrame,
    out_dir: str,
    cluster_count: int = 4,
    tolerance: float = 0.01,
    max_passes: int = 1000,
) -> DataFrame:
    """Assign each complete zone-day to a cluster and write the centroids to the ``mean_shapes`` table.

    A shape is a day's demand divided by its mean. ``tolerance`` is the maximum fraction of days that may be closer to
    another cluster's centroid. Raises ``RuntimeError`` and writes nothing if not converged within ``max_passes``.
    """
    daily_profiles = materialize(
        collect_complete_days(loads, ZONE_YEAR_KEY, "demand_mw")
        .selectExpr(
            "*",
            f"aggregate(profile, 0D, (so_far, mw) -> so_far + mw) / {HOURS_PER_DAY} AS mean_mw",
        )
        .filter("mean_mw > 0")
    )
    clustering = _run_kmeans(daily_profiles, cluster_count, tolerance, max_passes)
    mean_shapes = pa.table(
        {
            "cluster_no": pa.array(range(len(clustering.means)), pa.int32()),
            "day_count": pa.array(clustering.sizes.tolist(), pa.int64()),
            "mean_shape": pa.array(clustering.means.tolist(), pa.list_(pa.float64())),
        }
    )
    spark = daily_profiles.sparkSession
    StoredTable(spark, f"{out_dir}/mean_shapes").publish(
        spark.createDataFrame(mean_shapes)
    )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = _normalize_profiles(batch)
            cluster_ids = np.searchsorted(
                clustering.labels, clustering.labeller(shapes)
            )
            squared_distances = ((shapes - clustering.means[cluster_ids]) ** 2).sum(
                axis=1
            )
            labelled_batch = batch.drop_columns(["profile"]).append_column(
                "cluster_no", pa.array(cluster_ids, pa.int32())
            )
            yield labelled_batch.append_column(
                "distance_sq", pa.array(squared_distances)
            )

    return daily_profiles.mapInArrow(
        assign_clusters,
        daily_profiles.selectExpr(
            "* EXCEPT (profile)", "0 AS cluster_no", "0D AS distance_sq"
        ).schema,
    )


def _run_kmeans(
    daily_profiles: DataFrame, cluster_count: int, tolerance: float, max_passes: int
) -> _Clustering:
    """Run Lloyd's algorithm with one Spark job per pass, reseeding empty clusters from the worst-fitting shapes."""
    initial_labeller = partial(_label_by_peak_hour, cluster_count)
    current = _compute_cluster_stats(
        daily_profiles, initial_labeller, initial_labeller, None
    )
    for _ in range(max_passes):
        if not len(current.means):
            return current
        centres = np.array(
            [*current.means, *current.outliers[: cluster_count - len(current.means)]]
        )
        updated = _compute_cluster_stats(
            daily_profiles, partial(_nearest, centres), current.labeller, centres
        )
        has_all_clusters = len(current.means) == cluster_count or (
            len(centres) == len(current.means) and not updated.outliers
        )
        if has_all_clusters and updated.relabelled_share <= tolerance:
            return current
        current = updated
    raise RuntimeError(f"The demand shapes did not settle within {max_passes} passes.")


def _compute_cluster_stats(
    daily_profiles: DataFrame,
    labeller: Labeller,
    previous_labeller: Labeller,
    centres: np.ndarray | None,
) -> _Clustering:
    """Aggregate per-batch partial sums in Spark, collecting only one row per cluster to the driver."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shapes in map(_normalize_profiles, batches):
            labels = labeller(shapes)
            is_relabelled = labels != previous_labeller(shapes)
            squared_distances = (
                np.zeros(len(shapes))
                if centres is None
                else ((shapes - centres[labels]) ** 2).sum(axis=1)
            )
            rows = []
            for label in np.unique(labels):
                in_cluster = labels == label
                max_distance = squared_distances[in_cluster].max()
                rows.append(
                    {
                        "label": int(label),
                        "size": int(in_cluster.sum()),
                        "moved": int(is_relabelled[in_cluster].sum()),
                        "sums": shapes[in_cluster].sum(axis=0).tolist(),
                        "worst": (
                            [
                                max_distance,
                                *max(
                                    shapes[
                                        in_cluster & (squared_distances == max_distance)
                                    ].tolist()
                                ),
                            ]
                            if max_distance
                            else [0.0]
                        ),
                    }
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    hourly_sums_sql = ", ".join(f"sum(sums[{hour}])" for hour in range(HOURS_PER_DAY))
    clusters = sorted(
        daily_profiles.selectExpr("profile", "mean_mw")
        .mapInArrow(
            compute_partial_sums,
            "label bigint, size bigint, moved bigint, sums array<double>, worst array<double>",
        )
        .groupBy("label")
        .agg(
            *exprs(
                "sum(size) AS size",
                "sum(moved) AS moved",
                f"array({hourly_sums_sql}) AS sums",
                "max(worst) AS worst",
            )
        )
        .collect()
    )
    sizes = np.array([cluster.size for cluster in clusters], dtype=int)
    farthest_points = sorted((cluster.worst for cluster in clusters), reverse=True)
    return _Clustering(
        labeller=labeller,
        labels=np.array([cluster.label for cluster in clusters]),
        sizes=sizes,
        # Round away floating-point differences caused by the nondeterministic order of the partial sums.
        means=np.array(
            [np.divide(cluster.sums, cluster.size) for cluster in clusters]
        ).round(12),
        relabelled_share=sum(cluster.moved for cluster in clusters)
        / max(sizes.sum(), 1),
        outliers=[
            point[1:] for point in farthest_points if point[0] > _SAME_SHAPE_TOLERANCE
        ],
    )


def _normalize_profiles(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["profile"].flatten().to_numpy().reshape(-1, HOURS_PER_DAY)
        / batch["mean_mw"].to_numpy()[:, None]
    )


def _label_by_peak_hour(parts: int, shapes: np.ndarray) -> np.ndarray:
    return shapes.argmax(axis=1) * parts // HOURS_PER_DAY


def _nearest(centres: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    return np.argmin(
        [((shapes - centre) ** 2).sum(axis=1) for centre in centres], axis=0
    )
