"""PCA whitening of embeddings using the covariance of the distinct vectors, optionally weighted by duplicate count.

Vectors are deduplicated first, so a vector shared by many rows is multiplied and whitened only once. Only the mean and
the covariance matrix, whose sizes depend on the dimension alone, are collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size, struct, when

from gridframe.llm.arrays import to_list_array, column_to_numpy
from gridframe.llm.frames import (
    derive_columns,
    fingerprint128,
    salted_left_join,
    slice_batches,
    checkpoint_to_parquet,
    unpack_row_struct,
    pack_row_struct,
)
from gridframe.llm.vectors import is_finite, to_matrix

# Eigenvalues below this fraction of the largest are too close to rounding error to divide by safely.
_MIN_VARIANCE_RATIO = 1e-11
# Larger elements could overflow when squared, and a single such vector would corrupt the covariance matrix.
_MAX_ABS_COMPONENT = 1e140


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: total ``weight``, ``mean``, unit principal ``axes`` as columns and their ``variances``."""

    weight: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, vectors: DataFrame, n_components: int | None = None) -> "Whitening":
        """Fit a model to the ``embedding`` and ``weight`` columns.

        Axes are sorted by descending variance and signed so that their largest-magnitude element is positive.
        Zero-variance directions cannot be whitened, so the model may have fewer than ``n_components`` axes.
        """
        weight, mean, covariance = weighted_covariance(vectors, "embedding")
        variances, axes = np.linalg.eigh(covariance)
        top_indices = np.flatnonzero(
            variances > _MIN_VARIANCE_RATIO * variances.max(initial=0)
        )[::-1][:n_components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
        return cls(
            weight,
            mean,
            axes[:, top_indices] * signs,
            variances[top_indices],
            float(covariance.trace()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save``. The round trip is bit-exact."""
        weight, mean, flat_axes, variances, total_variance = spark.read.parquet(
            path
        ).first()
        axes = np.reshape(flat_axes, (len(mean), len(variances)))
        return cls(weight, np.array(mean), axes, np.array(variances), total_variance)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, so that later vectors can be projected into the same space."""
        fields = {
            name: [np.ravel(value) if np.ndim(value) else value]
            for name, value in vars(self).items()
        }
        spark.createDataFrame(pa.table(fields)).write.parquet(path)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Replace ``embedding`` with ``whitened``. Embeddings must be finite and match the model's dimension."""
        broadcast_params = vectors.sparkSession.sparkContext.broadcast(
            (self.mean, self.axes / np.sqrt(self.variances))
        )

        def project(embeddings: pa.Array) -> list[pa.Array]:
            mean, projection = broadcast_params.value
            whitened = (to_matrix(embeddings) - mean) @ projection
            return [
                to_list_array(
                    whitened.ravel(), np.arange(len(whitened) + 1) * whitened.shape[1]
                )
            ]

        return derive_columns(
            vectors, ["embedding"], "whitened array<double>", lambda: project
        )


@dataclass(frozen=True)
class WhitenedEmbeddings:
    """All ``rows`` with ``whitened`` added, the ``model``, and the weighted distinct vectors before and after whitening."""

    rows: DataFrame
    model: Whitening
    distinct: DataFrame
    whitened: DataFrame

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the covariance of all whitened vectors and the identity."""
        covariance = weighted_covariance(self.whitened, "whitened")[2]
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def whiten_embeddings(
    df: DataFrame, n_components: int | None = None, count_copies: bool = True
) -> WhitenedEmbeddings:
    """Add ``whitened``, the top principal components scaled to unit variance, to ``df`` (``vec_id``, ``embedding``).

    With ``count_copies`` every row has equal weight in the fit; otherwise every distinct vector does. A vector is
    excluded from the fit and gets null if it is null or empty, contains a null, a non-finite value or a magnitude of
    1e140 or more, or differs from the most common dimension (the larger one on a tie). Duplicate rows and rows with a
    null id are preserved, and other columns pass through unless named ``whitened``. Axes with equal variance form an
    arbitrary orthogonal basis. Empty input produces an empty result and a model with no axes.
    """
    vector_counts = _count_distinct_vectors(df)
    dimension_counts = vector_counts.groupBy(size("embedding").alias("length")).agg(
        F.sum("copies").alias("rows")
    )
    dimension = (
        dimension_counts.agg(F.max(struct("rows", "length"))["length"]).first()[0] or 0
    )
    distinct_vectors = _add_weights(vector_counts, dimension, count_copies)
    return _whiten_and_join(
        df, distinct_vectors, Whitening.fit(distinct_vectors, n_components)
    )


def apply_whitening(
    df: DataFrame, model: Whitening, count_copies: bool = True
) -> WhitenedEmbeddings:
    """Whiten embeddings with an existing ``model``, for queries or new rows that must share its vector space.

    Invalid rows are handled as in ``whiten_embeddings``, and a vector whose dimension differs from the model's gets
    null. ``identity_error`` then measures how far the covariance of these vectors has drifted from the training data.
    """
    return _whiten_and_join(
        df,
        _add_weights(_count_distinct_vectors(df), len(model.mean), count_copies),
        model,
    )


def weighted_covariance(
    vectors: DataFrame, column: str
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the total ``weight``, mean and population covariance of the materialized vectors in ``column``.

    The first pass computes the mean and the second multiplies centered vectors, so a large common offset does not
    cause a loss of precision.
    """

    def weighted_sums(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.append(weights @ points, weights.sum())

    totals = _sum_over_batches(vectors, column, weighted_sums)
    if not len(totals):
        return 0, np.zeros(0), np.zeros((0, 0))
    total_weight = totals[-1]
    mean = totals[:-1] / totals[-1]

    def centered_moment_sums(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centered = points - mean
        return np.vstack(
            [weights @ centered, (centered.T * weights) @ centered]
        ).ravel()

    moments = (
        _sum_over_batches(vectors, column, centered_moment_sums).reshape(
            len(mean) + 1, len(mean)
        )
        / total_weight
    )
    # The mean of the centered vectors is the rounding error of the first pass, so correct both results for it.
    return (
        round(total_weight),
        mean + moments[0],
        moments[1:] - np.outer(moments[0], moments[0]),
    )


def _count_distinct_vectors(df: DataFrame) -> DataFrame:
    valid_vectors = df.select("embedding").filter(
        is_finite("embedding", _MAX_ABS_COMPONENT)
    )
    return checkpoint_to_parquet(
        valid_vectors.groupBy("embedding").agg(count("*").alias("copies"))
    )


def _add_weights(
    vector_counts: DataFrame, dimension: int, count_copies: bool
) -> DataFrame:
    weight = col("copies") if count_copies else lit(1)
    return vector_counts.filter(size("embedding") == dimension).withColumn(
        "weight", weight
    )


def _whiten_and_join(
    df: DataFrame, distinct_vectors: DataFrame, model: Whitening
) -> WhitenedEmbeddings:
    """Whiten each distinct vector once and join the results back to ``df``."""
    whitened = checkpoint_to_parquet(
        model.transform(distinct_vectors.withColumn("key", fingerprint128("embedding")))
    )
    # Invalid vectors get a join key derived from their id, which matches nothing and avoids skew.
    is_valid = expr(
        f"size(row.embedding) = {len(model.mean)} AND {is_finite('row.embedding', _MAX_ABS_COMPONENT)}"
    )
    join_key = when(is_valid, fingerprint128("row.embedding")).otherwise(
        fingerprint128(lit("unusable"), "row.vec_id")
    )
    joined = salted_left_join(
        pack_row_struct(df).withColumn("key", join_key),
        whitened,
        "key",
        "copies",
        col("row.vec_id"),
    )
    return WhitenedEmbeddings(
        unpack_row_struct(joined, whitened=col("whitened")),
        model,
        distinct_vectors,
        whitened,
    )


def _sum_over_batches(
    vectors: DataFrame,
    column: str,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches of vectors and weights. Spark adds the per-partition sums element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch_fn(to_matrix(batch[column]), column_to_numpy(batch["weight"]))
            for batch in slice_batches(batches, column)
        )
        if np.ndim(total):
            yield pa.record_batch({"entry": np.arange(len(total)), "value": total})

    partial_sums = vectors.selectExpr(column, "double(weight) AS weight").mapInArrow(
        sum_partition, "entry long, value double"
    )
    return column_to_numpy(
        partial_sums.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")["value"]
    )
