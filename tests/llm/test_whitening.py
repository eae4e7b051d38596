"""Tests for embedding whitening, checked against a NumPy SVD of the full dataset."""

import math

import numpy as np
import pytest

from gridframe.llm.whitening import Whitening, apply_whitening, whiten_embeddings
from tests.llm.corpus import VECTORS_SCHEMA, with_extra_columns, table
from tests.tables import collect_rows


def reference_whitening(
    fit_vectors: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mean = np.array([math.fsum(column) for column in fit_vectors.T]) / len(fit_vectors)
    _, singular, axes = np.linalg.svd(fit_vectors - mean, full_matrices=False)
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    return (points - mean) @ axes.T / singular * math.sqrt(
        len(fit_vectors)
    ), singular**2 / (singular**2).sum()


def create_vectors_df(spark, points):
    return table(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, point, 0) for vec_id, point in enumerate(points)],
    ).repartition(5)


@pytest.mark.parametrize("count_copies", [True, False])
def test_matches_svd_with_large_offset_and_many_duplicates(spark, count_copies):
    rng = np.random.default_rng(3)
    distinct = rng.normal(size=(600, 12)) @ rng.normal(size=(12, 12)) + 1e7
    points = np.vstack([distinct, distinct[:50], np.tile(distinct[7], (325, 1))])
    result = whiten_embeddings(
        create_vectors_df(spark, points.tolist()), 5, count_copies
    )
    fit_vectors = points if count_copies else distinct
    expected, explained = reference_whitening(fit_vectors, points)
    whitened = [row.whitened for row in sorted(result.rows.collect())]
    np.testing.assert_allclose(whitened, expected[:, :5], atol=1e-7)
    np.testing.assert_allclose(result.model.explained, explained[:5], rtol=1e-9)
    assert (result.model.weight, result.whitened.count()) == (len(fit_vectors), 600)
    assert result.identity_error() < 1e-9


def test_invalid_vectors_are_excluded_from_fit_but_kept_in_output(spark):
    invalid = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e200, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid = [
        (1, [2.0, 0.0]),
        (1, [2.0, -0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.0, 1.0]),
        (None, [0.0, -1.0]),
    ]
    df = table(
        spark,
        "vec_id long, embedding array<double>",
        valid + [(9, vector) for vector in invalid],
    )
    result = whiten_embeddings(
        with_extra_columns(df, "key", "key", "salt", "row", "whitened"),
        count_copies=False,
    )
    assert result.rows.columns == [
        "vec_id",
        "embedding",
        "key",
        "key",
        "salt",
        "row",
        "whitened",
    ]
    assert result.model.weight == 4
    magnitude = round(math.sqrt(2), 9)
    assert collect_rows(result.rows, "vec_id", "whitened[0]", "whitened[1]") == [
        (1, magnitude, 0),
        (1, magnitude, 0),
        (2, -magnitude, 0),
        (3, 0, magnitude),
        *[(9, None, None)] * len(invalid),
        (None, 0, -magnitude),
    ]


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], []),
        ([[1.0, 2.0]] * 2, [[], []]),
        ([[0.1, 0.2, 5.0], [0.4, 0.8, 5.0]], [[-1.0], [1.0]]),
    ],
    ids=["nothing", "a point", "a line"],
)
def test_drops_zero_variance_components(spark, points, expected):
    result = whiten_embeddings(create_vectors_df(spark, points))
    np.testing.assert_allclose(
        [row.whitened for row in sorted(result.rows.collect())], expected
    )
    assert result.identity_error() < 1e-9


def test_equal_variances_give_identity_covariance(spark):
    result = whiten_embeddings(
        create_vectors_df(spark, np.vstack([np.eye(3), -np.eye(3)]).tolist())
    )
    assert len(result.model.variances) == 3 and result.identity_error() < 1e-9


def test_saved_model_transforms_new_vectors_and_reports_drift(spark, tmp_path):
    rng = np.random.default_rng(6)
    fit_vectors = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 1e5
    whiten_embeddings(create_vectors_df(spark, fit_vectors.tolist()), 4).model.save(
        spark, str(tmp_path / "model")
    )
    scaled_vectors = 2 * fit_vectors - fit_vectors.mean(axis=0)
    invalid = [None, [math.nan] * 6, *[[1.0, 2.0]] * 300]
    new_df = create_vectors_df(spark, scaled_vectors.tolist() + invalid)
    result = apply_whitening(new_df, Whitening.load(spark, str(tmp_path / "model")))
    whitened = [row.whitened for row in sorted(result.rows.collect())]
    np.testing.assert_allclose(
        whitened[:200],
        reference_whitening(fit_vectors, scaled_vectors)[0][:, :4],
        atol=1e-7,
    )
    assert whitened[200:] == [None] * len(invalid)
    assert result.identity_error() == pytest.approx(2**2 - 1)


def test_empty_model_can_be_saved_and_loaded(spark, tmp_path):
    Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0).save(
        spark, str(tmp_path / "model")
    )
    assert Whitening.load(spark, str(tmp_path / "model")).axes.shape == (0, 0)
