"""Tests for the generalized Pareto tail fit, using a shape/scale grid search and samples from known distributions."""

import statistics
from collections import Counter

import numpy as np
import pytest

from gridframe.learning.tail_risk import fit_pareto
from gridframe.operators.sequences import lower_medians
from gridframe.queries.results import shortage_tail_risk
from tests.small_cases import CaseBuilder
from tests.tables import create_df, grouped, collect_rows

COUNTS_SCHEMA = "run_id bigint, excess double, count bigint"


def log_likelihood(excesses: np.ndarray, shape: float, scales) -> np.ndarray:
    log_arg = 1 + shape * np.divide.outer(excesses, scales)
    log_densities = -np.log(scales) - (1 + 1 / shape) * np.log(
        np.maximum(log_arg, 1e-300)
    )
    return np.where(log_arg > 0, log_densities, -np.inf).sum(axis=0)


def max_log_likelihood(excesses: np.ndarray) -> float:
    """Maximize the log-likelihood by grid search, refining the scale since it is unimodal for a fixed shape."""
    best = -np.inf
    for shape in np.linspace(-0.5, 1, 150):
        low = excesses.min() / 10
        high = excesses.max() * 10
        for _ in range(7):
            scales = np.geomspace(low, high, 15)
            log_likelihoods = log_likelihood(excesses, shape, scales)
            low, high = scales[
                np.clip(
                    log_likelihoods.argmax() + np.array([-1, 1]), 0, len(scales) - 1
                )
            ]
        best = max(best, log_likelihoods.max())
    return best


def create_counts_df(spark, samples):
    rows = [
        (run_id, *entry)
        for run_id, sample in enumerate(samples)
        for entry in Counter(sample.tolist()).items()
    ]
    return create_df(spark, COUNTS_SCHEMA, rows)


def test_fit_recovers_known_parameters_regardless_of_partitioning(spark):
    probabilities = (np.arange(20_000) + 0.5) / 20_000
    shapes = [-0.4, 1e-9, 0.3, 0.9]
    excesses_df = create_counts_df(
        spark,
        [25 * np.expm1(-shape * np.log(probabilities)) / shape for shape in shapes],
    )
    fits = sorted(fit_pareto(excesses_df).collect())
    assert [fit.tail_shape for fit in fits] == pytest.approx(shapes, abs=0.003)
    assert [fit.scale_mw for fit in fits] == pytest.approx([25] * 4, rel=0.003)
    assert sorted(fit_pareto(excesses_df.repartition(3)).collect()) == fits


def test_fit_maximizes_likelihood_within_bounds_on_edge_cases(spark):
    rng = np.random.default_rng(2)
    samples = [
        np.full(10, 3.0),
        np.array([1e-6] * 30 + [1e9]),
        np.array([1.0] * 6 + [400.0] * 9),
        rng.random(200),
    ]
    samples += [
        np.exp(rng.normal(0, sigma, rng.integers(10, 40)))
        for sigma in np.linspace(0.1, 6, 25)
    ]
    for fit, sample in zip(
        sorted(fit_pareto(create_counts_df(spark, samples)).collect()),
        samples,
        strict=True,
    ):
        assert -0.5 <= fit.tail_shape <= 1
        assert (
            log_likelihood(sample, fit.tail_shape, fit.scale_mw)
            > max_log_likelihood(sample) - 1e-4
        )


def test_computes_threshold_fit_and_return_level_per_run(spark, sample_dir):
    metrics_by_run = grouped(sample_dir, "adequacy_metrics", "run_id")
    hourly_by_run = grouped(sample_dir, "unserved_energy_hourly", "run_id")
    fits = shortage_tail_risk(spark, sample_dir).collect()
    assert len(fits) == len(metrics_by_run) and {fit.status for fit in fits} == {
        "fitted",
        "too_few",
    }
    for fit in fits:
        valid_rows = [
            row
            for row in hourly_by_run[fit.run_id,]
            if row.folder.removeprefix("results").lstrip("_").isdigit()
        ]
        shortfalls = np.array(
            [round(row.nse_mw, 6) for row in valid_rows if row.nse_mw > 1e-6]
        )
        threshold = statistics.median_low(shortfalls) if len(shortfalls) else None
        excesses = np.array(
            [shortfall - threshold for shortfall in shortfalls if shortfall > threshold]
        )
        assert fit[1:5] == (
            metrics_by_run[fit.run_id,][0].year_count,
            len(shortfalls),
            threshold,
            len(excesses),
        )
        if len(excesses) < 10:
            assert fit[5:] == ("too_few", None, None, None)
            continue
        assert (
            log_likelihood(excesses, fit.tail_shape, fit.scale_mw)
            > max_log_likelihood(excesses) - 1e-4
        )
        exceedance_prob = (
            1 + fit.tail_shape * (fit.century_mw - threshold) / fit.scale_mw
        ) ** (-1 / fit.tail_shape)
        assert exceedance_prob * len(excesses) / fit.year_count == pytest.approx(
            1 / 100
        )


@pytest.mark.parametrize(("hours", "status"), [(19, "too_few"), (20, "fitted")])
def test_fit_requires_ten_hours_above_median(spark, tmp_path, hours, status):
    cases = CaseBuilder().result(
        "results_1998", "thermal", "VoLL_1", [(idx, idx) for idx in range(hours + 1)]
    )
    cases.result("results1999", "thermal", "VoLL_1", []).result(
        "results_1999_rerun", "thermal", "VoLL_1", [(0, 99)]
    )
    fits_df = shortage_tail_risk(spark, cases.write(tmp_path))
    assert [row[1:6] for row in fits_df.collect()] == [
        (2, hours, 10, hours - 10, status)
    ]


def test_medians_are_exact_with_ties_and_dense_buckets(spark):
    rng = np.random.default_rng(1)
    samples = [
        (offset + rng.integers(0, 30, size)) / 4
        for size in range(1, 40)
        for offset in (-9, 4000)
    ]
    expected = [
        (run_id, statistics.median_low(sample), len(sample))
        for run_id, sample in enumerate(samples)
    ]
    assert (
        collect_rows(
            lower_medians(create_counts_df(spark, samples), ["run_id"], "excess")
        )
        == expected
    )
