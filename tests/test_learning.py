"""Test the ML models against brute-force references, held-out data and synthetic series with injected faults."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from gridframe.learning import (
    anomalies,
    demand_shapes,
    gap_filling,
    shortage_risk,
    similar_profiles,
    weather_years,
)
from gridframe.plans.model import GridModel
from gridframe.plans.solved import SolvedStudy
from gridframe.queries import learning
from gridframe.queries.statements import get_statement
from gridframe.sources.stored import StoredTable
from gridframe.workspace import materialize, materialize_all
from tests.comparison import assert_same_rows, run_sql
from tests.small_cases import CaseBuilder
from tests.tables import create_df, grouped, hour, collect_rows

CELLS_SCHEMA = (
    "case_id bigint, sheet string, series string, row_idx bigint, cell_value double"
)
LOADS_SCHEMA = (
    "case_id bigint, weather_year int, zone_no int, ts timestamp_ntz, demand_mw double"
)
FILL_COLUMNS = ("row_idx", "filled_cf")


def cells(spark, sheet="variability", **profiles):
    rows = [
        (1, sheet, name, row_idx, None if np.isnan(value) else float(value))
        for name, values in profiles.items()
        for row_idx, value in enumerate(values, start=1)
    ]
    return create_df(spark, CELLS_SCHEMA, rows)


def solar_profile(hours: int) -> np.ndarray:
    return np.maximum(0, -0.8 * np.cos(np.arange(hours) * np.pi / 12)).round(6)


def wind_profile(hours: int, seed: int) -> np.ndarray:
    smoothed_noise = np.convolve(
        np.random.default_rng(seed).normal(size=hours + 11), np.hanning(12), "valid"
    )
    return 1 / (1 + np.exp(-smoothed_noise / 3))


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def all_correlated_pairs(profiles: pd.DataFrame) -> dict:
    pairs = {}
    for case_id, case in profiles.groupby("case_id"):
        wide = case.pivot(index="row_idx", columns="series", values="cell_value")
        for a, b in combinations(sorted(wide), 2):
            shared = wide[[a, b]].to_numpy()
            shared = shared[~np.isnan(shared).any(axis=1)]
            if (
                len(shared) >= 24
                and np.ptp(shared, axis=0).all()
                and np.corrcoef(shared.T)[0, 1] >= 0.95
            ):
                pairs[case_id, a, b] = (len(shared), np.corrcoef(shared.T)[0, 1])
    return pairs


@pytest.mark.parametrize("tiles", [{}, {"tile_profiles": 4, "tile_rows": 10}])
def test_correlated_pairs_match_brute_force_with_high_recall(spark, mixed_dir, tiles):
    profiles = GridModel.from_parquet(spark, mixed_dir).renewable_profiles
    expected = all_correlated_pairs(profiles.toPandas())
    rows = similar_profiles.find_correlated_pairs(profiles, **tiles).collect()
    assert len({row[:3] for row in rows}) == len(rows) >= 0.95 * len(expected) > 50
    for row in rows:
        assert row[3:] == pytest.approx(expected[row[:3]], abs=1e-9)


def test_incomplete_profiles_are_compared_on_shared_rows(spark):
    wind = wind_profile(400, 1)
    missing = np.full(370, np.nan)
    profiles = cells(
        spark,
        whole=wind,
        short_copy=[*wind[:30] / 2, *missing],
        too_short=wind[:23],
        flat_where_shared=[*[0.3] * 30, *wind_profile(370, 2)],
        constant=np.ones(400),
    )
    assert collect_rows(
        similar_profiles.find_correlated_pairs(profiles, tile_rows=64)
    ) == [(1, "short_copy", "whole", 30, 1)]


def test_pairs_are_found_despite_spikes_or_gaps_outside_shared_rows(spark):
    profiles = {}
    for i in range(20):
        spiked, short_gap, complete, long_gap = (
            wind_profile(400, 2 * i + j // 2) for j in range(4)
        )
        spiked[10 * i], short_gap[10 * i], long_gap[100 + i : 300] = 9.0, np.nan, np.nan
        profiles |= {
            f"a{i}": spiked,
            f"b{i}": short_gap,
            f"c{i}": complete,
            f"d{i}": long_gap,
        }
    expected = sorted(
        (f"{a}{i}", f"{b}{i}", 1) for a, b in ("ab", "cd") for i in range(20)
    )
    pairs = similar_profiles.find_correlated_pairs(cells(spark, **profiles))
    assert collect_rows(pairs, "resource_a", "resource_b", "correlation") == expected


@pytest.mark.parametrize("shared", [24, 100, 200])
def test_profiles_that_overlap_only_at_their_ends_are_paired(spark, shared):
    profiles = {}
    for i in range(20):
        late = wind_profile(400, i)
        early = wind_profile(400, i)
        late[: 100 + i], early[100 + i + shared :] = np.nan, np.nan
        profiles |= {f"a{i}": late, f"b{i}": early}
    pairs = similar_profiles.find_correlated_pairs(cells(spark, **profiles)).where(
        "correlation > 0.999999"
    )
    assert collect_rows(pairs, "resource_a", "resource_b", "shared_hours") == sorted(
        (f"a{i}", f"b{i}", shared) for i in range(20)
    )


@pytest.mark.parametrize(
    "gap_shares", [[0.004], [0, 0, 0.01, 0.1, 0.6]], ids=["few gaps", "any gaps"]
)
def test_recall_is_high_for_noisy_pairs_with_random_gaps(spark, gap_shares):
    rng, profiles = np.random.default_rng(3), {}
    for i in range(60):
        # Every fifth pair owes its correlation to extra high-variance rows that most profiles lack.
        signal = np.append(rng.normal(size=600), rng.normal(0, 9, 0 if i % 5 else 300))
        for prefix in "ab":
            values = signal + 0.22 * signal.std() * rng.normal(size=len(signal))
            values[rng.random(len(values)) < rng.choice(gap_shares)] = np.nan
            profiles[f"{prefix}{i}"] = values
    series = cells(spark, **profiles)
    expected = all_correlated_pairs(series.toPandas())
    actual = {
        row[:3]
        for row in similar_profiles.find_correlated_pairs(
            series, tile_profiles=16, tile_rows=256
        ).collect()
    }
    assert actual <= expected.keys() and len(actual) >= 0.95 * len(expected) > 30


def test_one_longer_profile_does_not_make_every_pair_a_candidate(spark):
    profiles = cells(
        spark,
        longer=wind_profile(440, 99),
        **{f"wind{i}": wind_profile(400, i) for i in range(40)},
    )
    assert similar_profiles.find_correlated_pairs(profiles, threshold=-1).count() < 30


def test_each_day_is_assigned_to_the_nearest_medoid(spark, sample_dir):
    profiles = defaultdict(list)
    for hour_row in sorted(
        grouped(sample_dir, "residual_load_duration")[()], key=lambda row: row.ts
    ):
        profiles[hour_row.case_id, hour_row.weather_year, hour_row.ts.date()].append(
            hour_row.residual_mw
        )
    profiles = {
        day: np.array(values) for day, values in profiles.items() if len(values) == 24
    }
    rows = learning.representative_days(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(profiles)

    day_counts = Counter(day[0] for day in profiles)
    clusters = defaultdict(list)
    for row in rows:
        clusters[row.case_id, row.rep_year, row.rep_date].append(row[:3])
    for row in rows:
        distances = {
            rep: np.linalg.norm(profiles[row[:3]] - profiles[rep])
            for rep in clusters
            if rep[0] == row.case_id
        }
        assert row.day_count == day_counts[row.case_id]
        assert row.group_count == len(distances) == math.ceil(math.sqrt(row.day_count))
        assert row.distance_mw == pytest.approx(min(distances.values()), abs=1e-6)
        assert row.distance_mw == pytest.approx(
            distances[row.case_id, row.rep_year, row.rep_date], abs=1e-6
        )
        assert row.weight == len(clusters.get(row[:3], []))
    for rep, members in clusters.items():
        inertia = {
            day: sum(
                ((profiles[day] - profiles[other]) ** 2).sum() for other in members
            )
            for day in members
        }
        assert inertia[rep] == pytest.approx(min(inertia.values()), rel=1e-9)


def test_demand_shape_clustering_converges_and_beats_peak_hour_baseline(
    spark, sample_dir, tmp_path
):
    loads = materialize(GridModel.from_parquet(spark, sample_dir).loads)
    day_key = ["case_id", "weather_year", "zone_no", "day_date"]
    hourly_loads = loads.toPandas().assign(
        day_date=lambda pdf: pdf.ts.dt.date, hour=lambda pdf: pdf.ts.dt.hour
    )
    profiles = hourly_loads.pivot(
        index=day_key, columns="hour", values="demand_mw"
    ).dropna()
    shapes = profiles.div(profiles.mean(axis=1), axis=0)

    clustered = (
        demand_shapes.cluster_demand_shapes(loads, str(tmp_path))
        .toPandas()
        .set_index(day_key)
        .sort_index()
    )
    assert clustered.index.equals(shapes.index)
    centroids = shapes.groupby(clustered.cluster_no).mean().to_numpy()
    distances = ((shapes.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4 and np.allclose(
        clustered.distance_sq,
        distances[np.arange(len(clustered)), clustered.cluster_no],
    )
    assert (distances.argmin(axis=1) == clustered.cluster_no).mean() >= 0.98
    baseline = shapes.groupby(shapes.idxmax(axis=1) // 6).transform("mean")
    assert clustered.distance_sq.sum() <= ((shapes - baseline) ** 2).sum().sum()
    assert np.allclose(
        [
            row[-1]
            for row in collect_rows(
                StoredTable(spark, f"{tmp_path}/mean_shapes").read()
            )
        ],
        centroids,
    )

    reclustered = demand_shapes.cluster_demand_shapes(
        loads.repartition(5), str(tmp_path)
    ).toPandas()
    assert (
        reclustered.set_index(day_key)
        .sort_index()
        .cluster_no.equals(clustered.cluster_no)
    )


@pytest.mark.parametrize(
    ("peaks", "cluster_count"),
    [([2, 2, 2], 1), ([2, 3, 3, 5], 3), ([2] * 200 + [3, 4, 9, 10], 4)],
)
def test_cluster_count_is_limited_by_distinct_shapes(
    spark, tmp_path, peaks, cluster_count
):
    rows = [
        (1, 1998, zone, hour(h), float(peak if h == 0 else 1))
        for zone, peak in enumerate(peaks)
        for h in range(24)
    ]
    clustered = demand_shapes.cluster_demand_shapes(
        create_df(spark, LOADS_SCHEMA, rows), str(tmp_path)
    )
    assert collect_rows(clustered.select("cluster_no").distinct()) == [
        (i,) for i in range(cluster_count)
    ]


def test_clustering_raises_and_saves_no_centroids_if_not_converged(spark, tmp_path):
    rows = [
        (1, 1998, zone, hour(h), float(zone + 2 if h == 0 else 1))
        for zone in range(9)
        for h in range(24)
    ]
    with pytest.raises(RuntimeError, match="did not settle"):
        demand_shapes.cluster_demand_shapes(
            create_df(spark, LOADS_SCHEMA, rows), str(tmp_path), max_passes=1
        )
    assert not StoredTable(spark, f"{tmp_path}/mean_shapes").exists()


def test_shortage_risk_generalizes_to_held_out_years(spark, sample_dir, tmp_path):
    study = SolvedStudy.from_parquet(spark, sample_dir)
    key = ["case_id", "weather_year", "ts", "zone_no"]
    features, unserved = materialize_all(
        shortage_risk.build_risk_features(
            study.model.margins, study.model.stores, study.model.lines
        ),
        study.unserved,
    )
    scored = shortage_risk.train_and_score_shortage_risk(
        features, unserved, str(tmp_path)
    )
    pdf = scored.toPandas().merge(
        run_sql(sample_dir, get_statement("zonal_supply_margin")).to_pandas(),
        "outer",
        key,
    )
    assert pdf.probability.between(0, 1).all() and pdf.margin_mw.notna().all()

    train, test = (
        pdf[pdf.data_role == role].astype({"is_short": bool})
        for role in ("train", "test")
    )
    auc = roc_area(test.probability, test.is_short)
    mse = ((test.probability - test.is_short) ** 2).mean()
    assert auc >= roc_area(-test.margin_mw, test.is_short) - 0.02
    assert mse < ((train.is_short.mean() - test.is_short) ** 2).mean()
    metrics = (
        StoredTable(spark, f"{tmp_path}/test_quality")
        .read()
        .where("scorer = 'model'")
        .first()
    )
    assert (metrics.roc_area, metrics.mean_squared_error) == pytest.approx(
        (auc, mse), abs=1e-3
    )
    reloaded = shortage_risk.score(
        features, shortage_risk.load_coefficients(spark, str(tmp_path))
    )
    assert collect_rows(reloaded, *key, "probability") == collect_rows(
        scored, *key, "probability"
    )

    altered_labels = unserved.selectExpr(
        *key, "if(weather_year % 2 = 0, unserved_mw, 1 - unserved_mw) AS unserved_mw"
    )
    rescored = shortage_risk.train_and_score_shortage_risk(
        features, altered_labels, str(tmp_path)
    )
    assert collect_rows(rescored, *key, "probability") == collect_rows(
        scored, *key, "probability"
    )


def test_gap_filling_beats_interpolation_without_holdout_leakage(
    spark, sample_dir, tmp_path
):
    key = ["case_id", "series", "row_idx"]
    profiles = materialize(GridModel.from_parquet(spark, sample_dir).renewable_profiles)
    filled = (
        gap_filling.fill_gaps(profiles, str(tmp_path))
        .toPandas()
        .set_index(key)
        .sort_index()
    )
    values = profiles.toPandas().set_index(key).sort_index().cell_value
    observed = values.where(values.index.get_level_values("row_idx") % 17 != 0)
    assert (
        filled.index.equals(values.index[observed.isna()])
        and filled.filled_cf.between(0, 1).all()
    )

    by_series = observed.groupby(key[:2])
    baseline = (
        pd.concat([by_series.ffill(), by_series.bfill()], axis=1)
        .mean(axis=1)
        .fillna(0)[filled.index]
    )
    rmse, baseline_rmse = (
        math.sqrt(((predicted - filled.actual_cf) ** 2).mean())
        for predicted in (filled.filled_cf, baseline)
    )
    assert rmse < 0.9 * baseline_rmse
    assert StoredTable(
        spark, f"{tmp_path}/fill_error"
    ).read().first().rmse == pytest.approx(rmse)

    altered = profiles.selectExpr(
        *key, "if(row_idx % 17 = 0, 1 - cell_value, cell_value) AS cell_value"
    )
    refilled = (
        gap_filling.fill_gaps(altered, str(tmp_path), block_rows=100)
        .toPandas()
        .set_index(key)
        .sort_index()
    )
    assert np.allclose(refilled.filled_cf, filled.filled_cf, rtol=0, atol=1e-8)


def test_long_gaps_are_filled_with_the_daily_cycle(spark, tmp_path):
    solar = solar_profile(480)
    with_gap = np.where((np.arange(480) >= 144) & (np.arange(480) < 264), np.nan, solar)
    filled = gap_filling.fill_gaps(
        cells(spark, sun=with_gap, empty=[np.nan] * 3), str(tmp_path)
    ).where("data_role = 'gap'")
    assert [
        row[2] for row in collect_rows(filled, "series", "row_idx", "filled_cf")
    ] == pytest.approx([0] * 3 + [*solar[144:264]], abs=0.01)


def test_filling_a_600_hour_gap_is_independent_of_block_size(spark, tmp_path):
    wind = wind_profile(5000, 8)
    wind[3800:4400] = np.nan
    single_block, *multi_block = (
        [
            cf
            for _, cf in collect_rows(
                gap_filling.fill_gaps(
                    cells(spark, wind=wind), str(tmp_path), 17, block_rows
                ),
                *FILL_COLUMNS,
            )
        ]
        for block_rows in (10**6, 4096, 20)
    )
    assert multi_block == [pytest.approx(single_block, abs=1e-8)] * 2


@pytest.mark.parametrize("block_rows", [4096, 50])
def test_long_stuck_runs_are_flagged_with_full_run_length(spark, block_rows):
    mostly_stuck = wind_profile(1000, 9)
    partly_stuck = wind_profile(1000, 10)
    flat = np.full(1000, 0.4)
    mostly_stuck[100:950], partly_stuck[650:950], flat[500] = 0.37, 0.42, 0.9
    series = cells(
        spark,
        mostly=mostly_stuck,
        partly=partly_stuck,
        flat=flat,
        monthly=np.repeat(wind_profile(6, 11), 720),
    )
    scores = anomalies.score_anomalies(series, block_rows)
    assert collect_rows(
        scores.where("anomaly IS NOT NULL")
        .groupBy("series", "anomaly", "stuck_hours")
        .count()
    ) == [
        ("flat", "spike", 1, 1),
        ("mostly", "stuck", 850, 850),
        ("partly", "stuck", 300, 300),
    ]


def test_long_zero_runs_are_flagged_except_nights_and_all_zero_series(spark):
    demand = 900 + 200 * wind_profile(1000, 1)
    wind = wind_profile(1000, 2)
    solar_with_outage = solar_profile(1000)
    demand[400:700], wind[100:400], solar_with_outage[498:799] = 0, 0, 0
    series = cells(
        spark,
        sun=solar_profile(1000),
        one_night=solar_profile(24),
        dark=solar_with_outage,
        wind=wind,
        unbuilt=np.zeros(1000),
    )
    series = series.unionByName(
        cells(spark, "demand", Demand_MW_z1=demand, Demand_MW_z2=np.zeros(1000))
    )
    flagged = anomalies.score_anomalies(series, 256).where("anomaly IS NOT NULL")
    assert collect_rows(flagged.groupBy("series", "anomaly").count()) == [
        ("Demand_MW_z1", "stuck", 300),
        ("dark", "stuck", 301),
        ("wind", "stuck", 300),
    ]


@pytest.mark.parametrize("block_rows", [4096, 50])
def test_only_injected_spikes_and_stuck_values_are_flagged(spark, block_rows):
    wind = wind_profile(300, 3)
    solar = solar_profile(300) * wind_profile(300, 4)
    demand = 500 + 200 * solar_profile(300) + 40 * wind_profile(300, 5)
    wind[95:107], wind[200], solar[48], demand[149] = wind[95], 5.0, 0.9, 2500
    series = cells(
        spark, wind=wind, sun=solar, baseload=[0.9] * 300, Time_Index=range(300)
    )
    scores = anomalies.score_anomalies(
        series.unionByName(cells(spark, "demand", Demand_MW_z1=demand)), block_rows
    )
    assert scores.count() == 4 * 300
    assert collect_rows(
        scores.where("anomaly IS NOT NULL"), "series", "row_idx", "anomaly"
    ) == [
        ("Demand_MW_z1", 150, "spike"),
        ("sun", 49, "spike"),
        *(("wind", row_idx, "stuck") for row_idx in range(96, 108)),
        ("wind", 201, "spike"),
    ]


def test_synthetic_years_preserve_statistics_without_copying_values(spark):
    hours = 24 * 60
    wind = wind_profile(3 * hours, 6)
    history = pd.DataFrame(
        {
            "Load_z1": 900 - 400 * wind,
            "sun": solar_profile(3 * hours) * wind_profile(3 * hours, 7),
            "wind": wind,
        }
    )
    key_schema = "case_id bigint, weather_year int, zone_no int, hour_no bigint"

    def build_rows(name, *kind):
        return [
            (1, 1998 + i // hours, 1, i % hours, *kind, name, value)
            for i, value in enumerate(history[name])
        ]

    loads = create_df(
        spark,
        f"{key_schema}, load_name string, demand_mw double",
        build_rows("Load_z1"),
    )
    factors = create_df(
        spark,
        f"{key_schema}, kind string, resource string, cf double",
        build_rows("sun", "vre") + build_rows("wind", "vre"),
    )
    years = weather_years.generate_synthetic_years(loads, factors, draws=8)
    assert collect_rows(years) == collect_rows(
        weather_years.generate_synthetic_years(loads.repartition(3), factors, draws=8)
    )

    synthetic = years.toPandas().pivot(
        index=["draw_no", "hour_no"], columns="series", values="value"
    )
    assert synthetic.shape == (8 * hours, 3) and synthetic.notna().all().all()
    assert np.allclose(synthetic.mean(), history.mean(), rtol=0.03) and np.allclose(
        synthetic.std(), history.std(), rtol=0.1
    )
    assert synthetic.Load_z1.corr(synthetic.wind) < -0.99
    assert synthetic.wind.autocorr() == pytest.approx(history.wind.autocorr(), abs=0.03)
    assert (
        synthetic.sun[synthetic.index.get_level_values("hour_no") % 24 == 0] == 0
    ).all()
    assert synthetic.wind.round(9).isin(history.wind.round(9)).mean() < 0.01


def test_synthetic_shortfalls_use_actual_fleet_capacity(spark):
    resources_schema = "case_id bigint, resource string, kind string, zone_no int, capacity_mw double, reg_max double"
    resources = create_df(
        spark,
        resources_schema,
        [(1, "gas", "thermal", 1, 50, 0), (1, "wind", "vre", 1, 40, 0)],
    )
    draws = {1: [(80, 0.5), (80, 1)], 2: [(95, 0), (55, 0)]}
    years = [
        (1, draw_no, hour_no, kind, series, 1, value)
        for draw_no, hours in draws.items()
        for hour_no, values in enumerate(hours)
        for kind, series, value in zip(("demand", "vre"), ("Load_z1", "wind"), values)
    ]
    years_schema = "case_id bigint, draw_no int, hour_no bigint, kind string, series string, zone_no int, value double"
    shortfalls = weather_years.compute_synthetic_shortfalls(
        create_df(spark, years_schema, years), resources
    )
    assert collect_rows(shortfalls) == [(1, 1, 2, 1, 10), (1, 2, 2, 2, 50)]


def test_null_capacity_factors_give_zero_output_in_synthetic_years(spark, tmp_path):
    cases = (
        CaseBuilder()
        .case(1, hours=24)
        .demand([50] * 24)
        .unit("wind", "vre", 100, factors=[None] * 6 + [0.9] * 18)
    )
    shortfalls = collect_rows(
        learning.synthetic_unserved_energy(spark, cases.write(tmp_path)),
        "short_hours",
        "nse_mwh",
    )
    assert (
        shortfalls == [(6, pytest.approx(300, rel=0.1))] * 3
        and len(set(shortfalls)) == 3
    )


def test_synthetic_years_are_distinct_and_complete(spark, mixed_dir):
    years = learning.synthetic_weather_years(spark, mixed_dir).toPandas()
    assert years.value.notna().all() and years.case_id.nunique() > 20
    for _, case in years.groupby("case_id"):
        draws = case.pivot(
            index=["kind", "series", "hour_no"], columns="draw_no", values="value"
        )
        assert draws.shape == (
            len(case.groupby(["kind", "series"])) * case.hour_no.nunique(),
            3,
        )
        assert draws.notna().all().all() and (
            not draws.T.duplicated().any() or (draws == 0).all().all()
        )


def test_every_non_null_cell_gets_an_anomaly_score(spark, mixed_dir):
    predicate = "cell_value IS NOT NULL AND if(sheet = 'demand', series LIKE 'Demand_MW_z%', series <> 'Time_Index')"
    expected = run_sql(mixed_dir, f"{get_statement('hourly_series')} WHERE {predicate}")
    scores = learning.series_anomaly_scores(spark, mixed_dir).where(
        "anomaly_score BETWEEN 0 AND 1e300"
    )
    assert_same_rows(scores.select(*expected.column_names).toArrow(), expected)
