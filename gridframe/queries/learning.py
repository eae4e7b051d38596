"""Machine learning and statistical queries over the hourly data."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.keys import HOUR_KEY
from gridframe.learning import (
    anomalies,
    demand_shapes,
    gap_filling,
    shortage_risk,
    similar_profiles,
    weather_years,
)
from gridframe.learning import representative_days as days
from gridframe.operators.fleet import storage_ratings
from gridframe.operators.timeseries import slice_series
from gridframe.plans.model import GridModel
from gridframe.plans.solved import SolvedStudy
from gridframe.workspace import materialize, new_scratch_path


def correlated_renewable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated wind and solar units within a case, which may be merge candidates or duplicated inputs."""
    return similar_profiles.find_correlated_pairs(
        GridModel.from_parquet(spark, data_dir).renewable_profiles
    )


def representative_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a weighted subset of actual days that represents each case's weather years, to reduce study size."""
    return days.select_representative_days(
        GridModel.from_parquet(spark, data_dir).residual_load
    )


def demand_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each zone-day to one of four demand shape clusters fitted across all cases."""
    loads = GridModel.from_parquet(spark, data_dir).loads
    return demand_shapes.cluster_demand_shapes(loads, new_scratch_path(spark, "shapes"))


def shortage_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the solved years and predict shortage probability for every zone and hour, including unsolved cases."""
    study = SolvedStudy.from_parquet(spark, data_dir)
    features = shortage_risk.build_risk_features(
        study.model.margins, storage_ratings(study.model.fleet), study.model.lines
    )
    return shortage_risk.train_and_score_shortage_risk(
        features, study.unserved, new_scratch_path(spark, "risk")
    )


def series_gap_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing wind and solar values, and predict held-out values to evaluate imputation accuracy."""
    return gap_filling.fill_gaps(
        GridModel.from_parquet(spark, data_dir).renewable_profiles,
        new_scratch_path(spark, "fill"),
    )


def series_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each demand and availability hour in the study calendar for spikes and stuck values."""
    model = GridModel.from_parquet(spark, data_dir)
    scores = slice_series(anomalies.score_anomalies(model.cells), model.calendar)
    return scores.selectExpr(
        *HOUR_KEY, f"* EXCEPT ({', '.join(HOUR_KEY)}, hour_no, hour_count)"
    )


def synthetic_weather_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three synthetic years of demand, wind, solar and hydro per case, for studying rare shortages."""
    model = GridModel.from_parquet(spark, data_dir)
    return weather_years.generate_synthetic_years(model.loads, model.availability)


def synthetic_unserved_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supply shortfall of each case's fleet in its synthetic weather years."""
    model = GridModel.from_parquet(spark, data_dir).with_stored_units()
    synthetic_years = materialize(
        weather_years.generate_synthetic_years(model.loads, model.availability)
    )
    return weather_years.compute_synthetic_shortfalls(synthetic_years, model.resources)
