"""Resource adequacy queries: residual load, capacity credit and capacity requirements."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators import adequacy, dispatch, fleet, outages, storage
from gridframe.plans.model import WEATHER_KINDS, GridModel
from gridframe.workspace import materialize


def residual_load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's duration curve of demand net of wind and solar, with hourly ramps."""
    return adequacy.duration_curve(
        materialize(GridModel.from_parquet(spark, data_dir).residual_load)
    )


def residual_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of each case's residual load."""
    return adequacy.residual_quantiles(
        GridModel.from_parquet(spark, data_dir).residual_load
    )


def peak_hour_capacity_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather-dependent unit's mean availability in its case's top 5% of hours by residual load."""
    model = GridModel.from_parquet(spark, data_dir)
    return adequacy.capacity_credit(
        model.hours_of(*WEATHER_KINDS), materialize(model.residual_load)
    )


def renewable_droughts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained periods of low fleet-wide wind and solar output in each case."""
    model = GridModel.from_parquet(spark, data_dir)
    return adequacy.renewable_droughts(model.availability_of(model.resources, "vre"))


def capacity_factor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capacity factor quantiles by technology and hour of day across cases, as a baseline for new profiles."""
    model = GridModel.from_parquet(spark, data_dir)
    units = fleet.attach_prime_mover(model.resources, model.mappings)
    return adequacy.factor_quantiles(model.availability_of(units, *WEATHER_KINDS))


def storage_energy_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size the ideal long-duration storage that would cover each zone's shortfalls across all weather years."""
    return storage.storage_energy_need(GridModel.from_parquet(spark, data_dir).margins)


def firm_capacity_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additional firm capacity each zone needs to keep unserved energy within 0.1% of demand."""
    return adequacy.firm_capacity_need(GridModel.from_parquet(spark, data_dir).margins)


def renewable_firm_equivalent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the firm capacity that could replace each wind or solar unit without increasing unserved energy."""
    return adequacy.firm_equivalent(
        dispatch.offers_with_margin(GridModel.from_parquet(spark, data_dir).offers)
    )


def forced_outage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's annual loss-of-load hours and expected unserved energy under random forced outages."""
    return outages.outage_risk(
        dispatch.offers_with_margin(GridModel.from_parquet(spark, data_dir).offers)
    )
