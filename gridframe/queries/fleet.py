"""Queries for fleet units and their lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.keys import UNIT_KEY
from gridframe.operators import fleet, network
from gridframe.plans.model import GridModel


def code_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four lookup files, deduplicated to one value per key."""
    return GridModel.from_parquet(spark, data_dir).mappings


def fuel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per fuel used by the model."""
    return GridModel.from_parquet(spark, data_dir).fuel_prices


def case_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's value of lost load and regulation fraction."""
    return GridModel.from_parquet(spark, data_dir).parameters.selectExpr(
        "case_id", "voll", "reg_fraction"
    )


def resource_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's resources with their zone and installed capacity."""
    model = GridModel.from_parquet(spark, data_dir)
    return network.attach_zone(model.resources, model.zones).selectExpr(
        *UNIT_KEY,
        "kind",
        "row_idx",
        "zone_no",
        "zone_name",
        "capacity_mw",
        "energy_mwh"
    )


def thermal_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return thermal generators with their limits, ramp rates, fuel curve and costs."""
    model = GridModel.from_parquet(spark, data_dir)
    return fleet.thermal_units(
        model.resources, model.cases, model.mappings, model.fuel_prices
    )


def renewable_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curtailable wind and solar units and fixed-output rooftop solar."""
    model = GridModel.from_parquet(spark, data_dir)
    return fleet.renewable_units(model.resources, model.mappings)


def hydro_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hydro plants as dispatchable units."""
    return fleet.hydro_units(GridModel.from_parquet(spark, data_dir).resources)


def storage_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storage units with their power and energy ratings, efficiencies, costs and technology."""
    model = GridModel.from_parquet(spark, data_dir)
    return fleet.storage_units(model.stores, model.mappings)


def unit_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's units in a common schema, including one pseudo-generator per zone for unserved demand."""
    model = GridModel.from_parquet(spark, data_dir)
    return fleet.unit_registry(model.priced_units, model.mappings)


def reserve_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units eligible to provide regulation and operating reserves."""
    return fleet.reserve_members(GridModel.from_parquet(spark, data_dir).resources)


def case_fleet_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units that each scenario builds, retires or resizes relative to its base case."""
    model = GridModel.from_parquet(spark, data_dir)
    return fleet.fleet_diff(model.with_stored_units().resources, model.cases)
