"""Queries for zones, lines, interfaces and network connectivity."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators import bridges, topology
from gridframe.plans.model import GridModel


def grid_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's zones from the network file, which also defines the lines."""
    return GridModel.from_parquet(spark, data_dir).zones


def expanded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's lines, rated at existing plus newly built capacity."""
    return GridModel.from_parquet(spark, data_dir).named_lines


def interchange_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's flow limit in both directions, in MW and per-unit values."""
    return GridModel.from_parquet(spark, data_dir).limits


def transmission_interfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of lines that share a flow limit, with each line's direction sign."""
    return GridModel.from_parquet(spark, data_dir).interface_members


def grid_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid islands: the connected components of the graph of zones and usable lines."""
    model = GridModel.from_parquet(spark, data_dir)
    return topology.grid_islands(model.zones, model.usable_lines)


def transfer_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum flow between each zone and zone 1 across all paths."""
    model = GridModel.from_parquet(spark, data_dir)
    return topology.transfer_capability(model.zones, model.usable_lines)


def critical_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose single outage splits the grid (bridges), with the energy shortfall of the disconnected zones."""
    model = GridModel.from_parquet(spark, data_dir)
    return bridges.critical_lines(model.usable_lines, model.margins, model.calendar)
