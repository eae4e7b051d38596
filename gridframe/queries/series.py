"""Queries over hourly input time series, split into weather years."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.jobs.prepare import prepare_tables
from gridframe.keys import HOUR_KEY, UNIT_HOUR_KEY, ZONE_HOUR_KEY
from gridframe.operators import quality, timeseries
from gridframe.operators.joins import union_by_name
from gridframe.plans.model import GridModel
from gridframe.sources.tables import Tables
from gridframe.workspace import new_scratch_path


def weather_year_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series rows and hours covered by each case's weather years."""
    return GridModel.from_parquet(spark, data_dir).calendar


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every demand, variability and budget cell with its weather year and hour."""
    model = GridModel.from_parquet(spark, data_dir)
    cells = model.cells.filter("sheet IN ('demand', 'variability', 'budget')")
    return timeseries.slice_series(cells, model.calendar).selectExpr(
        *HOUR_KEY, "sheet", "series", "row_idx", "cell_value"
    )


def zonal_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly demand per zone."""
    return GridModel.from_parquet(spark, data_dir).loads.selectExpr(
        *ZONE_HOUR_KEY, "load_name", "demand_mw"
    )


def demand_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand columns as exported by position, flagging whether they match the columns the zones use."""
    return GridModel.from_parquet(spark, data_dir).demand_extract


def hydro_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hydro unit's hourly capacity factor under both interpretations of its energy budget."""
    model = GridModel.from_parquet(spark, data_dir)
    return model.availability_of(model.resources, "hydro").selectExpr(
        *UNIT_HOUR_KEY, "chosen_sheet", "cf", "cf_hourly_min"
    )


def available_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly available MW of every wind, solar, rooftop and hydro unit."""
    availability = GridModel.from_parquet(spark, data_dir).availability
    return availability.selectExpr(
        *UNIT_HOUR_KEY, "kind", "zone_no", "cf", "available_mw"
    )


def prepared_available_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cells to a sorted, bucketed table for reuse, then run ``available_power`` without shuffling them."""
    prepared_dir = new_scratch_path(spark, "prepared")
    prepare_tables(spark, Tables.from_parquet(spark, data_dir), prepared_dir)
    return available_power(spark, prepared_dir)


def regulation_requirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly regulation reserve requirement, derived from demand in the listed zones."""
    return GridModel.from_parquet(spark, data_dir).requirement


def forecast_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zonal load in look-ahead windows: one per year, plus overlapping daily windows."""
    return timeseries.forecast_windows(GridModel.from_parquet(spark, data_dir).loads)


def availability_reserve_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit availability and the regulation requirement in the same look-ahead windows as the load."""
    model = GridModel.from_parquet(spark, data_dir)
    position_cols = ["hour_no", "hour_count"]
    reserve = timeseries.regulation_requirement(
        model.cells, model.tables["reserve_rows"], model.periods, *position_cols
    )
    hourly_values = union_by_name(
        model.availability.selectExpr(
            *HOUR_KEY,
            *position_cols,
            "kind",
            "resource AS series",
            "cf",
            "available_mw AS mw"
        ),
        reserve.selectExpr(
            *HOUR_KEY,
            *position_cols,
            "'requirement' AS kind",
            "'regulation' AS series",
            "requirement_mw AS mw"
        ),
    )
    return timeseries.forecast_windows(
        hourly_values, series=["kind", "series"], values=["cf", "mw"]
    )


def series_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every hourly column for gaps, out-of-range values, jumps and flatlines."""
    return quality.profile_series(GridModel.from_parquet(spark, data_dir).cells)
