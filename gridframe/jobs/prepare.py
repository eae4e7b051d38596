"""Optimize the storage layout of ingested cases for repeated studies."""

from pyspark.sql import SparkSession

from gridframe.plans.model import GridModel
from gridframe.sources.cell_buckets import (
    CELL_BUCKETS,
    FLEET_BUCKETS,
    estimate_bucket_count,
)
from gridframe.sources.layout import FIELDS
from gridframe.sources.tables import Tables, conform_to_schema, table_path
from gridframe.workspace import run_concurrently


def prepare_tables(
    spark: SparkSession, tables: Tables, out_dir: str, bucket_count: int | None = None
) -> None:
    """Copy the grid model's input tables to the new data folder ``out_dir`` and add the precomputed priced fleet.

    The cells are shuffled once and the fleet is built once, with matching buckets. Models that read this folder can then
    look up demand and availability without a shuffle, and dispatch without reading resource, capacity or fuel files.
    """

    def write_table(table_name: str) -> None:
        if table_name == "fleet":
            FLEET_BUCKETS.write(
                GridModel(tables).priced_roster,
                table_path(out_dir, table_name),
                bucket_count,
            )
        else:
            tables[table_name].write.parquet(table_path(out_dir, table_name))

    cells = conform_to_schema(tables["series_cells"], "series_cells")
    bucket_count = bucket_count or estimate_bucket_count(cells)
    CELL_BUCKETS.write(cells, table_path(out_dir, "series_cells"), bucket_count)
    run_concurrently(spark, write_table, ["fleet", "study_cases", *FIELDS])
