"""Schemas and readers for a study's input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.numeric import finite_or_null
from gridframe.sources.cell_buckets import CELL_BUCKETS
from gridframe.sources.layout import FIELDS


def _list_table_schema(table: str, **leading_columns: str) -> dict[str, str]:
    return {
        "case_id": "bigint",
        **leading_columns,
        **{field.column: field.type for field in FIELDS[table]},
    }


SCHEMAS = {
    "study_cases": {
        "case_id": "bigint",
        "case_name": "string",
        "base_case_id": "bigint",
        "first_year": "int",
        "last_year": "int",
        "hours_per_year": "int",
        "carry_rows": "boolean",
        "has_expansion": "boolean",
        "thermal_header": "array<string>",
    },
    "resource_rows": _list_table_schema(
        "resource_rows", kind="string", row_idx="bigint"
    ),
    "capacity_rows": _list_table_schema("capacity_rows", row_idx="bigint"),
    "network_rows": _list_table_schema(
        "network_rows", row_idx="bigint", zone_name="string"
    ),
    "expansion_rows": _list_table_schema("expansion_rows", row_idx="bigint"),
    "flow_group_rows": _list_table_schema("flow_group_rows", row_idx="bigint"),
    "reserve_rows": _list_table_schema(
        "reserve_rows", sheet="string", row_idx="bigint"
    ),
    "mapping_rows": _list_table_schema(
        "mapping_rows", sheet="string", row_idx="bigint"
    ),
    "series_cells": {
        "case_id": "bigint",
        "sheet": "string",
        "series": "string",
        "col_idx": "int",
        "row_idx": "bigint",
        "cell_value": "double",
    },
    "schedule_feed": {
        "case_id": "bigint",
        "weather_year": "int",
        "ts": "timestamp_ntz",
        "component": "string",
        "quantity": "string",
        "mw": "double",
        "attempt": "int",
        "written_at": "timestamp",
    },
    "case_files": {
        "case_id": "bigint",
        "file_path": "string",
        "revision": "int",
        "csv_text": "string",
        "written_at": "timestamp",
    },
    "result_files": {
        "run_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "csv_text": "string",
        "written_at": "timestamp",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns, replacing NaN and infinity with null so they never reach downstream operators."""
    return df.selectExpr(
        *(
            f"{finite_or_null(column)} AS {column}" if data_type == "double" else column
            for column, data_type in SCHEMAS[table].items()
        )
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, preserving any bucketing of ``series_cells``."""
    path = table_path(data_dir, table)
    schema = get_schema_ddl(table)
    bucketed_df = (
        CELL_BUCKETS.read(spark, path, schema) if table == "series_cells" else None
    )
    return conform_to_schema(
        spark.read.schema(schema).parquet(path) if bucketed_df is None else bucketed_df,
        table,
    )


class Tables:
    """Input tables by name, loaded lazily so that a query opens only the tables it needs."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Tables":
        """Create an instance that reads each table from ``<data_dir>/<name>.parquet``."""
        return cls(lambda table: read_table(spark, data_dir, table))

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]
