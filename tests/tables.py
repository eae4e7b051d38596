"""Helpers for creating small test tables and collecting results as plain Python values."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridframe.queries.statements import get_statement
from gridframe.sources.tables import SCHEMAS
from tests.comparison import run_sql

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def hour(offset: float, year: int = 1998) -> datetime:
    """Return the timestamp ``offset`` hours after the start of ``year``."""
    return datetime(year, 1, 1) + timedelta(hours=offset)


def delivery_time(minute: int) -> datetime:
    """Return a UTC delivery timestamp ``minute`` minutes after a fixed base time."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(minutes=minute)


def write_tables(
    folder: Path, tables: Mapping[str, list[dict]], beside: Path | None = None
) -> str:
    """Write every input table as Parquet: any rows from the ``beside`` directory, then any rows in ``tables``."""
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        base_rows = (
            pq.read_table(beside / f"{name}.parquet").to_pylist() if beside else []
        )
        pq.write_table(
            pa.Table.from_pylist(base_rows + tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that scans do not need a Python worker."""
    fields = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields),
        schema,
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with floats rounded to nine decimals."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in selected_df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_series(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Map each key in ``key_col`` to its ``value_col`` values, ordered by timestamp."""
    series: dict = {}
    for key, _, value in collect_rows(df, key_col, "ts", value_col):
        series.setdefault(key, []).append(value)
    return series


def grouped(data_dir: str, name: str, *keys: str) -> dict[tuple, list[SimpleNamespace]]:
    """Run the named SQL statement and group its rows by ``keys``, for use in brute-force checks."""
    groups = defaultdict(list)
    for row in run_sql(data_dir, get_statement(name)).to_pylist():
        groups[tuple(row[key] for key in keys)].append(SimpleNamespace(**row))
    return groups


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
