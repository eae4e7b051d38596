"""Helpers for comparing a DataFrame with the result of a reference SQL query on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from gridframe.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in an in-process DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point rounding in sums."""
    assert [(field.name, _normalize_type(field)) for field in actual.schema] == [
        (f.name, _normalize_type(f)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            matches = np.isclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                equal_nan=True,
            )
            matches &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        elif actual[name].equals(expected[name].cast(actual[name].type)):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual[name].to_pylist(), expected[name].to_pylist()
                    )
                ],
                dtype=bool,
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows, such as "
            f"{actual.take(mismatch_indices[:2]).to_pylist()} instead of {expected.take(mismatch_indices[:2]).to_pylist()}"
        )


def _normalize_type(field: pa.Field) -> str:
    if pa.types.is_timestamp(field.type):
        return "timestamp" if field.type.tz else "timestamp_ntz"
    return str(field.type)
