"""Array arithmetic on bundles without exploding them, for jobs that make several passes over the same hours.

A *run* is the ``ts_run`` and ``mw_run`` of one bundle, sorted by time. Spark groups and joins runs as single values,
and NumPy processes their hourly elements. In NumPy, timestamps are integer microseconds and NaN represents null.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridframe.functions.calendar import HOURS_PER_DAY, NUM_WEEK_SALTS
from gridframe.workspace import portioned

HOUR_MICROS = 3_600_000_000
CLOCK_SCHEMA = "ts_run array<timestamp_ntz>"
RUN_SCHEMA = f"{CLOCK_SCHEMA}, mw_run array<double>"

Run = tuple[np.ndarray, np.ndarray]

# An array element uses at most this fraction of the memory of an hourly row.
_BUNDLED_SIZE_RATIO = 1 / 4


def collect_runs_sql(condition: str = "true") -> str:
    """Return a SQL aggregate that collects the runs of the bundles matching ``condition``."""
    return f"collect_list(struct(ts_run, mw_run)) FILTER (WHERE {condition})"


def repartition_bundles(bundles: DataFrame, *keys: str) -> DataFrame:
    """Repartition with ``portioned``, sized for bundles that are sorted and grouped without being exploded."""
    return portioned(bundles, *keys, growth=_BUNDLED_SIZE_RATIO)


def flat_map_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    arg_exprs: Sequence[str],
    func: Callable,
    output_ddl: str,
) -> DataFrame:
    """Call ``func`` on each row's ``arg_exprs`` and emit ``keep_cols`` with each yielded tuple of schema ``output_ddl``."""
    return flat_map_batches(
        df, keep_cols, arg_exprs, partial(starmap, func), output_ddl
    )


def flat_map_batches(
    df: DataFrame,
    keep_cols: Sequence[str],
    arg_exprs: Sequence[str],
    func: Callable,
    output_ddl: str,
) -> DataFrame:
    """Like ``flat_map_rows``, but ``func`` takes all rows of an Arrow batch and yields one iterable of tuples per row."""
    df = df.selectExpr(
        *keep_cols,
        *(f"{arg_expr} AS _given_{i}" for i, arg_expr in enumerate(arg_exprs)),
    )
    schema = StructType([*df.schema[: len(keep_cols)], *StructType.fromDDL(output_ddl)])
    arrow_types = [to_arrow_type(field.dataType) for field in schema[len(keep_cols) :]]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = func(
                zip(*map(_from_arrow_column, batch.columns[len(keep_cols) :]))
            )
            if output_rows := [
                (row_idx, *row)
                for row_idx, result in enumerate(results)
                for row in result
            ]:
                row_indices, *columns = zip(*output_rows)
                passthrough = batch.select(keep_cols).take(np.array(row_indices))
                yield pa.record_batch(
                    [
                        *passthrough.columns,
                        *map(_to_arrow_column, columns, arrow_types),
                    ],
                    schema.names,
                )

    return df.mapInArrow(process_batches, schema)


def concat_runs(runs: Sequence[Run]) -> Run:
    """Concatenate ``runs`` into a single run sorted by timestamp."""
    if not runs:
        return np.empty(0, np.int64), np.empty(0)
    timestamps, values = map(np.concatenate, zip(*runs))
    order = timestamps.argsort(kind="stable")
    return timestamps[order], values[order]


def union_hours(timestamp_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Return the union of the hours in ``timestamp_arrays``. Each array must be free of duplicates."""
    return reduce(
        lambda acc, hours: (
            acc if np.array_equal(acc, hours) else np.union1d(acc, hours)
        ),
        timestamp_arrays,
    )


def placed(
    hours: np.ndarray, timestamps: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Align a run to ``hours``, returning the indices into ``hours`` and the values of the matching entries."""
    indices = hours.searchsorted(timestamps)
    is_match = hours.take(indices, mode="clip") == timestamps
    return indices[is_match], values[is_match]


def sum_runs_at(hours: np.ndarray, runs: Iterable[Run]) -> np.ndarray:
    """Sum ``runs`` at each of ``hours``, ignoring nulls. Hours without values sum to 0."""
    sums = np.zeros(len(hours))
    for timestamps, values in runs:
        np.add.at(
            sums, *placed(hours, timestamps, np.where(np.isnan(values), 0.0, values))
        )
    return sums


def split_by_week(
    timestamps: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a run where ``week_index`` changes, and yield each segment with its week."""
    if len(timestamps):
        weeks = (timestamps // (HOURS_PER_DAY * HOUR_MICROS) / 7).astype(np.int64)
        boundaries = (weeks[1:] != weeks[:-1]).nonzero()[0] + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(timestamps)]):
            yield int(weeks[start]) % NUM_WEEK_SALTS, timestamps[start:end], values[
                start:end
            ]


def _from_arrow_column(column: pa.Array) -> list:
    """Convert structs to tuples, and numeric or timestamp arrays to NumPy arrays. Null arrays become empty."""
    if pa.types.is_struct(column.type):
        return list(zip(*map(_from_arrow_column, column.flatten())))
    if not pa.types.is_list(column.type):
        return (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
    elements = column.flatten()
    offsets = np.append(0, column.value_lengths().fill_null(0).to_numpy().cumsum())
    if pa.types.is_timestamp(elements.type):
        values = elements.cast(pa.int64()).to_numpy() + _run_offset_micros(offsets)
    else:
        values = (
            elements.to_numpy(zero_copy_only=False)
            if pa.types.is_primitive(elements.type)
            else _from_arrow_column(elements)
        )
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def _to_arrow_column(entries: Sequence, kind: pa.DataType) -> pa.Array:
    if not pa.types.is_list(kind):
        return pa.array(entries, kind)
    values = np.concatenate(entries)
    offsets = np.cumsum([0, *map(len, entries)])
    if pa.types.is_timestamp(kind.value_type):
        values = values - _run_offset_micros(offsets)
    elements = pa.array(values, kind.value_type, from_pandas=True)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements, kind)


def _run_offset_micros(offsets: np.ndarray) -> np.ndarray:
    return (
        np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    ) * HOUR_MICROS
