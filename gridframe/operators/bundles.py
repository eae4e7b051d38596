"""Reduce shuffle size by packing hourly rows into bundles: one copy of the series key, with the hourly data as arrays.

Most of an hourly row is its key (case, year and name). ``collect_list`` would first sort the whole partition, so
bundles are built per Arrow batch instead, in constant memory. The round trip is lossless for unsorted input, duplicates
and nulls; the better the rows are clustered by series, the less data is shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from gridframe.functions.calendar import week_index
from gridframe.keys import CASE_WEEK_KEY
from gridframe.workspace import portioned


def bundle_rows(rows: DataFrame, clock: str, *values: str) -> DataFrame:
    """Pack the rows of each Arrow batch that differ only in ``clock`` and ``values`` into a single row.

    Those columns become arrays named ``<column>_run``. ``clock`` is a timestamp or row number column. Each entry is
    stored minus its array index, so consecutive hours encode to the same value and compress very well.
    """
    schema = rows.schema
    packed_cols = [clock, *values]
    key_cols = [name for name in schema.names if name not in packed_cols]
    array_fields = [
        StructField(f"{name}_run", ArrayType(schema[name].dataType))
        for name in packed_cols
    ]
    output_cols = [*key_cols, *(field.name for field in array_fields)]

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sort_indices = pc.sort_indices(batch[clock])
            key_table = pa.table(
                batch.select(key_cols)
                .take(sort_indices)
                .append_column("_row", sort_indices)
            )
            groups = key_table.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "list")]
            )
            row_indices = groups["_row_list"].combine_chunks()
            offsets = row_indices.offsets.to_numpy()
            positions = np.arange(len(batch)) - np.repeat(
                offsets[:-1], np.diff(offsets)
            )
            times, *value_arrays = (
                batch.select(packed_cols).take(row_indices.values).columns
            )
            deltas = (
                positions * np.timedelta64(3600, "s")
                if pa.types.is_timestamp(times.type)
                else positions
            )
            base_times = pc.subtract(times, pa.array(deltas)).cast(times.type)
            arrays = [
                pa.ListArray.from_arrays(row_indices.offsets, column)
                for column in (base_times, *value_arrays)
            ]
            group_keys = batch.select(key_cols).take(
                row_indices.values.take(offsets[:-1])
            )
            yield pa.record_batch([*group_keys.columns, *arrays], output_cols)

    return rows.mapInArrow(
        bundle_batches,
        StructType(
            [
                *(StructField(name, schema[name].dataType) for name in key_cols),
                *array_fields,
            ]
        ),
    )


def unbundled(bundles: DataFrame, clock: str, *values: str) -> DataFrame:
    """Explode the output of ``bundle_rows`` back into rows, keeping any columns added after bundling."""
    array_cols = ", ".join(f"{name}_run" for name in (clock, *values))
    is_timestamp = (
        bundles.schema[f"{clock}_run"]
        .dataType.elementType.typeName()
        .startswith("timestamp")
    )
    return bundles.selectExpr(
        f"* EXCEPT ({array_cols})",
        f"posexplode(arrays_zip({array_cols})) AS (_place, _entry)",
    ).selectExpr(
        "* EXCEPT (_place, _entry)",
        f"_entry.{clock}_run + {'make_dt_interval(0, _place)' if is_timestamp else '_place'} AS {clock}",
        *(f"_entry.{name}_run AS {name}" for name in values),
    )


def regrouped(
    rows: DataFrame, keys: Sequence[str], clock: str, *values: str
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` using ``portioned``, bundling them for the shuffle."""
    return unbundled(
        portioned(bundle_rows(rows, clock, *values), *keys), clock, *values
    ).selectExpr(*rows.columns)


def by_week(
    rows: DataFrame, *values: str, keys: Sequence[str] = CASE_WEEK_KEY
) -> DataFrame:
    """Add the ``week`` of ``ts`` and repartition by ``keys``, so a grouping that includes them all needs no shuffle."""
    return regrouped(
        rows.selectExpr("*", f"{week_index('ts')} AS week"), keys, "ts", *values
    )
