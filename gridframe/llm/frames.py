"""Shared DataFrame helpers for the operators: task sizing, checkpointing, batch mapping, row numbering and joins."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from gridframe.llm.arrays import column_to_numpy, lengths_to_offsets, iter_chunk_ranges
from gridframe.workspace import new_scratch_path, get_parallelism

SLICE_SIZE = 1 << 20

_SHUFFLE_CLEANUP_CONF = 4_000_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.block.row.count.limit": 1_000_000,
}


def estimate_task_count(
    spark: SparkSession, total_size: float = 0, size_per_task: float = 1
) -> int:
    """Return enough tasks to saturate the cluster and limit each to about ``size_per_task`` of ``total_size``."""
    return max(get_parallelism(spark), math.ceil(total_size / size_per_task))


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and return a scan of the files, which survive executor loss.

    The upstream shuffle files are never read again, so Spark is asked to clean them up as soon as the write finishes.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that ``column`` holds about ``size`` bytes or list elements each. Values are never split."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for start, end in iter_chunk_ranges(
            lengths_to_offsets(column_to_numpy(lengths.fill_null(0))), size
        ):
            yield batch[start:end]


def derive_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    make_transform: Callable[[], Callable[..., Sequence]],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Replace ``input_cols`` with the columns declared in ``output_ddl``, producing one output row per input row.

    Each task calls ``make_transform`` once to get the function that maps a slice of the input columns to the output
    columns. Slices are sized by the first input column. Other columns pass through unless an output column has the
    same name.
    """
    derived_schema = StructType.fromDDL(output_ddl)
    arrow_fields = to_arrow_schema(derived_schema)
    input_indices = [
        list(map(str.lower, rows.columns)).index(name) for name in input_cols
    ]
    passthrough_cols = {
        i: name
        for i, name in enumerate(rows.columns)
        if name.lower() not in {*input_cols, *derived_schema.names}
    }
    positional_df = rows.toDF(*map(str, range(len(rows.columns))))
    schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_cols), *derived_schema]
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = None
        for batch in slice_batches(batches, input_indices[0], slice_size):
            transform = transform or make_transform()
            results = transform(*(batch[i] for i in input_indices))
            columns = [
                pa.array(values, field.type)
                for values, field in zip(results, arrow_fields)
            ]
            yield pa.record_batch(
                [batch[i] for i in passthrough_cols] + columns, schema.names
            )

    return positional_df.mapInArrow(transform_batches, schema).toDF(
        *passthrough_cols.values(), *derived_schema.names
    )


def numbered(rows: DataFrame, key: Column, order_cols: Sequence[str]) -> DataFrame:
    """Return each ``row`` as a struct, with its ``key`` and a consecutive, zero-based row ``number`` within that key.

    To avoid skew, a key's rows are bucketed by a hash of ``order_cols`` and numbered bucket by bucket.
    ``rows`` is scanned twice and the key must not be null.
    """
    bucket = pmod(xxhash64(*order_cols), lit(estimate_task_count(rows.sparkSession)))
    bucketed_df = rows.select(
        struct("*").alias("row"), key.alias("key"), bucket.alias("share")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("key").orderBy("share")
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy("key", "share")
        .count()
        .select("key", "share", bucket_offset.alias("earlier"))
    )
    bucket_window = Window.partitionBy("key", "share").orderBy(
        *(col("row")[name] for name in order_cols)
    )
    row_number = col("earlier") + F.row_number().over(bucket_window) - 1
    return bucketed_df.join(offsets_df, ["key", "share"]).select(
        "row", "key", row_number.alias("number")
    )


def filter_by_ids(
    rows: DataFrame, ids_df: DataFrame, key: str, max_words: int = 1 << 21
) -> DataFrame:
    """Semi-join the wide ``rows`` to ``ids_df`` on an integer ``key``, without shuffling most unmatched rows.

    A broadcast bitmap of hashed ids, at most ``max_words`` 64-bit words long, prefilters rows before the shuffle. An
    exact join then removes false positives, and does all of the filtering if there are enough ids to saturate the bitmap.
    """
    ids_df = ids_df.select(key)
    key_hash = xxhash64(col(key).cast("long"))
    bitmap = np.zeros(min(ids_df.count() + 1, max_words), np.int64)
    bit_index = pmod(key_hash, lit(64 * len(bitmap)))
    bits_by_word = ids_df.select(bit_index.alias("bit")).groupBy(expr("bit div 64"))
    word_indices, masks = (
        bits_by_word.agg(expr("bit_or(shiftleft(1L, int(bit % 64)))")).toArrow().columns
    )
    bitmap[column_to_numpy(word_indices)] = column_to_numpy(masks)
    broadcast_bitmap = rows.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("boolean")
    def is_bit_set(bit_indices: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_bitmap.value[column_to_numpy(bit_indices) >> 6]
            >> (column_to_numpy(bit_indices) & 63)
            & 1
            == 1
        )

    return rows.where(is_bit_set(bit_index)).join(
        ids_df.hint("merge"), key, "left_semi"
    )


def salted_left_join(
    rows: DataFrame, groups_df: DataFrame, key: str, count_col: str, salt_by: Column
) -> DataFrame:
    """Left-join ``rows`` to ``groups_df``, salting skewed keys.

    ``groups_df`` should be materialized and have one row per ``key``, with that key's row count in ``count_col``.
    A key with more rows than one task's share is replicated once per share, and its rows are spread over the replicas
    by a hash of ``salt_by``. There are fewer skewed keys than tasks, so they can be broadcast.
    """
    total_rows = groups_df.agg(F.sum(count_col)).first()[0] or 0
    rows_per_task = max(
        1,
        math.ceil(
            total_rows
            / estimate_task_count(rows.sparkSession, total_rows, _SHUFFLE_CLEANUP_CONF)
        ),
    )
    num_salts = greatest(ceil(col(count_col) / rows_per_task), lit(1))
    skewed_keys_df = groups_df.where(col(count_col) > rows_per_task).select(
        key, num_salts.alias("shares")
    )
    salt = coalesce(pmod(xxhash64(salt_by), col("shares")), lit(0))
    salted_df = (
        rows.join(broadcast(skewed_keys_df), key, "left")
        .withColumn("salt", salt)
        .drop("shares")
    )
    replicated_df = groups_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"], "left").drop(
        "salt"
    )


def fingerprint128(*columns: Column | str) -> Column:
    """Return a non-cryptographic 128-bit hash of the columns, as a struct of ``high`` and ``low``."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def pack_row_struct(rows: DataFrame) -> DataFrame:
    """Pack all columns into a single ``row`` struct so that their names cannot collide with temporary columns."""
    return rows.select(struct("*").alias("row"))


def unpack_row_struct(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Expand the ``row`` struct into columns and append ``extra_cols``, which replace fields of the same name.

    Fields are selected by position, so duplicate names are allowed.
    """
    fields = rows.schema["row"].dataType.fields
    positional_struct = col("row").cast(
        StructType(
            [StructField(str(i), field.dataType) for i, field in enumerate(fields)]
        )
    )
    passthrough_cols = [
        positional_struct[str(i)].alias(field.name)
        for i, field in enumerate(fields)
        if field.name.lower() not in extra_cols
    ]
    return rows.select(
        *passthrough_cols, *(column.alias(name) for name, column in extra_cols.items())
    )
