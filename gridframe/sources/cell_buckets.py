"""Parquet tables for hourly cells and the fleet, with matching bucketing and sort order.

Zones and units join to their hourly values on case and series name. Bucketing both tables on that join key co-locates
matching rows, so neither side is shuffled, however many studies read them.

Spark keeps bucketing metadata only in its catalog. The tables are external, and a marker file in each folder records
the table name and bucket count so that any later session can register the table again.
"""

import math
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.expressions import sql_literal
from gridframe.keys import UNIT_KEY
from gridframe.sources.filesystem import hadoop_path, qualify_path
from gridframe.workspace import estimated_bytes, get_parallelism, splittable_writer

BUCKET_BYTES = 256 << 20

_BUCKET_MARKER_PREFIX = "_buckets-"


@dataclass(frozen=True)
class BucketLayout:
    """A table layout partitioned by ``partition_by``, with one file per bucket, bucketed and sorted by ``keys``."""

    name: str
    keys: Sequence[str]
    then_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, path: str, bucket_count: int) -> None:
        """Write ``df`` to the new folder ``path``. The table is marked as bucketed only after the write completes."""
        spark = df.sparkSession
        table_name = f"gridframe_{self.name}_{uuid.uuid4().hex}"
        hadoop_fs, folder = hadoop_path(spark, path)
        if hadoop_fs.exists(folder):
            raise FileExistsError(f"The folder {path} exists already.")
        writer = splittable_writer(
            df.repartition(bucket_count, *self.keys)
        ).partitionBy(*self.partition_by)
        writer.bucketBy(bucket_count, *self.keys).sortBy(
            *self.keys, *self.then_by
        ).saveAsTable(table_name, "parquet", path=qualify_path(spark, path))
        temp_path, marker_path = (
            hadoop_path(spark, f"{path}/{prefix}{bucket_count}-{table_name}")[1]
            for prefix in ("_draft-", _BUCKET_MARKER_PREFIX)
        )
        with closing(hadoop_fs.create(temp_path)) as stream:
            stream.writeUTF(
                ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
            )
        if not hadoop_fs.rename(temp_path, marker_path):
            raise OSError(f"The buckets in {path} could not be marked as complete.")

    def read(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> DataFrame | None:
        """Register and return the bucketed table that ``write`` saved at ``path``, or None if there is none."""
        hadoop_fs, pattern = hadoop_path(spark, f"{path}/{_BUCKET_MARKER_PREFIX}*")
        if not (markers := hadoop_fs.globStatus(pattern)):
            return None
        bucket_count, table_name = (
            markers[0]
            .getPath()
            .getName()
            .removeprefix(_BUCKET_MARKER_PREFIX)
            .split("-")
        )
        if schema is None:
            with closing(hadoop_fs.open(markers[0].getPath())) as stream:
                schema = stream.readUTF()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS IDENTIFIER({sql_literal(table_name)}) ({schema}) USING parquet {partition_clause}
                CLUSTERED BY ({", ".join(self.keys)}) SORTED BY ({", ".join([*self.keys, *self.then_by])})
                INTO {int(bucket_count)} BUCKETS LOCATION {sql_literal(qualify_path(spark, path))}"""
        )
        if self.partition_by:
            spark.catalog.recoverPartitions(table_name)
        return spark.table(table_name)


CELL_BUCKETS = BucketLayout(
    "cells", ["case_id", "series"], then_by=["row_idx"], partition_by=["sheet"]
)
FLEET_BUCKETS = BucketLayout("fleet", UNIT_KEY)


def estimate_bucket_count(cells: DataFrame) -> int:
    """Estimate one bucket per ``BUCKET_BYTES`` of the source files of ``cells``, with at least one bucket per core."""
    return max(
        get_parallelism(cells.sparkSession),
        math.ceil(estimated_bytes(cells) / BUCKET_BYTES),
    )
