"""Helpers for materializing and partitioning intermediate results.

Results are written to the cluster's shared checkpoint directory, so they survive executor loss.
"""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Hourly values take two to eight bytes each on disk, so this is at most about a million rows per task.
TASK_FILE_BYTES = 2 << 20

_CONCURRENT_JOBS = 12
_MAX_ROW_GROUP_ROWS = 1_000_000
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``.

    Only a session within one process may leave that unset and use the temporary folder. The session is not changed.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"{(root or tempfile.gettempdir()).rstrip('/')}/gridframe-{purpose}-{uuid.uuid4().hex}"


def splittable_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that caps the number of rows per Parquet row group.

    Hourly data compresses so well that a default 128 MB row group would give one read task tens of millions of rows.
    """
    return rows.write.option("parquet.block.row.count.limit", _MAX_ROW_GROUP_ROWS)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to scratch storage and return a scan of the stored copy.

    This truncates the lineage and gives the optimizer the actual size, so it broadcasts the copy only if it is small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    splittable_writer(rows).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes. Does not trigger a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep all cores busy."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores, for rows that are small but compute- or I/O-intensive to process.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce such rows into a few tasks.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files in the plan of ``rows``. Does not trigger a job."""
    return sum(
        _relation_size_bytes(rows.sparkSession, relation)
        for relation in _file_relations(rows)
    )


def is_bucketed(rows: DataFrame) -> bool:
    """Return whether ``rows`` reads from a bucketed table."""
    return any(relation.bucketSpec().isDefined() for relation in _file_relations(rows))


def portioned(rows: DataFrame, *keys: str, growth: float = 1) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with input size so each task can sort or group in memory.

    ``growth`` is the fan-out factor: the number of rows a task produces per scanned value.
    """
    num_partitions = math.ceil(growth * scanned_bytes(rows) / TASK_FILE_BYTES)
    return rows.repartition(
        max(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            num_partitions,
        ),
        *keys,
    )


def range_partition_for_write(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys`` for writing, scaling the partition count with input size.

    Inputs that need at most two partitions are left to AQE, which coalesces them to avoid small files.
    """
    num_partitions = math.ceil(scanned_bytes(rows) / TASK_FILE_BYTES)
    return (
        rows.repartitionByRange(num_partitions, *keys)
        if num_partitions > 2
        else rows.repartitionByRange(*keys)
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, since running small jobs sequentially underutilizes the cluster."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _relation_size_bytes(spark: SparkSession, relation: JavaObject) -> int:
    """Return the relation's size in bytes.

    The catalog treats a table without statistics as infinitely large, so catalog tables are sized from their directory.
    """
    if relation.location().getClass().getSimpleName() != "CatalogFileIndex":
        return relation.sizeInBytes()
    root_path = relation.location().rootPaths().head()
    return (
        root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getContentSummary(root_path)
        .getLength()
    )


def _file_relations(rows: DataFrame) -> list[JavaObject]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return [
        scan.relation()
        for scan in scans
        if scan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    ]
