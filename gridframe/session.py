"""Spark session builder with the recommended settings for this library. The settings never affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hourly tables compress to about two bytes per row, so even a file of a few MB is worth splitting.
    "spark.sql.files.openCostInBytes": "262144",
    "spark.sql.files.maxPartitionBytes": "32m",
    # Most jobs have the same initial stages. Identical class names let them share codegen cache entries.
    "spark.sql.codegen.useIdInClassName": "false",
    # List aggregations have far more keys than the object hash map allows, so they would fall back to sorting anyway.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # Rows are already clustered by output partition, so the writer can skip its sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Each cell bucket is one sorted file per sheet, so a sort-merge join can skip its sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.maxBuckets": "1000000",
    # Alert keys are never evicted from the state store, so keep them on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# These can only be set before the session starts.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration override the recommended settings."""
    builder = SparkSession.builder.appName("gridframe").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
