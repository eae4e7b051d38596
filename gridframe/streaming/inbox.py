"""Run streaming monitors against an inbox, a landing directory for incoming Parquet files."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridframe.sources.deliveries import DEFAULT_BATCHES, split_into_batches
from gridframe.sources.tables import conform_to_schema, get_schema_ddl
from gridframe.workspace import splittable_writer


class Monitor(Protocol):
    """A stream consumer that maintains a persisted result."""

    def writer(self, stream_df: DataFrame, /) -> DataStreamWriter:
        """Build the stream writer without starting the query."""

    def read(self) -> DataFrame:
        """Read the persisted result."""


def read_inbox(spark: SparkSession, inbox_dir: str, table: str) -> DataFrame:
    """Read ``inbox_dir`` as a stream, using the schema of the input table ``table``."""
    return conform_to_schema(
        spark.readStream.schema(get_schema_ddl(table)).parquet(inbox_dir), table
    )


def process_available(monitor: Monitor, stream_df: DataFrame) -> None:
    """Resume the monitor from its checkpoint, process all available data, and stop."""
    monitor.writer(stream_df).trigger(availableNow=True).start().awaitTermination()


def replay(
    monitor: Monitor,
    deliveries_df: DataFrame,
    table: str,
    inbox_dir: str,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Backfill a monitor from historical deliveries in arrival order and return its result.

    The query restarts from its checkpoint for each batch, as it does in a scheduled job.
    """
    for batch_df in split_into_batches(deliveries_df, num_batches):
        splittable_writer(batch_df).mode("append").parquet(inbox_dir)
        process_available(
            monitor, read_inbox(deliveries_df.sparkSession, inbox_dir, table)
        )
    return monitor.read()
