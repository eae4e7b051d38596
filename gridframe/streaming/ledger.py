"""Incrementally maintained summaries that stay exact under late, duplicate and corrected records.

Late rows must never be dropped, so a watermark cannot be used to bound a state store. State is instead persisted in a
*ledger* table with one row per logical record. Each micro-batch is appended to the ledger, and only the affected
summary rows are recomputed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from time import time_ns

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridframe.functions.expressions import over
from gridframe.operators.joins import union_by_name
from gridframe.sources.stored import MergedTable
from gridframe.workspace import materialize

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LedgerRule:
    """The transformations that derive a summary from a stream.

    ``select`` applies stateless filters and projections to the stream, where predicate pushdown still works. ``record``
    converts a micro-batch to ledger rows, ``resolve`` merges old and new ledger rows regardless of order and
    duplicates, and ``summarize`` computes the summary. The ledger and the summary both contain the ``keys`` columns,
    and only ledger rows with the same key are resolved against each other.
    """

    keys: Sequence[str]
    resolve: Step
    summarize: Step
    select: Step = lambda stream_df: stream_df
    record: Step = lambda batch_df: batch_df


class LedgerMonitor:
    """Maintains the summary, ledger and stream checkpoint for a ``LedgerRule`` under ``state_dir``."""

    def __init__(self, spark: SparkSession, rule: LedgerRule, state_dir: str):
        self._rule = rule
        self._checkpoint = f"{state_dir}/checkpoint"
        self._ledger = MergedTable(
            spark,
            f"{state_dir}/ledger",
            rule.keys,
            rule.resolve,
            resolves_by_range=True,
        )
        self._summary = MergedTable(
            spark, f"{state_dir}/summary", rule.keys, self._latest_batch
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a checkpointed writer for ``stream_df``. The caller sets the trigger and starts the query."""
        selected_df = self._rule.select(stream_df)
        return selected_df.writeStream.option(
            "checkpointLocation", self._checkpoint
        ).foreachBatch(self._apply)

    def read(self) -> DataFrame:
        """Read the summary as of the latest micro-batch."""
        return self._summary.read().filter("is_summary").drop("is_summary", "batch")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the ledger and upsert the affected summary rows.

        Both merges are atomic and idempotent, so a batch that fails at any point can safely be retried. Every affected
        key also gets a tombstone row, which supersedes the previous summary even if the new one is empty.
        """
        rule = self._rule
        records_df = materialize(rule.record(batch_df))
        self._ledger.merge(records_df)
        affected_keys_df = materialize(records_df.select(*rule.keys).distinct())
        summary_df = rule.summarize(self._ledger.read(affected_keys_df)).selectExpr(
            "*", "true AS is_summary"
        )
        self._summary.merge(
            union_by_name(summary_df, affected_keys_df).selectExpr(
                "*", f"struct({batch_id}L, {time_ns()}L) AS batch"
            )
        )

    def _latest_batch(self, df: DataFrame) -> DataFrame:
        """Return each key's rows from its latest batch, keeping only the latest attempt if the batch was retried."""
        ranked_df = df.selectExpr(
            "*", f"rank() {over(self._rule.keys, 'batch DESC')} AS place"
        )
        return ranked_df.filter("place = 1").drop("place")
