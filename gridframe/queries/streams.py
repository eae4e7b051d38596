"""Queries that backfill the streaming monitors from the delivery tables and return their final persisted state."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.plans.model import GridModel
from gridframe.sources.tables import read_table
from gridframe.streaming import monitors
from gridframe.streaming.inbox import replay
from gridframe.streaming.ledger import LedgerMonitor, LedgerRule
from gridframe.workspace import materialize, new_scratch_path


def stream_case_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each case had all its required files and whether it has changed since."""
    return _replay_ledger_rule(spark, data_dir, "case_files", monitors.CASE_READINESS)


def stream_unserved_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's unserved energy, updating it as result files arrive."""
    return _replay_ledger_rule(
        spark, data_dir, "result_files", monitors.RUN_UNSERVED_ENERGY
    )


def stream_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily energy per unit and line, with corrections replacing earlier values."""
    return _replay_ledger_rule(spark, data_dir, "schedule_feed", monitors.DAILY_ENERGY)


def stream_shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track episodes of unserved demand, merging or splitting them as late and corrected records arrive."""
    return _replay_ledger_rule(
        spark, data_dir, "schedule_feed", monitors.SHORTAGE_EPISODES
    )


def stream_flow_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every delivered flow that violates its line's limit."""
    model = GridModel.from_parquet(spark, data_dir)
    state_dir = new_scratch_path(spark, "monitor")
    monitor = monitors.FlowAlerts(materialize(model.limits), state_dir)
    return replay(
        monitor, model.tables["schedule_feed"], "schedule_feed", f"{state_dir}/inbox"
    )


def _replay_ledger_rule(
    spark: SparkSession, data_dir: str, table: str, rule: LedgerRule
) -> DataFrame:
    deliveries = read_table(spark, data_dir, table)
    state_dir = new_scratch_path(spark, "monitor")
    return replay(
        LedgerMonitor(spark, rule, state_dir), deliveries, table, f"{state_dir}/inbox"
    )
