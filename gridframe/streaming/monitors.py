"""Monitors for case readiness, unserved energy, daily energy, shortage episodes and flow limit violations."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gridframe.functions.expressions import exprs, sql_literal, is_in
from gridframe.keys import (
    CASE_KEY,
    CASE_YEAR_KEY,
    LINE_KEY,
    LINE_HOUR_KEY,
    RESULT_FOLDER_KEY,
    SCHEDULE_VALUE_KEY,
)
from gridframe.operators import reports, unserved
from gridframe.operators.audit import FLOW_EXCESS
from gridframe.operators.schedule import latest_attempts, filter_quantity
from gridframe.sources.layout import CASE_PATHS, REQUIRED_PATHS, RESULT_FILES
from gridframe.streaming.ledger import LedgerRule


def _aggregate_folder_totals(files: DataFrame) -> DataFrame:
    return unserved.folder_totals(
        unserved.unserved_lines(files, "written_at"), "written_at"
    )


def _aggregate_file_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("case_id", "file_path").agg(
        *exprs(
            "min(first_at) AS first_at",
            "max(revision) AS revision",
            "max_by(revised_at, revision) AS revised_at",
        )
    )


def _summarize_readiness(arrivals: DataFrame) -> DataFrame:
    is_required = is_in("file_path", REQUIRED_PATHS)
    is_known = is_in("file_path", CASE_PATHS)
    return (
        arrivals.groupBy("case_id")
        .agg(
            *exprs(
                f"int(count_if({is_required})) AS required_seen",
                f"max(first_at) FILTER (WHERE {is_required}) AS last_needed_at",
                f"collect_list(revised_at) FILTER (WHERE {is_known}) AS revision_times",
            )
        )
        .selectExpr(
            "*",
            f"if(required_seen = {len(REQUIRED_PATHS)}, last_needed_at, NULL) AS ready_at",
        )
        .selectExpr(
            "case_id",
            "required_seen",
            "ready_at",
            "size(filter(revision_times, revised_at -> revised_at > ready_at)) AS late_revisions",
            "if(ready_at IS NULL, 'waiting', if(late_revisions > 0, 'revised', 'ready')) AS status",
        )
    )


# Case file stream: when each case received all its required files, and whether any file was revised afterwards.
CASE_READINESS = LedgerRule(
    keys=CASE_KEY,
    select=lambda files_df: files_df.selectExpr(
        "case_id",
        "file_path",
        "written_at AS first_at",
        "revision",
        "written_at AS revised_at",
    ),
    resolve=_aggregate_file_arrivals,
    summarize=_summarize_readiness,
)

# Result file stream: cumulative unserved energy per run.
RUN_UNSERVED_ENERGY = LedgerRule(
    keys=["run_id"],
    select=lambda files_df: files_df.filter(
        f"file_name = {sql_literal(RESULT_FILES['thermal'])}"
    ),
    record=_aggregate_folder_totals,
    resolve=lambda totals_df: totals_df.dropDuplicates(RESULT_FOLDER_KEY),
    summarize=unserved.run_totals,
)

# Solver feed: energy per component and day. Corrections overwrite earlier values.
DAILY_ENERGY = LedgerRule(
    keys=[*CASE_YEAR_KEY, "energy_date"],
    select=lambda feed_df: feed_df.selectExpr("*", "date(ts) AS energy_date"),
    resolve=lambda feed_df: latest_attempts(
        feed_df, [*SCHEDULE_VALUE_KEY, "energy_date"]
    ),
    summarize=reports.daily_energy,
)

# Solver feed: episodes of unmet demand. Late-arriving hours can merge episodes and corrections can split them.
SHORTAGE_EPISODES = LedgerRule(
    keys=[*CASE_YEAR_KEY, "component"],
    select=lambda feed_df: feed_df.filter(reports.IS_UNSERVED_OUTPUT),
    resolve=latest_attempts,
    summarize=reports.shortage_episodes,
)


class FlowAlerts:
    """An append-only log of flows that exceed their line limit, stored under ``state_dir``.

    Deduplication runs after the limit check, so the state store holds only alerts. The file sink writes each alert
    exactly once.
    """

    _SCHEMA = """case_id bigint, weather_year int, ts timestamp_ntz, line_name string, attempt int,
                 mw double, excess_mw double, written_at timestamp"""

    def __init__(self, limits: DataFrame, state_dir: str):
        self._limits = limits
        self._state_dir = state_dir

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Build a checkpointed alert writer for ``feed_df``. The caller sets the trigger and starts the query."""
        return (
            filter_quantity(feed_df, "flow", "line_name")
            .join(self._limits, LINE_KEY)
            .selectExpr(
                *LINE_HOUR_KEY,
                "attempt",
                "mw",
                f"{FLOW_EXCESS} AS excess_mw",
                "written_at",
            )
            .filter("excess_mw > 0")
            .dropDuplicates([*LINE_HOUR_KEY, "attempt"])
            .writeStream.format("parquet")
            .options(
                path=f"{self._state_dir}/alerts",
                checkpointLocation=f"{self._state_dir}/checkpoint",
            )
        )

    def read(self) -> DataFrame:
        """Read all alerts raised so far."""
        return self._limits.sparkSession.read.schema(self._SCHEMA).parquet(
            f"{self._state_dir}/alerts"
        )
