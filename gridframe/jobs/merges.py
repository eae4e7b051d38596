"""Tables updated incrementally from delivered batches, which may arrive late, out of order or more than once."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.expressions import sql_literal, over
from gridframe.keys import CASE_KEY, HOUR_KEY
from gridframe.operators.schedule import latest_attempts
from gridframe.sources.case_files import RawCases, parse_list_table
from gridframe.sources.layout import CAPACITY_PATH
from gridframe.sources.stored import MergedTable
from gridframe.sources.tables import conform_to_schema


class ScheduleTable:
    """The current schedule, holding the latest attempt of each value. Merge cost scales with the batch size."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark, path, HOUR_KEY, latest_attempts, resolves_by_range=True
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert new and corrected values, ignoring lower attempt numbers."""
        self._table.merge(conform_to_schema(feed, "schedule_feed"))

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read()


class CapacityTable:
    """The rows of each case's latest capacity file.

    An internal marker row (row 0) records each case's revision, so an empty revision still supersedes older ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark, path, [*CASE_KEY, "row_idx"], _keep_latest_revision
        )

    def merge(self, case_files: DataFrame) -> None:
        """Replace all rows of each case for which ``case_files`` contains a newer revision of the capacity file."""
        lines = RawCases.from_deliveries(
            case_files.filter(f"file_path = {sql_literal(CAPACITY_PATH)}")
        ).lines
        revision_markers = lines.filter("row_idx = 0").selectExpr(
            "case_id", "row_idx", "revision"
        )
        updates = parse_list_table(lines, "capacity_rows", "revision").unionByName(
            revision_markers, allowMissingColumns=True
        )
        self._table.merge(updates)

    def read(self) -> DataFrame:
        """Return the current rows, excluding revision markers."""
        data_rows = self._table.read().filter("row_idx > 0")
        return data_rows.selectExpr(
            "case_id", "row_idx", "revision", "resource", "endcap", "endenergycap"
        )


def _keep_latest_revision(rows: DataFrame) -> DataFrame:
    ranked = rows.selectExpr("*", f"rank() {over(CASE_KEY, 'revision DESC')} AS place")
    return ranked.filter("place = 1").drop("place").distinct()
