"""Incrementally report non-served energy while a solver is still writing results, without rereading unchanged files.

Spark's streaming file source tracks files by name, so it would miss appends, overwrites and deletions. Instead, each
update lists the folders on the executors and compares each file's size and modification time with the previous update.
"""

from pyspark.sql import DataFrame, SparkSession

from gridframe.keys import RESULT_FOLDER_KEY
from gridframe.operators import unserved
from gridframe.operators.joins import hint_merge_join
from gridframe.sources.result_folders import ResultFolders
from gridframe.sources.stored import StoredTable
from gridframe.workspace import materialize

_FOLDER_KEY = ["run_name", *RESULT_FOLDER_KEY]

_STATUS_EXPR = """CASE WHEN stamp IS NULL THEN 'removed' WHEN known_stamp IS NULL THEN 'new'
                  WHEN stamp = known_stamp THEN 'kept' ELSE 'changed' END AS status"""


class IncrementalReport:
    """Totals for ``folders``, stored under ``state_dir`` with each source file's size and modification time."""

    def __init__(self, spark: SparkSession, folders: ResultFolders, state_dir: str):
        self._folders = folders
        self._state = StoredTable(spark, state_dir)

    def update(self) -> DataFrame:
        """Read new or changed thermal files and return each folder's ``nse_mwh`` and ``status``.

        The status is ``new``, ``changed``, ``kept`` or ``removed``. A removed folder is reported once, with a null total.
        File metadata is captured before reading, so a file that grows in the meantime is reread by the next update.
        An interrupted update leaves the state unchanged.
        """
        file_statuses = materialize(self._compared())
        pending_files = file_statuses.filter("status IN ('new', 'changed')").drop(
            "nse_mwh"
        )
        # Key lines by run name, since two folder names (e.g. run_1 and case_1) can map to the same run ID.
        texts = self._folders.open(
            pending_files.selectExpr(
                "run_name AS run_id", "folder", "file_name", "path"
            )
        )
        totals = unserved.folder_totals(unserved.unserved_lines(texts))
        recomputed = pending_files.join(
            hint_merge_join(
                totals.selectExpr("run_id AS run_name", "folder", "nse_mwh")
            ),
            ["run_name", "folder"],
        )
        new_state = recomputed.unionByName(
            file_statuses.filter("status IN ('kept', 'removed')")
        )
        return self._state.publish(
            new_state.select(*_FOLDER_KEY, "weather_year", "nse_mwh", "status", "stamp")
        ).drop("stamp")

    def totals(self) -> DataFrame:
        """Return each folder's non-served energy as of the last update."""
        return self._known().drop("status", "stamp")

    def _known(self) -> DataFrame:
        return self._state.read().filter("status <> 'removed'")

    def _compared(self) -> DataFrame:
        """Return the ``status`` of each current or previously seen thermal file, with the stored total if unchanged."""
        current_files = self._folders.stamped(
            self._folders.find(["thermal"]).filter("file_name <> ''")
        )
        previous_state = (
            self._known()
            if self._state.exists()
            else current_files.selectExpr("*", "0D AS nse_mwh").filter("false")
        )
        known_files = previous_state.selectExpr(
            *_FOLDER_KEY,
            "weather_year AS known_year",
            "stamp AS known_stamp",
            "nse_mwh",
        )
        return current_files.join(
            hint_merge_join(known_files), _FOLDER_KEY, "full"
        ).selectExpr(
            *_FOLDER_KEY,
            "coalesce(weather_year, known_year) AS weather_year",
            "file_name",
            "path",
            "stamp",
            _STATUS_EXPR,
            "if(stamp = known_stamp, nse_mwh, NULL) AS nse_mwh",
        )
