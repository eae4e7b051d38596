"""Jobs that process delivered result folders: non-served energy reporting, loading into one table, and reconciliation."""

from pyspark.sql import DataFrame

from gridframe.functions.expressions import map_values
from gridframe.functions.paths import parse_folder_year
from gridframe.keys import RESULT_FOLDER_KEY
from gridframe.operators import reconciliation, unserved
from gridframe.sources import result_files as files
from gridframe.sources.layout import RESULT_FILES
from gridframe.sources.stored import StoredTable, repartition_by_text_size, publish_all
from gridframe.workspace import materialize


def report_unserved_energy(result_files: DataFrame, report_dir: str) -> DataFrame:
    """Sum non-served energy per result folder and write one text line for each to the new folder ``report_dir``."""
    totals = materialize(unserved.folder_totals(unserved.unserved_lines(result_files)))
    unserved.format_report_lines(totals).sortWithinPartitions(
        *RESULT_FOLDER_KEY
    ).select("line").write.text(report_dir)
    return totals


def load_results(result_files: DataFrame, out_dir: str) -> DataFrame:
    """Load all result files into the long-format table ``result_values`` and return it. A rerun overwrites it.

    The table is partitioned by variable and year. Files are repartitioned before parsing, since the raw text is far
    smaller to shuffle than the cells. Lines flagged for review are written to the ``suspect_lines`` table.
    """
    texts = files.distinct_files(result_files).selectExpr(
        "*", f"{parse_folder_year('folder')} AS year"
    )
    texts = repartition_by_text_size(
        texts, ["file_name", "year"], [*RESULT_FOLDER_KEY, "lines_before"]
    )
    tables = {
        "result_values": files.result_values(files.result_lines(texts)),
        "suspect_lines": files.suspect_lines(
            files.result_lines(files.known_files(result_files))
        ).distinct(),
    }
    return publish_all(
        tables, out_dir, {"result_values": ["variable", "weather_year"]}
    )["result_values"]


def reconcile_results(result_files: DataFrame, out_dir: str) -> DataFrame:
    """Reconcile the files of each result folder, writing invalid lines to the ``quarantined_lines`` table."""
    values = files.result_values(files.result_lines(files.distinct_files(result_files)))
    lines = materialize(reconciliation.validate_result_lines(values))
    location_cols = [
        *RESULT_FOLDER_KEY,
        f"{map_values('variable', RESULT_FILES)} AS file_name",
        "row_idx",
    ]
    quarantined_lines = lines.filter("reason IS NOT NULL").selectExpr(
        *location_cols, "reason"
    )
    StoredTable(lines.sparkSession, f"{out_dir}/quarantined_lines").publish(
        quarantined_lines
    )
    return reconciliation.reconcile_folders(lines)
