"""Audit result folders against their input cases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridframe.functions.expressions import sql_literal
from gridframe.functions.paths import folder_id
from gridframe.jobs.coverage import check_coverage
from gridframe.operators import exports
from gridframe.operators.unserved import IS_STUDY_YEAR
from gridframe.plans.model import GridModel
from gridframe.plans.solved import SolvedStudy
from gridframe.sources.result_files import known_files, result_lines, result_values
from gridframe.sources.stored import publish_all
from gridframe.workspace import materialize


class UnknownCaseError(ValueError):
    """Raised when a result folder does not match any of the given cases."""


@dataclass(frozen=True)
class AuditResult:
    """Check results per delivered year, years that fail the coverage check, and lines without a valid timestamp."""

    summary: DataFrame
    incomplete_years: DataFrame
    untimed_lines: DataFrame

    def passed(self) -> bool:
        """Return whether all expected results are present, can be parsed and pass every check."""
        failures = (
            self.summary.filter("NOT passed"),
            self.incomplete_years,
            self.untimed_lines,
        )
        return all(df.isEmpty() for df in failures)


def assign_case_ids(
    files: DataFrame, cases: DataFrame, root_case: str | None = None
) -> DataFrame:
    """Filter a scan to year folders and set ``run_id`` to the case id derived from the parent folder's name.

    Folders directly under the root belong to ``root_case``. Raises ``UnknownCaseError`` if any folder matches no case.
    """
    case_name = (
        "run_name"
        if root_case is None
        else f"if(run_name = '', {sql_literal(root_case)}, run_name)"
    )
    year_files = files.filter(IS_STUDY_YEAR).selectExpr(
        "* EXCEPT (run_id)", f"{case_name} AS case_name"
    )
    year_files = materialize(
        year_files.selectExpr("*", f"{folder_id('case_name')} AS run_id")
    )
    unmatched_files = year_files.join(
        cases.selectExpr("case_id AS run_id"), "run_id", "left_anti"
    )
    if (path := unmatched_files.selectExpr("min(path)").first()[0]) is not None:
        raise UnknownCaseError(
            f"The results in {path} belong to none of the given cases."
        )
    return year_files


def audit_results(model: GridModel, files: DataFrame, out_dir: str) -> AuditResult:
    """Audit ``files`` and write the tables ``audit``, ``untimed_lines``, ``open_years`` and ``stray_values``."""
    lines = result_lines(known_files(files))
    study = SolvedStudy(model, materialize(exports.as_feed(result_values(lines))))
    null_ts_lines = lines.filter("row_idx > 0 AND ts IS NULL")
    null_ts_lines = null_ts_lines.selectExpr(
        "run_id AS case_id", "weather_year", "file_name", "row_idx"
    )
    published = publish_all(
        {"audit": study.audit_summary(), "untimed_lines": null_ts_lines}, out_dir
    )
    incomplete_years = check_coverage(study, out_dir).filter("status <> 'complete'")
    return AuditResult(published["audit"], incomplete_years, published["untimed_lines"])
