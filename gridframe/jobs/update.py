"""Incrementally update a study's result folders as its cases are revised, solving only missing or stale years."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.expressions import exprs, sql_literal
from gridframe.jobs.conversion import validate_and_filter_model
from gridframe.jobs.refresh import CaseStore
from gridframe.jobs.study import Dispatcher, folder_values, screening_values
from gridframe.keys import CASE_KEY, CASE_YEAR_KEY
from gridframe.operators.timeseries import weather_year_calendar
from gridframe.plans.model import GridModel
from gridframe.sources.case_files import RawCases
from gridframe.sources.layout import FIELDS
from gridframe.sources.result_folders import ResultFolders
from gridframe.sources.stored import StoredTable
from gridframe.sources.tables import Tables
from gridframe.workspace import materialize, materialize_all

_INPUT_TABLES = ("study_cases", "series_cells", *FIELDS)


class IncrementalStudy:
    """The result folders under ``out_dir``, with their cases and a state table tracking each folder's inputs.

    A year's ``basis`` consists of the dispatch method, its series row range and the number of revisions that affected it.
    Its folder is reused if it is complete and the basis matches the stored one. A year is removed from the state table
    before its files are overwritten and added back afterwards, so an interrupted update is always safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        dispatcher: Dispatcher = screening_values,
        hourly_budget: bool = False,
    ):
        self._spark, self._out_dir = spark, out_dir
        self._dispatcher = dispatcher
        self._hourly_budget = hourly_budget
        self._cases = CaseStore(spark, f"{out_dir}/conversion/cases")
        self._record = StoredTable(spark, f"{out_dir}/conversion/solved_years")

    def update(self, raw: RawCases, settings: DataFrame) -> DataFrame:
        """Apply the new files in ``raw`` and update its cases' result folders to match a full rerun of the study.

        Returns each weather year of the valid cases with its ``outcome``: ``kept``, ``redone`` or ``written``. Files and
        cases absent from ``raw`` are left unchanged, and unchanged cases skip validation. A rejected case keeps the
        folders of its last valid revision, and its findings are written to ``conversion/findings``.
        """
        self._cases.refresh(raw, settings)
        folders = ResultFolders(self._spark, self._out_dir, raw.cases)
        planned_years = materialize(
            self._planned_years(settings.join(raw.cases, CASE_KEY, "left_semi"))
        )
        solved_years = (
            self._record.read() if self._record.exists() else planned_years.limit(0)
        )
        year_actions = materialize(
            _with_folder_actions(planned_years, solved_years, folders)
        )

        unchanged_cases = (
            year_actions.groupBy(*CASE_KEY)
            .agg(*exprs("every(validated AND outcome = 'kept') AS settled"))
            .filter("settled")
        )
        model, case_statuses = self._screen(
            materialize(raw.cases.join(unchanged_cases, CASE_KEY, "left_anti")),
            settings,
        )
        valid_years = year_actions.join(
            case_statuses.filter("status = 'rejected'"), CASE_KEY, "left_anti"
        )
        pending_years = materialize(
            valid_years.filter("outcome <> 'kept'").select(*CASE_YEAR_KEY)
        )
        if not pending_years.isEmpty():
            self._record.publish(
                solved_years.join(pending_years, CASE_YEAR_KEY, "left_anti")
            )
            folders.write(
                pending_years,
                folder_values(model.for_years(pending_years), self._dispatcher),
            )
        self._record.publish(
            solved_years.join(valid_years, CASE_YEAR_KEY, "left_anti").union(
                valid_years.select(*solved_years.columns)
            )
        )
        return valid_years.select(*CASE_YEAR_KEY, "outcome")

    def _planned_years(self, settings: DataFrame) -> DataFrame:
        """Return each weather year with its ``basis`` and the ``digest`` of its case's files."""
        revision_counts = self._cases.stale_years().groupBy(*CASE_YEAR_KEY).count()
        dispatch_fields = f"{sql_literal(self._dispatcher.__name__)} AS dispatch, {self._hourly_budget} AS hourly_budget"
        basis_expr = f"struct({dispatch_fields}, start_row, end_row, coalesce(count, 0) AS revisions) AS basis"
        calendar = weather_year_calendar(settings).join(
            self._cases.digests(), CASE_KEY, "left"
        )
        return calendar.join(revision_counts, CASE_YEAR_KEY, "left").selectExpr(
            *CASE_YEAR_KEY, basis_expr, "digest"
        )

    def _screen(
        self, cases: DataFrame, settings: DataFrame
    ) -> tuple[GridModel, DataFrame]:
        """Validate the given cases, materializing their current rows once for reuse by all downstream jobs."""
        current_tables = self._cases.tables(settings, cases)
        inputs = dict(
            zip(
                _INPUT_TABLES,
                materialize_all(*(current_tables[table] for table in _INPUT_TABLES)),
            )
        )
        model = GridModel(Tables(inputs.__getitem__), self._hourly_budget)
        return validate_and_filter_model(
            model, self._cases.file_findings(cases), f"{self._out_dir}/conversion"
        )


def _with_folder_actions(
    planned_years: DataFrame, solved_years: DataFrame, folders: ResultFolders
) -> DataFrame:
    """Add the ``outcome`` for each year's folder, and whether its case was already ``validated`` with the same files."""
    previous_state = solved_years.selectExpr(
        *CASE_YEAR_KEY, "basis AS solved_basis", "digest AS solved_digest"
    )
    folder_statuses = folders.inspect(planned_years.select(*CASE_YEAR_KEY))
    outcome_expr = "CASE WHEN finished AND basis = solved_basis THEN 'kept' WHEN started THEN 'redone' ELSE 'written' END"
    joined = planned_years.join(folder_statuses, CASE_YEAR_KEY).join(
        previous_state, CASE_YEAR_KEY, "left"
    )
    return joined.selectExpr(
        *planned_years.columns,
        f"{outcome_expr} AS outcome",
        "digest <=> solved_digest AS validated",
    )
