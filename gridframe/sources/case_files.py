"""Parse the CSV files in raw case folders into typed tables and report missing or malformed input."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.calendar import CALENDAR_SETTING_COLUMNS
from gridframe.functions.csv_text import (
    CELL_PARSERS,
    as_int,
    as_number,
    as_text,
    get_cell_by_header,
)
from gridframe.functions.expressions import (
    exprs,
    sql_literal,
    sql_literal_list,
    is_in,
    map_values,
)
from gridframe.functions.paths import folder_id
from gridframe.keys import CASE_KEY
from gridframe.operators.joins import union_by_name
from gridframe.operators.rows import keep_first_per_key
from gridframe.sources import layout
from gridframe.sources.byte_ranges import with_text
from gridframe.sources.csv_lines import explode_cells, explode_lines
from gridframe.sources.file_tasks import matching_folders
from gridframe.sources.filesystem import get_filesystem_root
from gridframe.sources.tables import SCHEMAS
from gridframe.workspace import run_concurrently, materialize

FILE_KEY = ["case_id", "file_path"]
SHEET_PATHS = {file.part: file.path for file in layout.get_table_files("series_cells")}

_CELL_EXPR_OVERRIDES = {
    ("network_rows", "zone_name"): "get(cells, 0)",
    (
        "reserve_rows",
        "zone_no",
    ): f"if(sheet = 'zones', {get_cell_by_header('Zone')}, {get_cell_by_header('OpRsv_Zone')})",
}


def _table_file_predicate(table: str) -> str:
    return is_in("file_path", (file.path for file in layout.get_table_files(table)))


_IS_WIDE_COLUMN = f"{_table_file_predicate('series_cells')} AS wide"
_SHEET_FILE_KEY = ["case_id", f"{map_values('sheet', SHEET_PATHS)} AS file_path"]


@dataclass(frozen=True)
class RawCases:
    """The IDs of all delivered cases (``cases``) and the contents of their recognised files (``texts``).

    ``texts`` includes ``file_path``, ``revision`` and ``wide``, which is true for hourly files and false for list files.
    """

    cases: DataFrame
    texts: DataFrame
    is_staged: bool = False

    @classmethod
    def from_deliveries(cls, case_files: DataFrame) -> "RawCases":
        """Load cases from a table with one row per delivered file, keeping only the latest revision of each file."""
        return cls(
            case_files.select("case_id").distinct(), get_latest_files(case_files)
        )

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        case_dirs: Sequence[str],
        capacity_folder: str = "results",
    ) -> "RawCases":
        """Load cases from folders, given as paths or glob patterns. Folder names must be unique.

        A folder named ``case_<n>`` gets case ID n; any other name is hashed. ``cases`` also includes ``case_name``.
        ``capacity_folder`` is the subfolder where the expansion run wrote the built capacities and lines.
        """
        path_mapping = {
            path.replace("results/", f"{capacity_folder}/"): path
            for path in layout.CASE_PATHS
        }
        folders = materialize(
            matching_folders(spark, case_dirs, list(path_mapping)).selectExpr(
                "*",
                "substring_index(folder, '/', -1) AS case_name",
                f"{folder_id('case_name')} AS case_id",
            )
        )
        if folders.filter("size(present) > 0").isEmpty():
            raise FileNotFoundError(f"No case files lie in {', '.join(case_dirs)}.")
        folder_counts = folders.groupBy("case_id").agg(
            *exprs("count(*) AS folders", "min(case_name) AS name")
        )
        if duplicate := folder_counts.filter("folders > 1").first():
            raise ValueError(f"Two case folders share a name: {duplicate.name}")
        texts = materialize(
            _read_folder_texts(folders, case_dirs, path_mapping), "wide"
        )
        return cls(folders.select("case_id", "case_name"), texts, is_staged=True)

    @cached_property
    def lines(self) -> DataFrame:
        """The numbered lines of all files."""
        return explode_lines(self.texts)

    def as_revision(self, revision: int) -> "RawCases":
        """Return a copy with ``revision`` set on every file, since folders carry no revision number of their own."""
        return replace(
            self,
            texts=self.texts.selectExpr(
                "* EXCEPT (revision)", f"int({revision}) AS revision"
            ),
        )

    def staged(self) -> "RawCases":
        """Materialize the latest revisions for reuse, partitioned to separate the small list files from the hourly ones."""
        if self.is_staged:
            return self
        materialize_args = [(self.cases,), (self.texts, "wide")]
        return RawCases(
            *run_concurrently(
                self.cases.sparkSession,
                lambda args: materialize(*args),
                materialize_args,
            ),
            is_staged=True,
        )


def get_latest_files(case_files: DataFrame) -> DataFrame:
    """Deduplicate the recognised files, keeping the latest revision of each."""
    known_files = case_files.filter(is_in("file_path", layout.CASE_PATHS)).selectExpr(
        *FILE_KEY, "revision", "csv_text"
    )
    return keep_first_per_key(known_files, FILE_KEY, "revision DESC").selectExpr(
        "*", _IS_WIDE_COLUMN
    )


def parse_list_table(lines: DataFrame, table: str, *extra_cols: str) -> DataFrame:
    """Parse a list table's files, each using its own header. Missing files yield no rows; missing columns are null."""
    rows = _filter_table_lines(lines, table).filter("row_idx > 0")
    cell_exprs = {
        field.column: get_cell_by_header(field.header) for field in layout.FIELDS[table]
    }
    cell_exprs |= {
        column: expr
        for (table_name, column), expr in _CELL_EXPR_OVERRIDES.items()
        if table_name == table
    }
    typed_cols = (
        f"{CELL_PARSERS[dtype](name)} AS {name}" if name in cell_exprs else name
        for name, dtype in SCHEMAS[table].items()
    )
    return rows.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in cell_exprs.items())
    ).selectExpr(*typed_cols, *extra_cols)


def series_cells(lines: DataFrame) -> DataFrame:
    """Unpivot the four wide hourly files into one long table with a row per data line and header column."""
    return explode_cells(_filter_table_lines(lines, "series_cells")).selectExpr(
        "case_id",
        "sheet",
        "col_idx",
        "row_idx",
        f"{as_text('heading')} AS series",
        f"{as_number('cell')} AS cell_value",
    )


def parse_checked_cells(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse ``series_cells`` for the model, adding the data quality columns used for quarantine and file statistics.

    For duplicate headers, only the first occurrence keeps its name. ``unreadable`` holds the ``column_name`` and
    ``cell_text`` of a non-empty, non-numeric cell. ``ragged`` flags cells whose line differs in width from the header.
    """
    dedup_header_expr = "transform(header, (name, i) -> if(array_position(header, name) = i + 1, name, ''))"
    annotated_lines = _filter_table_lines(lines, "series_cells").selectExpr(
        "*",
        f"if(size(array_distinct(header)) = size(header), NULL, {dedup_header_expr}) AS first_names",
        "size(cells) <> size(header) AS ragged",
    )
    return (
        explode_cells(annotated_lines)
        .selectExpr(
            "*",
            "coalesce(first_names[col_idx - 1], heading) AS name",
            f"{as_number('cell')} AS cell_value",
        )
        .selectExpr("*", f"{as_text('name')} AS series")
        .selectExpr(
            *SCHEMAS["series_cells"],
            "if(cell_value IS NULL AND cell <> '', struct(heading AS column_name, cell AS cell_text), NULL) unreadable",
            "ragged",
            *extra_cols,
        )
    )


def build_case_settings(
    raw_cases: RawCases, settings: DataFrame | None = None
) -> DataFrame:
    """Return one row per case with the settings derived from its files, plus its calendar ``settings`` if given."""
    return case_settings_from_headers(
        raw_cases.cases, raw_cases.lines.filter("row_idx = 0 AND NOT wide"), settings
    )


def case_settings_from_headers(
    cases: DataFrame, headers: DataFrame, settings: DataFrame | None
) -> DataFrame:
    """Build the same result as ``build_case_settings`` from a table with each file's ``header``."""
    derived_settings = headers.groupBy("case_id").agg(
        *exprs(
            f"max(file_path = {sql_literal(layout.EXPANSION_PATH)}) AS expanded",
            f"first(header) FILTER (WHERE file_path = {sql_literal(layout.THERMAL_PATH)}) AS thermal_header",
        )
    )
    cases = cases.join(derived_settings, CASE_KEY, "left").selectExpr(
        "* EXCEPT (expanded)", "coalesce(expanded, false) AS has_expansion"
    )
    return (
        cases
        if settings is None
        else cases.join(
            settings.selectExpr("case_id", *CALENDAR_SETTING_COLUMNS), CASE_KEY, "left"
        )
    )


def build_header_lines(headers: DataFrame) -> DataFrame:
    """Build each file's header row (row 0 of ``RawCases.lines``) from a table with its ``revision`` and ``header``."""
    return headers.selectExpr(
        *FILE_KEY, "revision", "header", "0L AS row_idx", _IS_WIDE_COLUMN
    )


def list_expected_files(cases: DataFrame, lines: DataFrame) -> DataFrame:
    """List each case's expected files with their ``revision`` and ``column_count``, both null for missing files."""
    column_count_expr = "coalesce(array_size(header), 0) AS column_count"
    expected_files = cases.selectExpr(
        "case_id", f"explode(array({sql_literal_list(layout.CASE_PATHS)})) AS file_path"
    )
    return expected_files.join(
        lines.filter("row_idx = 0").selectExpr(
            *FILE_KEY, "revision", column_count_expr
        ),
        FILE_KEY,
        "left",
    )


def file_account(raw_cases: RawCases, cells: DataFrame) -> DataFrame:
    """Extend ``list_expected_files`` with row, null cell and ragged row counts for the files that are present.

    Statistics for hourly files come from ``cells``, the output of ``parse_checked_cells``, to avoid parsing them twice.
    """
    non_empty_count = "size(array_remove(slice(cells, 1, size(header)), ''))"
    list_stats = raw_cases.lines.filter("row_idx > 0 AND NOT wide").selectExpr(
        *FILE_KEY,
        "true AS opens",
        f"size(header) - {non_empty_count} AS gaps",
        "size(cells) <> size(header) AS ragged",
    )
    series_stats = cells.selectExpr(
        *_SHEET_FILE_KEY,
        "col_idx = 1 AS opens",
        "int(cell_value IS NULL AND unreadable IS NULL) AS gaps",
        "ragged",
    )
    count_exprs = {
        "row_count": "count_if(opens)",
        "null_cells": "sum(gaps)",
        "ragged_rows": "count_if(opens AND ragged)",
    }
    agg_exprs = (
        f"if(max(column_count) >= 0, coalesce({expr}, 0), NULL) AS {name}"
        for name, expr in count_exprs.items()
    )
    return (
        union_by_name(
            list_expected_files(raw_cases.cases, raw_cases.lines),
            list_stats,
            series_stats,
        )
        .groupBy(*FILE_KEY)
        .agg(
            *exprs(
                "max(revision) AS revision",
                "max(column_count) AS column_count",
                *agg_exprs,
            )
        )
    )


def find_missing_files(file_stats: DataFrame) -> DataFrame:
    """Filter the output of ``list_expected_files`` or ``file_account`` to required files that are missing or empty."""
    return file_stats.filter(
        f"{is_in('file_path', layout.REQUIRED_PATHS)} AND coalesce(column_count, 0) = 0"
    )


def find_missing_columns(lines: DataFrame) -> DataFrame:
    """Return each required ``column_name`` missing from a file's header. Files without a header are skipped."""
    return lines.filter("row_idx = 0 AND NOT wide").selectExpr(
        *FILE_KEY,
        f"explode(array_except({_required_headers_expr()}, header)) AS column_name",
    )


def unreadable_numbers(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Return non-empty cells in numeric columns that fail to parse, with their position and ``cell_text``.

    ``needed`` flags required columns. Hourly files are checked using ``cells``, the output of ``parse_checked_cells``.
    """
    fields = [
        field for table_fields in layout.FIELDS.values() for field in table_fields
    ]
    int_headers, double_headers = (
        sorted({field.header for field in fields if field.type == dtype})
        for dtype in ("int", "double")
    )
    list_errors = explode_cells(lines.filter("NOT wide")).filter(
        f"""CASE WHEN {is_in("heading", int_headers)} THEN {as_int("cell")} IS NULL
                 WHEN {is_in("heading", double_headers)} THEN {as_number("cell")} IS NULL END
            AND array_position(header, heading) = col_idx"""
    )
    list_errors = list_errors.filter("cell <> ''").selectExpr(
        *FILE_KEY,
        "row_idx",
        "col_idx",
        "heading AS column_name",
        "cell AS cell_text",
        f"array_contains({_required_headers_expr()}, heading) AS needed",
    )
    series_errors = cells.filter("unreadable.column_name <> ''")
    return list_errors.union(
        series_errors.selectExpr(
            *_SHEET_FILE_KEY, "row_idx", "col_idx", "unreadable.*", "true AS needed"
        )
    )


def _read_folder_texts(
    folders: DataFrame, case_dirs: Sequence[str], path_mapping: Mapping[str, str]
) -> DataFrame:
    """Read every existing file as text blocks. Spark's built-in readers would list all the files in a single process."""
    files = folders.selectExpr(
        "case_id", "folder", "explode(present) AS found"
    ).selectExpr(
        "case_id",
        "concat(folder, '/', found) AS path",
        f"{map_values('found', path_mapping)} AS file_path",
    )

    def read_files_under(root: str) -> DataFrame:
        root_files = files.filter(f"startswith(path, {sql_literal(root)})")
        return with_text(
            root_files.selectExpr(*FILE_KEY, f"substr(path, {len(root) + 1}) AS path"),
            root,
        )

    roots = sorted(
        {get_filesystem_root(folders.sparkSession, pattern) for pattern in case_dirs}
    )
    return union_by_name(*map(read_files_under, roots)).selectExpr(
        *FILE_KEY,
        "lines_before",
        r"concat(csv_text, '\n') AS csv_text",
        "1 AS revision",
        _IS_WIDE_COLUMN,
    )


def _filter_table_lines(lines: DataFrame, table: str) -> DataFrame:
    rows = lines.filter(
        f"wide = {table == 'series_cells'} AND {_table_file_predicate(table)}"
    )
    if table not in layout.PART_COLUMNS:
        return rows
    part_by_path = {file.path: file.part for file in layout.get_table_files(table)}
    return rows.selectExpr(
        "*", f"{map_values('file_path', part_by_path)} AS {layout.PART_COLUMNS[table]}"
    )


def _required_headers_expr() -> str:
    required_by_path = {
        file.path: f"array({sql_literal_list(file.needed)})"
        for file in layout.CASE_FILES
        if file.needed
    }
    plain_header = sql_literal(layout.PLAIN_HEAT_RATE)
    heat_rate_headers = f"if(array_contains(header, {plain_header}), array({plain_header}), array({sql_literal_list(layout.PIECEWISE_HEAT_RATE)}))"
    required_by_path[layout.THERMAL_PATH] = (
        f"concat({required_by_path[layout.THERMAL_PATH]}, {heat_rate_headers})"
    )
    return f"CASE file_path {' '.join(f'WHEN {sql_literal(path)} THEN {headers}' for path, headers in required_by_path.items())} END"
