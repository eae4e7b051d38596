"""Run power-grid planning studies on Spark."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridframe.jobs.audit import UnknownCaseError, audit_results, assign_case_ids
from gridframe.jobs.conversion import convert_cases, ingest_and_validate_cases
from gridframe.jobs.prepare import prepare_tables
from gridframe.jobs.refresh import CaseStore
from gridframe.jobs.running_report import IncrementalReport
from gridframe.jobs.study import (
    coupled_values,
    run_study,
    screening_values,
    store_study,
)
from gridframe.jobs.update import IncrementalStudy
from gridframe.keys import CASE_KEY, CASE_YEAR_KEY, RESULT_FOLDER_KEY
from gridframe.operators import scenarios, unserved
from gridframe.plans.model import GridModel
from gridframe.queries.catalog import QUERIES
from gridframe.session import build_session
from gridframe.sources import result_files
from gridframe.sources.case_files import FILE_KEY, RawCases
from gridframe.sources.result_folders import ResultFolders
from gridframe.sources.stored import StoredTable
from gridframe.sources.tables import Tables
from gridframe.workspace import materialize

_DISPATCHERS = {"merit": screening_values, "coupled": coupled_values}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code.

    Returns 0 on success, 1 for a rejected case, a failed audit or an incomplete folder, and 2 if it could not start.
    """
    options = _build_parser().parse_args(argv)
    try:
        return 0 if options.command(build_session(options.master), options) else 1
    except FileExistsError as error:
        print(
            f"{error} Choose another --out, or finish a study with --resume.",
            file=sys.stderr,
        )
    except (FileNotFoundError, UnknownCaseError) as error:
        print(error, file=sys.stderr)
    return 2


def _run_study(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Validate and dispatch case folders, writing seven result files per weather year."""
    raw_cases, settings = _read_cases(spark, options)
    dispatcher = _DISPATCHERS[options.dispatch]
    if options.parquet:
        year_summary = store_study(
            raw_cases, settings, options.out, dispatcher, options.hourly_budget
        )
    else:
        year_summary = run_study(
            raw_cases,
            settings,
            options.out,
            dispatcher,
            options.resume,
            options.hourly_budget,
        )
    _show_rows(year_summary, options, CASE_YEAR_KEY, raw_cases)
    return _check_all_converted(spark, f"{options.out}/conversion", options, raw_cases)


def _run_convert(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Convert case folders into stored grid models."""
    raw_cases, settings = _read_cases(spark, options)
    _show_rows(
        convert_cases(raw_cases, settings, options.out, options.hourly_budget),
        options,
        CASE_KEY,
        raw_cases,
    )
    return _check_all_converted(spark, options.out, options, raw_cases)


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """List the validation errors that prevent case folders from being converted."""
    raw_cases, settings = _read_cases(spark, options)
    _show_rows(
        ingest_and_validate_cases(raw_cases, settings, options.out)[1],
        options,
        CASE_KEY,
        raw_cases,
    )
    return _check_all_converted(spark, options.out, options, raw_cases)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Sync stored cases with their folders, and list the changed files and the years they affect."""
    raw_cases, settings = _read_cases(spark, options)
    report = CaseStore(spark, options.out).refresh(
        raw_cases.as_revision(options.revision), settings
    )
    _show_rows(
        report.filter("header_changed OR first_touched_row IS NOT NULL"),
        options,
        FILE_KEY,
        raw_cases,
    )
    return True


def _run_update(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Create or incrementally update a study from its case folders, solving only the affected weather years."""
    raw_cases, settings = _read_cases(spark, options)
    study = IncrementalStudy(
        spark, options.out, _DISPATCHERS[options.dispatch], options.hourly_budget
    )
    _show_rows(
        study.update(raw_cases.as_revision(options.revision), settings),
        options,
        CASE_YEAR_KEY,
        raw_cases,
    )
    return _check_all_converted(spark, f"{options.out}/conversion", options, raw_cases)


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Audit result folders against their input cases. Every expected value must be present."""
    raw_cases, settings = _read_cases(spark, options)
    model, _ = ingest_and_validate_cases(
        raw_cases, settings, options.out, options.hourly_budget
    )
    files = ResultFolders(spark, options.results).scan()
    audit = audit_results(
        model, assign_case_ids(files, raw_cases.cases, options.case), options.out
    )
    _show_rows(audit.summary, options, CASE_YEAR_KEY, raw_cases)
    for failures in (audit.incomplete_years, audit.untimed_lines):
        if not failures.isEmpty():
            _show_rows(failures, options, CASE_YEAR_KEY, raw_cases)
    return (
        _check_all_converted(spark, options.out, options, raw_cases) and audit.passed()
    )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Print the non-served energy of every result folder."""
    if options.state:
        report = IncrementalReport(
            spark, ResultFolders(spark, options.results), options.state
        )
        report.update()
        totals = _filter_years(report.totals(), options)
    else:
        lines = unserved.unserved_lines(_scan_result_files(spark, options), "run_name")
        totals = materialize(unserved.folder_totals(lines, "run_name"))
    for row in (
        unserved.format_report_lines(totals)
        .orderBy("run_name", "folder")
        .toLocalIterator()
    ):
        print(f"{row.run_name}: {row.line}" if row.run_name else row.line)
    return True


def _run_inventory(spark: SparkSession, options: argparse.Namespace) -> bool:
    """List the result folders that are incomplete."""
    inventory = result_files.folder_inventory(
        _scan_result_files(spark, options), "run_name"
    )
    incomplete = materialize(inventory.filter("NOT is_complete"))
    _show_rows(incomplete, options, RESULT_FOLDER_KEY)
    return incomplete.isEmpty()


def _run_prepare(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Copy the model's Parquet tables, bucketing and sorting cells and fleet so that later queries avoid a shuffle."""
    prepare_tables(
        spark, Tables.from_parquet(spark, options.data), options.out, options.buckets
    )
    return True


def _run_what_if(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Dispatch a folder of Parquet tables under several scenarios at once, and aggregate by weather year."""
    offers = GridModel.from_parquet(spark, options.data).offers
    schedule = scenarios.scenario_dispatch(
        offers, dict(options.scenario or scenarios.STRESS_TESTS)
    )
    _write_or_show(scenarios.scenario_totals(schedule), options)
    return True


def _run_query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a predefined query over a folder of Parquet tables."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)
    return True


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        df.write.parquet(options.out)
    else:
        df.show(options.rows, truncate=False)


def _parse_scenario(text: str) -> tuple[str, scenarios.Scenario]:
    name, _, factors = text.partition(":")
    pairs = (pair.split("=") for pair in factors.split(",") if pair)
    return name, scenarios.Scenario(**{field: float(factor) for field, factor in pairs})


def _read_cases(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[RawCases, DataFrame]:
    raw_cases = RawCases.from_folders(spark, options.cases, options.capacity_folder)
    settings = raw_cases.cases.selectExpr(
        "case_id",
        f"{options.first_year} AS first_year",
        f"{options.last_year or options.first_year} AS last_year",
        f"int({options.hours_per_year or 'NULL'}) AS hours_per_year",
        f"{not options.same_rows} AS carry_rows",
    )
    return raw_cases, settings


def _scan_result_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _filter_years(ResultFolders(spark, options.results).scan(), options)


def _filter_years(df: DataFrame, options: argparse.Namespace) -> DataFrame:
    return df.filter(df.weather_year.isin(options.years)) if options.years else df


def _check_all_converted(
    spark: SparkSession,
    conversion_dir: str,
    options: argparse.Namespace,
    raw_cases: RawCases,
) -> bool:
    if (
        StoredTable(spark, f"{conversion_dir}/verdicts")
        .read()
        .filter("status = 'rejected'")
        .isEmpty()
    ):
        return True
    _show_rows(
        StoredTable(spark, f"{conversion_dir}/findings").read(),
        options,
        [*CASE_KEY, "check_name", "rule_name"],
        raw_cases,
    )
    return False


def _show_rows(
    df: DataFrame,
    options: argparse.Namespace,
    sort_columns: Sequence[str],
    raw_cases: RawCases | None = None,
) -> None:
    display_df = raw_cases.cases.join(df, CASE_KEY, "right") if raw_cases else df
    display_df.orderBy(*sort_columns).show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--master", help="Spark master, if not set by spark-submit"
    )
    common_args.add_argument(
        "--rows",
        type=int,
        default=50,
        help="rows to print; stored outputs are always whole",
    )

    case_args = argparse.ArgumentParser(add_help=False)
    case_args.add_argument("cases", nargs="+", help="case folders or glob patterns")
    case_args.add_argument(
        "--out", required=True, help="folder for everything that is written"
    )
    case_args.add_argument(
        "--first-year",
        type=int,
        default=1998,
        help="first weather year (default: %(default)s)",
    )
    case_args.add_argument(
        "--last-year", type=int, help="last weather year (default: the first)"
    )
    case_args.add_argument(
        "--hours-per-year", type=int, help="series rows per year (default: whole years)"
    )
    case_args.add_argument(
        "--same-rows",
        action="store_true",
        help="start every year at row 1 instead of back to back",
    )
    case_args.add_argument(
        "--hourly-budget",
        action="store_true",
        help="limit hydro by its lower series in each hour",
    )
    case_args.add_argument(
        "--capacity-folder",
        default="results",
        help="subfolder with the built capacities",
    )

    dispatch_args = argparse.ArgumentParser(add_help=False)
    dispatch_args.add_argument(
        "--dispatch",
        choices=_DISPATCHERS,
        default="merit",
        help="isolated zones (default), or with trade and storage",
    )

    revision_args = argparse.ArgumentParser(add_help=False)
    revision_args.add_argument(
        "--revision",
        type=int,
        required=True,
        help="number of this delivery, higher than the last",
    )

    result_args = argparse.ArgumentParser(add_help=False)
    result_args.add_argument(
        "--results",
        required=True,
        help="folder that holds the result folders, at any depth",
    )

    year_args = argparse.ArgumentParser(add_help=False)
    year_args.add_argument(
        "--years",
        type=int,
        nargs="+",
        help="open only the folders of these weather years",
    )

    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "--data", required=True, help="folder with the input tables"
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--out",
        help="write the result to this new Parquet folder instead of printing it",
    )

    parser = argparse.ArgumentParser(prog="gridframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_args, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        return subparser

    study_parser = add_command("study", _run_study, case_args, dispatch_args)
    output_group = study_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--resume",
        action="store_true",
        help="keep finished year folders and complete the others",
    )
    output_group.add_argument(
        "--parquet",
        action="store_true",
        help="store one long table instead of year folders",
    )
    add_command("convert", _run_convert, case_args)
    add_command("validate", _run_validate, case_args)
    add_command("refresh", _run_refresh, case_args, revision_args)
    add_command("update", _run_update, case_args, dispatch_args, revision_args)
    audit_parser = add_command("audit", _run_audit, case_args, result_args)
    audit_parser.add_argument(
        "--case",
        help="name of the case that year folders directly under --results belong to",
    )
    report_parser = add_command("report", _run_report, result_args, year_args)
    report_parser.add_argument(
        "--state",
        help="keep the totals of all years in this folder, and read only files that changed",
    )
    add_command("inventory", _run_inventory, result_args, year_args)
    prepare_parser = add_command("prepare", _run_prepare, table_args)
    prepare_parser.add_argument(
        "--out", required=True, help="new folder to pass as --data from now on"
    )
    prepare_parser.add_argument(
        "--buckets",
        type=int,
        help="number of buckets (default: by the size of the cells)",
    )
    add_command("what-if", _run_what_if, table_args, output_args).add_argument(
        "--scenario",
        type=_parse_scenario,
        action="append",
        metavar="NAME:FACTOR=N,...",
        help="factors on demand, fuel_price, renewables, hydro and thermal (default: a set of stress tests)",
    )
    query_parser = add_command("query", _run_query, table_args, output_args)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    return parser
