"""Queries over cases delivered as raw CSV, from file parsing to end-to-end studies."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.jobs.conversion import convert_cases
from gridframe.jobs.ingest import ingest_cases
from gridframe.jobs.merges import CapacityTable
from gridframe.jobs.refresh import CaseStore
from gridframe.jobs.study import run_study, written_totals
from gridframe.jobs.update import IncrementalStudy
from gridframe.keys import CASE_YEAR_KEY
from gridframe.operators.rows import keep_first_per_key
from gridframe.sources.case_files import (
    FILE_KEY,
    RawCases,
    parse_list_table,
    series_cells,
)
from gridframe.sources.deliveries import split_into_batches
from gridframe.sources.result_folders import ResultFolders
from gridframe.sources.tables import read_table
from gridframe.workspace import new_scratch_path


def csv_resource_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five resource files of every case into one typed table in file order."""
    return parse_list_table(_load_raw_cases(spark, data_dir).lines, "resource_rows")


def csv_series_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the four wide hourly files of every case into one long-format table."""
    return series_cells(_load_raw_cases(spark, data_dir).lines)


def case_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all case files into typed tables and return statistics for each expected file."""
    return ingest_cases(
        _load_raw_cases(spark, data_dir), new_scratch_path(spark, "ingest")
    )["file_account"]


def case_model_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a grid model for every valid case and return a per-case conversion summary."""
    return convert_cases(
        _load_raw_cases(spark, data_dir),
        read_table(spark, data_dir, "study_cases"),
        new_scratch_path(spark, "model"),
    )


def weather_year_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dispatch for every valid case, write the result folders and aggregate them by weather year."""
    return run_study(
        _load_raw_cases(spark, data_dir),
        read_table(spark, data_dir, "study_cases"),
        new_scratch_path(spark, "study"),
    )


def capacity_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered capacity files into a persisted table in batches and return the table."""
    files = read_table(spark, data_dir, "case_files")
    table = CapacityTable(spark, new_scratch_path(spark, "capacity"))
    for batch in split_into_batches(files):
        table.merge(batch)
    return table.read()


def case_revision_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial case revisions, incrementally apply the latest revisions and return the changes."""
    files = read_table(spark, data_dir, "case_files")
    settings = read_table(spark, data_dir, "study_cases")
    store = CaseStore(spark, new_scratch_path(spark, "cases"))
    store.refresh(
        RawCases.from_deliveries(keep_first_per_key(files, FILE_KEY, "revision")),
        settings,
    )
    return store.refresh(RawCases.from_deliveries(files), settings)


def study_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study on the initial revisions, re-solve only years affected by later ones and return all year totals."""
    files = read_table(spark, data_dir, "case_files")
    settings = read_table(spark, data_dir, "study_cases")
    out_dir = new_scratch_path(spark, "study")
    IncrementalStudy(spark, out_dir).update(
        RawCases.from_deliveries(keep_first_per_key(files, FILE_KEY, "revision")),
        settings,
    )
    years = IncrementalStudy(spark, out_dir).update(
        RawCases.from_deliveries(files), settings
    )
    return years.join(
        written_totals(ResultFolders(spark, out_dir), years), CASE_YEAR_KEY
    )


def _load_raw_cases(spark: SparkSession, data_dir: str) -> RawCases:
    return RawCases.from_deliveries(read_table(spark, data_dir, "case_files"))
