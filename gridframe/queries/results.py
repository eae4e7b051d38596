"""Queries over delivered result folders and the unserved energy they report."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.jobs.results import (
    load_results,
    reconcile_results,
    report_unserved_energy,
)
from gridframe.learning.tail_risk import fit_shortage_tails
from gridframe.operators import unserved
from gridframe.sources.result_files import folder_inventory
from gridframe.sources.tables import read_table
from gridframe.workspace import new_scratch_path


def unserved_energy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's final report of unserved energy per result folder, and also write it as text."""
    return report_unserved_energy(
        read_table(spark, data_dir, "result_files"), new_scratch_path(spark, "report")
    )


def unserved_energy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly unserved demand for every result folder."""
    return _lines(spark, data_dir).filter("row_idx > 0")


def adequacy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's expected unserved energy, loss-of-load hours and days, and worst year."""
    return unserved.adequacy_metrics(_lines(spark, data_dir))


def unserved_energy_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each run's expected unserved energy from its few weather years."""
    return unserved.bootstrap_confidence_interval(
        unserved.folder_totals(_lines(spark, data_dir))
    )


def shortage_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unserved power each run exceeds one hour per century, from a tail fit to its largest shortages."""
    return fit_shortage_tails(_lines(spark, data_dir))


def shortage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hours of unserved demand into events with duration, peak shortfall and energy."""
    return unserved.shortage_events(_lines(spark, data_dir))


def result_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all wide result files into one persisted long-format table and return it."""
    return load_results(
        read_table(spark, data_dir, "result_files"), new_scratch_path(spark, "results")
    )


def result_folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which result folders were left incomplete by an interrupted or faulty run."""
    return folder_inventory(read_table(spark, data_dir, "result_files"))


def result_folder_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each folder's files hour by hour, excluding duplicate rows and rows with invalid timestamps."""
    return reconcile_results(
        read_table(spark, data_dir, "result_files"),
        new_scratch_path(spark, "reconciliation"),
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return unserved.unserved_lines(read_table(spark, data_dir, "result_files"))
