"""Queries that report the validation errors blocking a case's conversion."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators import validation
from gridframe.plans.model import GridModel
from gridframe.sources import case_files
from gridframe.sources.tables import read_table


def validate_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing files, missing columns and unparseable numbers in the raw cases."""
    raw_cases = case_files.RawCases.from_deliveries(
        read_table(spark, data_dir, "case_files")
    )
    return validation.file_findings(
        case_files.find_missing_files(
            case_files.list_expected_files(raw_cases.cases, raw_cases.lines)
        ),
        case_files.find_missing_columns(raw_cases.lines),
        case_files.unreadable_numbers(
            raw_cases.lines, case_files.parse_checked_cells(raw_cases.lines)
        ),
    )


def validate_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors in the resource and capacity files."""
    return GridModel.from_parquet(spark, data_dir).fleet_findings


def validate_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units whose codes or fuel price cannot be resolved."""
    return GridModel.from_parquet(spark, data_dir).mapping_findings


def validate_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors in zones, lines, expansion and flow groups."""
    return GridModel.from_parquet(spark, data_dir).network_findings


def validate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly columns and parameters that do not cover the weather years."""
    return GridModel.from_parquet(spark, data_dir).series_findings


def validate_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unit, line, zone and interface attributes that are required for conversion but blank."""
    return GridModel.from_parquet(spark, data_dir).blank_attributes


def validate_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings per loaded case and rule across all four checks. Resolve these before running a study."""
    findings = GridModel.from_parquet(spark, data_dir).findings
    return (
        findings.groupBy("case_id", "check_name", "rule_name")
        .count()
        .withColumnRenamed("count", "finding_count")
    )
