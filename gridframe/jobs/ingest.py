"""Ingest raw case folders into typed tables."""

from pyspark.sql import DataFrame

from gridframe.sources import case_files
from gridframe.sources.case_files import RawCases
from gridframe.sources.csv_lines import explode_lines, ensure_block_offsets
from gridframe.sources.layout import FIELDS
from gridframe.sources.stored import (
    StoredTable,
    estimate_case_buckets,
    repartition_by_text_size,
    cluster_for_write,
    publish_all,
)
from gridframe.workspace import run_concurrently


def ingest_cases(
    raw: RawCases, out_dir: str, settings: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Write the case tables to ``out_dir``, overwriting any previous run, and return them by name.

    In addition to the model's input tables, this writes ``file_account`` (one row per expected file) and the quarantine
    tables ``unreadable_numbers`` and ``missing_columns``. ``study_cases`` takes its calendar from ``settings`` if given.
    Hourly files are parsed only once; their statistics and findings are derived from the stored cells.
    """
    raw, spark = raw.staged(), raw.cases.sparkSession
    bucket_count = estimate_case_buckets(raw.texts)
    list_tables = {
        **{table: case_files.parse_list_table(raw.lines, table) for table in FIELDS},
        "missing_columns": case_files.find_missing_columns(raw.lines),
        "study_cases": case_files.build_case_settings(raw, settings),
    }

    def publish_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return publish_all(
            {name: cluster_for_write(df, bucket_count) for name, df in tables.items()},
            out_dir,
            None,
            bucket_count,
        )

    def publish_hourly_tables() -> dict[str, DataFrame]:
        # Repartition the hourly files before parsing, since the raw text is far smaller to shuffle than the cells.
        partition_exprs = [f"pmod(case_id, {bucket_count})", "file_path"]
        texts = repartition_by_text_size(
            ensure_block_offsets(raw.texts.filter("wide")),
            partition_exprs,
            ["case_id", "lines_before"],
        )
        cells_table = StoredTable(spark, f"{out_dir}/series_cells")
        cells = cells_table.publish(
            case_files.parse_checked_cells(explode_lines(texts)),
            ["sheet"],
            bucket_count,
        )
        derived_tables = {
            "unreadable_numbers": case_files.unreadable_numbers(raw.lines, cells),
            "file_account": case_files.file_account(raw, cells),
        }
        return publish_tables(derived_tables) | {
            "series_cells": cells.drop("unreadable", "ragged")
        }

    hourly_outputs, list_outputs = run_concurrently(
        spark,
        lambda job: job(),
        [publish_hourly_tables, lambda: publish_tables(list_tables)],
    )
    return hourly_outputs | list_outputs
