"""Tests that hourly values are shuffled as bundled arrays and task counts scale with input size, on synthetic cases."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from gridframe import workspace
from gridframe.jobs.ingest import ingest_cases
from gridframe.jobs.merges import ScheduleTable
from gridframe.jobs.results import load_results
from gridframe.operators.bundles import bundle_rows, regrouped
from gridframe.queries.catalog import QUERIES
from gridframe.sources.case_files import SHEET_PATHS, RawCases
from gridframe.sources.stored import StoredTable, cluster_for_write
from gridframe.sources.tables import read_table
from tests.plans import plan_of, find_downstream_operators
from tests.small_cases import CaseBuilder
from tests.tables import create_df, hour, collect_rows, settings


@pytest.fixture(scope="module")
def case_dir(tmp_path_factory):
    builder = CaseBuilder().case(1, hours=48).demand([10 + i % 7 for i in range(48)])
    for name in ("wind", "more wind"):
        builder.unit(
            name, "vre", 20, factors=[i % 5 / 5 for i in range(48)], reg_max=1
        ).feed(name, [1] * 48)
    return builder.write(tmp_path_factory.mktemp("case"))


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Yield a function that lists each shuffle's input columns, for a result and all Parquet writes so far."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    def get_shuffle_columns(result_df) -> list[set[str]]:
        explain = spark._jvm.PythonSQLUtils.explainString
        plans = "".join(
            explain(df._jdf.queryExecution(), "formatted")
            for df in (result_df, *written_dfs)
        )
        shuffle_inputs = re.findall(
            r"Input \[\d+\]: (.*)\nArguments: (?:hash|range)partitioning", plans
        )
        assert shuffle_inputs
        return [set(re.findall(r"(\w+)#", columns)) for columns in shuffle_inputs]

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield get_shuffle_columns


@pytest.mark.parametrize(
    ("kind", "tick"), [("timestamp_ntz", lambda i: hour(2250 + i / 2)), ("bigint", int)]
)
def test_bundling_preserves_duplicates_nulls_and_gaps_in_unsorted_input(
    spark, kind, tick
):
    rows = [
        ("ab"[i % 2] if i % 5 else None, tick(i * 37 % 101 - 9), i % 3 or None)
        for i in range(200)
    ]
    rows += [*rows[:9], ("a", None, 1), (None, None, None)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 150}):
        regrouped_df = regrouped(
            create_df(spark, f"name string, at {kind}, mw double", rows).coalesce(1),
            ["name"],
            "at",
            "mw",
        )
        assert Counter(map(tuple, regrouped_df.collect())) == Counter(rows)


def test_bundle_rows_packs_each_series_into_one_row(spark):
    df = create_df(
        spark,
        "name string, ts timestamp_ntz",
        [(name, hour(i)) for i in range(50) for name in "ab"],
    )
    assert sorted(bundle_rows(df.coalesce(1), "ts").collect()) == [
        (name, [hour(0)] * 50) for name in "ab"
    ]


def test_partition_count_scales_with_scanned_bytes(spark, monkeypatch):
    df = workspace.materialize(spark.range(1000))
    num_tasks = 2 * workspace.get_parallelism(spark)
    monkeypatch.setattr(workspace, "TASK_FILE_BYTES", workspace.scanned_bytes(df))
    repartitioned_dfs = (
        workspace.portioned(input_df, "id", growth=num_tasks)
        for input_df in (df, df.union(df))
    )
    assert [output_df.rdd.getNumPartitions() for output_df in repartitioned_dfs] == [
        num_tasks,
        2 * num_tasks,
    ]


def test_audit_does_not_shuffle_hourly_unit_or_line_rows(spark, case_dir, shuffles):
    shuffle_columns = shuffles(QUERIES["schedule_audit_summary"](spark, case_dir))
    assert not [
        columns
        for columns in shuffle_columns
        if "ts" in columns and columns & {"component", "resource", "line_name"}
    ]


def test_scenarios_are_exploded_after_last_sort(spark, case_dir):
    (downstream_operators,) = find_downstream_operators(
        plan_of(QUERIES["dispatch_stress_tests"](spark, case_dir)),
        "Generate inline.*as_planned",
    )
    assert "Sort" not in downstream_operators


def test_export_does_not_shuffle_hourly_renewable_rows(spark, case_dir, shuffles):
    shuffle_columns = shuffles(QUERIES["result_folder_export"](spark, case_dir))
    assert not [columns for columns in shuffle_columns if {"ts", "resource"} <= columns]


def test_schedule_is_repartitioned_before_deduplicating_attempts(
    spark, case_dir, tmp_path, shuffles
):
    table = ScheduleTable(spark, str(tmp_path))
    table.merge(read_table(spark, case_dir, "schedule_feed"))
    (downstream_operators,) = find_downstream_operators(
        plan_of(table.read()), "FileScan"
    )
    assert downstream_operators.index("Exchange") < downstream_operators.index(
        "HashAggregate"
    )
    assert len(shuffles(table.read())) == 2 and table.read().count() == 96


def test_synthetic_unserved_energy_does_not_shuffle_hourly_unit_or_zone_rows(
    spark, case_dir, shuffles
):
    shuffle_columns = shuffles(QUERIES["synthetic_unserved_energy"](spark, case_dir))
    assert not [
        columns
        for columns in shuffle_columns
        if "ts" in columns and columns & {"resource", "zone_no"}
    ]


def test_write_tasks_for_single_sheet_scale_with_text_size(
    spark, tmp_path, monkeypatch
):
    files = [(case_id, SHEET_PATHS["demand"], 1, "a,b\n1,2\n") for case_id in range(12)]
    files = create_df(
        spark, "case_id bigint, file_path string, revision int, csv_text string", files
    )
    monkeypatch.setattr("gridframe.sources.stored.TASK_TEXT_BYTES", 20)
    cells_df = ingest_cases(RawCases.from_deliveries(files), str(tmp_path))[
        "series_cells"
    ]
    assert len(cells_df.inputFiles()) > 2 and cells_df.count() == 24


def test_ledger_is_repartitioned_before_deduplicating_attempts(
    spark, case_dir, shuffles
):
    hourly_shuffles = [
        columns
        for columns in shuffles(QUERIES["stream_daily_energy"](spark, case_dir))
        if "ts" in columns
    ]
    assert len(hourly_shuffles) == 2 and all(
        {"mw", "attempt"} <= columns for columns in hourly_shuffles
    )


def test_write_tasks_for_single_result_year_scale_with_text_size(
    spark, tmp_path, monkeypatch
):
    files = [
        (run_id, "results_1998", "demand.csv", "a,b\n1,2\n") for run_id in range(12)
    ]
    files = create_df(
        spark, "run_id bigint, folder string, file_name string, csv_text string", files
    )
    monkeypatch.setattr("gridframe.sources.stored.TASK_TEXT_BYTES", 20)
    values_df = load_results(workspace.materialize(files.coalesce(1)), str(tmp_path))
    assert len(values_df.inputFiles()) > 2 and values_df.count() == 24


def test_coupled_unserved_energy_does_not_shuffle_hourly_zone_rows(
    spark, case_dir, shuffles
):
    shuffle_columns = shuffles(QUERIES["coupled_unserved_energy"](spark, case_dir))
    assert not [columns for columns in shuffle_columns if {"ts", "zone_no"} <= columns]


def test_weather_year_sampling_does_not_shuffle_hourly_rows(spark, case_dir, shuffles):
    shuffle_columns = shuffles(QUERIES["synthetic_weather_years"](spark, case_dir))
    assert not [columns for columns in shuffle_columns if "hour" in columns]


def test_curtailment_does_not_shuffle_hourly_rows(spark, case_dir, shuffles):
    assert not [
        columns
        for columns in shuffles(QUERIES["curtailment"](spark, case_dir))
        if "ts" in columns
    ]


def test_from_folders_avoids_driver_side_file_listing(spark, tmp_path, monkeypatch):
    file = tmp_path / "case_7" / SHEET_PATHS["demand"]
    file.parent.mkdir(parents=True)
    file.write_bytes(b"a,b\r\n\r\n1,2\r")
    monkeypatch.delattr(type(spark.read), "text")
    lines_df = RawCases.from_folders(spark, [f"{tmp_path}/*"]).lines
    assert collect_rows(lines_df, "case_id", "row_idx", "cells") == [
        (7, 0, ["a", "b"]),
        (7, 1, ["1", "2"]),
    ]


def test_anomaly_scoring_does_not_shuffle_individual_cells(spark, case_dir, shuffles):
    shuffle_columns = shuffles(QUERIES["series_anomaly_scores"](spark, case_dir))
    assert not [columns for columns in shuffle_columns if "cell_value" in columns]


def test_area_balance_does_not_shuffle_hourly_rows(spark, case_dir, shuffles):
    assert not [
        columns
        for columns in shuffles(QUERIES["area_balance"](spark, case_dir))
        if "ts" in columns
    ]


def test_profile_chunking_does_not_shuffle_individual_cells(spark, case_dir, shuffles):
    pairs_df = QUERIES["correlated_renewable_pairs"](spark, case_dir)
    assert not [columns for columns in shuffles(pairs_df) if "cell_value" in columns]
    assert collect_rows(pairs_df) == [(1, "more wind", "wind", 48, 1)]


def test_supply_tracing_does_not_shuffle_hourly_rows(spark, case_dir, shuffles):
    assert not [
        columns
        for columns in shuffles(QUERIES["zone_supply_tracing"](spark, case_dir))
        if "ts" in columns
    ]


def test_used_and_withheld_capacity_are_shuffled_in_bundles(spark, case_dir, shuffles):
    shuffle_columns = shuffles(QUERIES["regulation_headroom"](spark, case_dir))
    assert [
        columns
        for columns in shuffle_columns
        if {"used_mw_run", "withheld_mw_run"} <= columns
    ]


def test_single_case_year_is_written_to_evenly_sized_files(
    spark, tmp_path, monkeypatch
):
    ts_expr = "timestampadd(HOUR, id % 1000, TIMESTAMP_NTZ '1998-01-01') AS ts"
    hourly_df = workspace.materialize(
        spark.range(6000).selectExpr(
            "1L AS case_id", "1998 AS weather_year", ts_expr, "id"
        )
    )
    monkeypatch.setattr(
        workspace, "TASK_FILE_BYTES", workspace.scanned_bytes(hourly_df) // 6 + 1
    )
    table = StoredTable(spark, str(tmp_path))
    published_df = table.publish(
        cluster_for_write(hourly_df, 2, "weather_year"), ["weather_year"], 2
    )
    rows_per_file = Counter(published_df.selectExpr("input_file_name()").collect())
    assert len(rows_per_file) == 6 and max(rows_per_file.values()) < 1500
    assert collect_rows(table.read(case_id=1)) == collect_rows(hourly_df)
