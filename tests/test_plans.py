"""Test physical plan properties that matter on a large cluster, and behaviour on empty and skewed inputs."""

import re
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from gridframe import workspace
from gridframe.operators.fleet import fleet_diff
from gridframe.operators.rows import keep_leading_rows
from gridframe.plans.model import GridModel
from gridframe.queries.catalog import QUERIES
from gridframe.queries.statements import get_statement
from gridframe.session import RECOMMENDED_SETTINGS, build_session
from gridframe.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.plans import plan_of
from tests.running import run_selected
from tests.tables import collect_rows, settings, write_tables

QUERY_GUIDE = Path(__file__).parents[1] / "docs" / "queries.md"

BRANCHING_QUERIES = [
    "area_balance",
    "case_fleet_diff",
    "coupled_dispatch",
    "firm_capacity_need",
    "merit_order_dispatch",
    "output_limit_audit",
    "peak_hour_capacity_credit",
    "regulation_headroom",
    "shortage_risk_model",
    "storage_utilisation",
    "synthetic_unserved_energy",
    "unserved_energy_with_reserve",
    "unserved_energy_with_storage",
]


def detailed_plan_of(rows) -> str:
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def count_fleet_scans(plans: list[str]) -> int:
    return len(re.findall(r"FileScan parquet \[[^\]]*endcap#", "".join(plans)))


def assert_balanced_partitions(rows):
    sizes = [
        size
        for _, size in collect_rows(
            rows.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 3


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    """Run each selected query on empty tables and capture its columns, physical plans, rows and formatted plans.
    The plans cover both the result and every DataFrame that the query wrote.
    """
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    written_dfs = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        written_dfs[spark.sparkContext.getLocalProperty("query")].append(writer._df)
        original_write(writer, path)

    def run_query(name):
        spark.sparkContext.setLocalProperty("query", name)
        rows = QUERIES[name](spark, empty_dir)
        dfs = [rows, *written_dfs[name]]
        plans = list(map(plan_of, dfs))
        formatted_plans = list(map(detailed_plan_of, dfs))
        return rows.columns, plans, rows.collect(), formatted_plans

    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 2,
    }
    untruncated_plan_conf = {"spark.sql.debug.maxToStringFields": 1000}
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, no_broadcast_conf | untruncated_plan_conf
    ):
        patch.setattr(DataFrameWriter, "parquet", recording_write)
        return run_selected(request, run_query)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_documented_columns_and_scalable_plans(empty_runs, name):
    columns, plans, rows, _ = empty_runs[name].result()
    assert rows == []
    assert (
        f"| `{name}` | {QUERIES[name].__doc__} | {', '.join(columns)} |"
        in QUERY_GUIDE.read_text()
    )
    for plan in plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BroadcastExchange|ShuffledHashJoin|BatchEvalPython",
            plan,
        )
        assert not re.search(r"Exchange SinglePartition.*\n(?!.*partial_)", plan)


@pytest.mark.parametrize(
    "name", ["weather_year_study", "result_folder_export", "coupled_dispatch"]
)
def test_hourly_rows_are_never_partitioned_by_case_and_year_alone(empty_runs, name):
    shuffle_pattern = r"Input \[\d+\]: (.*)\nArguments: hashpartitioning\(case_id#\w+, (?:weather_year#\w+, )?\d+\)"
    shuffle_inputs = re.findall(shuffle_pattern, "".join(empty_runs[name].result()[3]))
    assert shuffle_inputs and not [
        columns
        for columns in shuffle_inputs
        if re.search(r"\b(ts|cell_value)#", columns)
    ]


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("merit_order_dispatch", 11, 15),
        ("screening_unserved_energy", 11, 17),
        ("available_power", 5, 10),
    ],
)
def test_total_scans_and_shuffles_stay_within_budget(empty_runs, name, scans, shuffles):
    plans = "".join(empty_runs[name].result()[1])
    assert plans.count("FileScan") <= scans and plans.count("Exchange ") <= shuffles


@pytest.mark.parametrize("name", BRANCHING_QUERIES)
def test_fleet_is_scanned_once_across_query_branches(empty_runs, name):
    assert count_fleet_scans(empty_runs[name].result()[1]) == 1


@pytest.mark.parametrize("name", QUERIES)
def test_fleet_is_scanned_at_most_once_per_plan(empty_runs, name):
    assert all(count_fleet_scans([plan]) <= 1 for plan in empty_runs[name].result()[1])


def test_dispatch_scans_each_sheet_once_and_never_shuffles_unit_hours(
    spark, sample_dir
):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": 1000,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        plan = plan_of(QUERIES["merit_order_dispatch"](spark, sample_dir))
    scans = [line for line in plan.splitlines() if "series_cells.parquet" in line]
    assert all(
        re.search(r"PushedFilters: \[.*(EqualTo|In)\(sheet", scan) for scan in scans
    )
    assert sum("variability" in scan for scan in scans) == 1
    downstream_plan, last_join = re.search(
        r"(.*?)(\w+Join [^\n]*)", plan, re.DOTALL
    ).groups()
    assert "Exchange" not in downstream_plan and re.match(
        r"SortMergeJoin .*\bweek#", last_join
    )


def test_skewed_case_is_balanced_across_partitions(spark, sample_dir):
    model = GridModel.from_parquet(spark, sample_dir)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for df in (model.dispatch, model.residual_load):
            assert_balanced_partitions(df.filter("case_id = 1"))


@pytest.mark.parametrize("hours_per_year", [None, 2**31 - 1])
def test_skewed_zone_is_balanced_across_partitions(spark, tmp_path, hours_per_year):
    cell = {
        "case_id": 1,
        "sheet": "demand",
        "series": "Demand_MW_z1",
        "col_idx": 1,
        "cell_value": 5,
    }
    tables = {
        "study_cases": [
            {
                "case_id": 1,
                "first_year": 1998,
                "last_year": 1998,
                "hours_per_year": hours_per_year,
                "carry_rows": True,
            }
        ],
        "network_rows": [{"case_id": 1, "row_idx": 1, "network_zones": "z1"}],
        "series_cells": [{**cell, "row_idx": row_idx} for row_idx in range(1, 8761)],
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        df = GridModel.from_parquet(
            spark, write_tables(tmp_path, tables)
        ).dispatch.filter("mw = 5")
        assert_balanced_partitions(df)


def test_salting_does_not_change_the_fleet_diff(spark, mixed_dir):
    model = GridModel.from_parquet(spark, mixed_dir)
    salted = fleet_diff(model.resources, model.cases, scenarios_per_task=1)
    assert_same_rows(
        salted.toArrow(), run_sql(mixed_dir, get_statement("case_fleet_diff"))
    )


def test_keep_leading_rows_is_independent_of_block_size(spark, mixed_dir):
    df = read_table(spark, mixed_dir, "resource_rows")
    file_key = ["case_id", "kind"]
    assert collect_rows(keep_leading_rows(df, "resource", file_key, 2)) == collect_rows(
        keep_leading_rows(df, "resource", file_key)
    )


@pytest.mark.parametrize("name", ["screening_unserved_energy", "area_balance"])
def test_results_match_sql_with_large_cluster_config(spark, mixed_dir, name):
    large_cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 13,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": False,
    }
    with settings(spark, large_cluster_conf):
        assert_same_rows(
            QUERIES[name](spark, mixed_dir).toArrow(),
            run_sql(mixed_dir, get_statement(name)),
        )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_highly_compressible_results_are_split_into_row_groups(spark):
    (file,) = workspace.materialize(
        spark.range(0, 2_500_000, 1, 1).selectExpr("id % 2 AS bit")
    ).inputFiles()
    assert pq.ParquetFile(urlsplit(file).path).num_row_groups == 3


def test_user_settings_override_recommended_settings(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1g"}):
        assert build_session().conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert all(
        spark.conf.get(name) == value for name, value in RECOMMENDED_SETTINGS.items()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "stage"
        )
