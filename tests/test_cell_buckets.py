"""Tests that bucketed series cells give the same results as unbucketed cells without being shuffled."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridframe.cli import main
from gridframe.operators import timeseries
from gridframe.plans.model import GridModel
from gridframe.queries.catalog import QUERIES
from gridframe.queries.statements import get_statement
from tests.comparison import assert_same_rows, run_sql
from tests.plans import plan_of, find_downstream_operators
from tests.tables import create_df, settings

CELLS_TABLE_PREFIX = "gridframe_cells_"


@pytest.fixture(scope="module")
def prepared_dir(spark, mixed_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("prepared") / "a folder")
    assert (
        main(["prepare", "--data", mixed_dir, "--out", out_dir, "--buckets", "5"]) == 0
    )
    return out_dir


@pytest.mark.parametrize("name", ["available_power", "hydro_profile", "zonal_loads"])
def test_bucketed_cells_are_joined_without_shuffle(
    spark, mixed_dir, prepared_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        df = QUERIES[name](spark, prepared_dir)
        (operators,) = find_downstream_operators(plan_of(df), CELLS_TABLE_PREFIX)
        assert "SortMergeJoin" in operators and not {
            "Exchange",
            "ShuffledHashJoin",
            "BroadcastHashJoin",
        } & set(operators)
        assert_same_rows(df.toArrow(), run_sql(mixed_dir, get_statement(name)))


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [("available_power", 2, 0), ("net_load", 2, 1), ("merit_order_dispatch", 3, 2)],
)
def test_queries_on_prepared_dir_scan_only_cells_and_fleet(
    spark, prepared_dir, name, scans, shuffles
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.iterdir())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(QUERIES[name](spark, prepared_dir))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (scans, shuffles)
    assert set(checkpoint_dir.iterdir()) == initial_checkpoints


@pytest.mark.parametrize(
    "attribute", ["resources", "units", "priced_units", "fleet", "availability"]
)
def test_model_from_stored_fleet_matches_computed_model(
    spark, mixed_dir, prepared_dir, attribute
):
    computed_df, stored_df = (
        getattr(GridModel.from_parquet(spark, path), attribute)
        for path in (mixed_dir, prepared_dir)
    )
    assert stored_df.dtypes == computed_df.dtypes
    assert_same_rows(
        stored_df.drop("years").toArrow(), computed_df.drop("years").toArrow()
    )


def test_overriding_fuel_prices_bypasses_stored_fleet(spark, prepared_dir):
    model = GridModel.from_parquet(spark, prepared_dir)
    model.fuel_prices = model.fuel_prices.filter("false")
    priced_count, unit_count = (
        model.fleet.filter("kind = 'thermal'")
        .selectExpr("count(marginal_cost)", "count(*)")
        .first()
    )
    assert priced_count == 0 < unit_count


def test_single_sheet_is_joined_without_sort(spark, prepared_dir):
    (operators,) = find_downstream_operators(
        plan_of(QUERIES["zonal_loads"](spark, prepared_dir)), CELLS_TABLE_PREFIX
    )
    assert "Sort" not in operators


def test_unbucketed_cells_are_shuffled_once_without_hash_join(spark, mixed_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(QUERIES["available_power"](spark, mixed_dir))
    assert [
        operators.count("Exchange")
        for operators in find_downstream_operators(plan, r"FileScan.*cell_value#")
    ] == [1]
    assert "HashJoin" not in plan


def test_sheet_partition_has_one_sorted_file_per_bucket(prepared_dir):
    files = list(
        Path(prepared_dir, "series_cells.parquet", "sheet=variability").glob(
            "*.parquet"
        )
    )
    assert sorted(
        int(re.search(r"_(\d{5})\.", file.name)[1]) for file in files
    ) == list(range(5))
    for file in files:
        keys = pq.ParquetFile(file).read(["case_id", "series", "row_idx"])
        assert keys.equals(
            keys.sort_by([(name, "ascending") for name in keys.column_names])
        )


def test_bucketing_is_used_when_tables_are_missing_from_catalog(
    spark, mixed_dir, prepared_dir
):
    for table in ("series_cells", "fleet"):
        (marker_file,) = Path(prepared_dir, f"{table}.parquet").glob("_buckets-*")
        spark.sql(f"DROP TABLE {marker_file.name.rpartition('-')[2]}")
    df = QUERIES["merit_order_dispatch"](spark, prepared_dir)
    assert [
        operators.count("Exchange")
        for operators in find_downstream_operators(plan_of(df), CELLS_TABLE_PREFIX)
    ] == [1]
    assert_same_rows(
        df.toArrow(), run_sql(mixed_dir, get_statement("merit_order_dispatch"))
    )


def test_prepare_does_not_overwrite_existing_output(spark, mixed_dir, prepared_dir):
    assert main(["prepare", "--data", mixed_dir, "--out", prepared_dir]) == 2
    assert (
        len(
            {
                GridModel.from_parquet(spark, path).cells.count()
                for path in (mixed_dir, prepared_dir)
            }
        )
        == 1
    )


def test_computed_weather_year_matches_calendar_range_lookup(spark):
    schema = "case_id bigint, first_year int, last_year int, hours_per_year int, carry_rows boolean"
    periods = [
        (first_year, 2022, None, True) for first_year in (1997, 2018, 2019, 2020, 2021)
    ]
    periods += [
        (1999, 2001, None, False),
        (1998, 2020, 7, True),
        (1998, 1999, 5, False),
        (2001, 2000, 0, True),
    ]
    cases = create_df(
        spark, schema, [(case_id, *period) for case_id, period in enumerate(periods)]
    )
    cells = cases.selectExpr(
        "case_id", "'a' AS series", "explode(sequence(-1L, 230000L)) AS row_idx"
    )
    cells = cells.union(cases.selectExpr("case_id", "'a'", f"{2**62}L"))
    owners = timeseries.attach_period(
        cases.selectExpr("case_id", "'a' AS series"), timeseries.study_periods(cases)
    )
    expected = timeseries.slice_series(cells, timeseries.weather_year_calendar(cases))
    assert_same_rows(
        timeseries.join_owner_series(cells, owners).select(*expected.columns).toArrow(),
        expected.toArrow(),
    )
