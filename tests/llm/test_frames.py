"""Tests for the corpus operators' shared DataFrame helpers and for query plan properties that matter at scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, least, lit, spark_partition_id

import gridframe
from gridframe.llm import queries
from gridframe.llm.frames import (
    filter_by_ids,
    salted_left_join,
    numbered,
    checkpoint_to_parquet,
    unpack_row_struct,
    pack_row_struct,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, VECTORS_SCHEMA, table
from tests.tables import collect_rows, settings

TABLES = {
    "documents": (
        DOCUMENTS_SCHEMA,
        [(doc_id, f"word{doc_id} " * 200_000, "north") for doc_id in range(2)],
    ),
    "labels": ("doc_id long, quality int", [(1, 1)]),
    "pages": ("page_id long, url string, html string", [(1, None, "<p>words")]),
    "embeddings": (VECTORS_SCHEMA, [(0, [1.0], 1), (1, [2.0], 1)]),
}
QUERIES = [
    query
    for query in vars(queries).values()
    if getattr(query, "__module__", "") == queries.__name__
]


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("small")
    for name, (schema, rows) in TABLES.items():
        table(spark, schema, rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_plans_avoid_cross_joins_and_single_partition_stages(
    spark, small_dir, monkeypatch, query
):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        assert path.startswith(spark.conf.get("spark.checkpoint.dir"))
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    for df in [query(spark, small_dir), *written_dfs]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition|ExistingRDD",
            plan,
        )


def test_row_numbering_spreads_skewed_key_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        df = numbered(spark.range(4000), least("id", lit(2)), ["id"]).withColumn(
            "task", spark_partition_id()
        )
        df = checkpoint_to_parquet(df)
    assert collect_rows(df, "key", "number") == [
        (0, 0),
        (1, 0),
        *((2, n) for n in range(3998)),
    ]
    assert max(count for _, count in collect_rows(df.groupBy("task").count())) < 2000


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    df = spark.range(4000).selectExpr("id", "least(id, 5) AS key")
    counts_df = checkpoint_to_parquet(df.filter("key > 0").groupBy("key").count())
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_df = checkpoint_to_parquet(
            salted_left_join(df, counts_df, "key", "count", col("id")).withColumn(
                "task", spark_partition_id()
            )
        )
    assert collect_rows(joined_df, "id", "count") == [
        (0, None),
        *((n, 1 if n < 5 else 3995) for n in range(1, 4000)),
    ]
    assert (
        max(count for _, count in collect_rows(joined_df.groupBy("task").count()))
        < 2000
    )


def test_row_struct_round_trip_preserves_duplicate_column_names(spark):
    df = spark.range(1).selectExpr(
        "1 AS a", "'x' AS a", "struct(2 AS b, 3 AS b) AS `row.A`", "4 AS new"
    )
    unpacked_df = unpack_row_struct(pack_row_struct(df), new=lit(5))
    assert (unpacked_df.columns, unpacked_df.first()) == (
        df.columns,
        (1, "x", (2, 3), 5),
    )


@pytest.mark.parametrize("max_words", [1, 1 << 21])
def test_filter_by_ids_is_exact_regardless_of_bitmap_saturation(spark, max_words):
    ids_df = table(
        spark, "id int", [(None,), (3,), *((n,) for n in range(-300, 900, 3))]
    )
    assert collect_rows(
        filter_by_ids(spark.range(-5, 500), ids_df, "id", max_words)
    ) == [(n,) for n in range(-3, 500, 3)]


def test_failed_checkpoint_leaves_session_config_unchanged(spark):
    checkpoint_to_parquet(spark.range(1))
    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match="lost executor"):
        checkpoint_to_parquet(
            spark.range(1).selectExpr(
                "if(id = 0, raise_error('lost executor'), id) AS id"
            )
        )
    assert spark.conf.getAll == original_conf


def test_other_packages_do_not_import_llm_package():
    sources = [
        path
        for path in Path(gridframe.__file__).parent.rglob("*.py")
        if path.parent.name != "llm"
    ]
    assert sources and not [
        path for path in sources if re.search(r"\bllm\b", path.read_text())
    ]
