"""Exact top-k search with one KD-tree per shard.

Vectors are hash-partitioned by id into shards and queries into blocks, and a task searches one shard for one block.
Shards are processed in rounds that grow by a factor of eight. Each round uses the kth best score from earlier rounds
as its threshold, which prunes tree nodes from the start and limits a round's candidates to a few times k per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, size

from gridframe.llm.arrays import groups, column_to_numpy
from gridframe.llm.frames import checkpoint_to_parquet, estimate_task_count
from gridframe.llm.kd_tree import METRICS, NO_ID, KdTree
from gridframe.llm.vectors import is_finite, to_matrix

_WAVE_GROWTH = 8
_SEARCHES_PER_TASK = 8
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    metric: str = "inner_product",
    shard_rows: int = 32_768,
    block_rows: int = 8_192,
    leaf_size: int = 256,
) -> DataFrame:
    """Return up to ``k`` nearest neighbors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``metric`` is ``inner_product`` or
    ``euclidean`` (negative squared distance), computed in double precision. Ties are broken by the smaller ``vec_id``,
    and a query never matches its own id. Rows with a null id or a null, empty or non-finite vector are dropped, and
    only vectors of the same dimension are compared. Duplicate ids keep the lexicographically smallest vector. Empty
    input produces an empty result.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive and metric one of {', '.join(METRICS)}")
    spark = vectors.sparkSession
    queries = checkpoint_to_parquet(_clean_vectors(queries))
    vectors = checkpoint_to_parquet(_clean_vectors(vectors))
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_vectors = vectors.count()
    shards_for_parallelism = min(
        math.ceil(spark.sparkContext.defaultParallelism / num_blocks),
        math.ceil(num_vectors / leaf_size),
    )
    num_shards = max(math.ceil(num_vectors / shard_rows), shards_for_parallelism, 1)
    queries = queries.selectExpr(
        "*", f"pmod(xxhash64(vec_id), {num_blocks}) AS block", "true AS asks"
    )
    vectors = vectors.selectExpr(
        "*", f"pmod(xxhash64(vec_id), {num_shards}) AS shard", "false AS asks"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "shard", "block", "dimensions"):
            query_rows = group.filter(group["asks"])
            vector_rows = group.filter(pc.invert(group["asks"]))
            if len(query_rows) and len(vector_rows):
                tree = KdTree(
                    column_to_numpy(vector_rows["vec_id"]),
                    to_matrix(vector_rows["embedding"]),
                    leaf_size,
                )
                query_ids = column_to_numpy(query_rows["vec_id"])
                kth_best = column_to_numpy(
                    query_rows["kth_score"].fill_null(-np.inf)
                ), column_to_numpy(query_rows["kth_id"].fill_null(NO_ID))
                query_indices, neighbor_ids, scores = tree.search(
                    to_matrix(query_rows["embedding"]),
                    query_ids,
                    *kth_best,
                    k,
                    METRICS[metric],
                )
                yield pa.record_batch(
                    {
                        "query_id": query_ids[query_indices],
                        "vec_id": neighbor_ids,
                        "score": scores,
                    }
                )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k = vectors.limit(0).selectExpr(
        "0L AS query_id", "0 AS rank", "vec_id", "0D AS score"
    )
    start_shard = 0
    while start_shard < num_shards:
        end_shard = min(max(start_shard * _WAVE_GROWTH, 1), num_shards)
        thresholds = top_k.filter(f"rank = {k}").selectExpr(
            "query_id AS vec_id", "score AS kth_score", "vec_id AS kth_id"
        )
        round_queries = queries.join(thresholds, "vec_id", "left").selectExpr(
            "*", f"explode(sequence({start_shard}L, {end_shard - 1}L)) AS shard"
        )
        round_vectors = vectors.filter(
            f"shard >= {start_shard} AND shard < {end_shard}"
        )
        round_vectors = round_vectors.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1}L)) AS block"
        )
        num_partitions = estimate_task_count(
            spark, num_blocks * (end_shard - start_shard), _SEARCHES_PER_TASK
        )
        candidates = (
            round_queries.unionByName(round_vectors, allowMissingColumns=True)
            .withColumn("dimensions", size("embedding"))
            .repartitionById(
                num_partitions,
                expr(f"int((shard * {num_blocks} + block) % {num_partitions})"),
            )
            .sortWithinPartitions("shard", "block", "dimensions")
            .mapInArrow(search_partition, _CANDIDATES_SCHEMA)
        )
        ranked = (
            candidates.unionByName(top_k.drop("rank"))
            .withColumn("rank", rank)
            .filter(f"rank <= {k}")
        )
        top_k = checkpoint_to_parquet(
            ranked.select("query_id", "rank", "vec_id", "score")
        )
        start_shard = end_shard
    return top_k


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    df = df.filter(f"vec_id IS NOT NULL AND {is_finite('embedding')}")
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
