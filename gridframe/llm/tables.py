"""Table readers and tokenizer vocabulary paths for the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from gridframe.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations`` Parquet table."""
    return spark.read.parquet(table_path(data_dir, table))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as good."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
