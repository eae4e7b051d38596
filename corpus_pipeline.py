"""Five-stage pipeline from raw documents to packed training sequences, checkpointing the output of each stage.

A stage is a function ``(spark, docs, sf_dir)``. ``sf_dir`` is the folder of Parquet tables that holds ``documents`` and
``labels``. All stages but the last preserve their input columns. Per-document filter results grow with the corpus, so
they are applied with sort-merge joins and never broadcast.

In every stage, texts are processed without truncation, extra columns pass through regardless of their names (the last
stage ignores them), and empty input produces empty output.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, length, lit, row_number

from gridframe.llm.frames import (
    checkpoint_to_parquet,
    unpack_row_struct,
    pack_row_struct,
)
from gridframe.llm.jaccard_join import cluster_by_jaccard
from gridframe.llm.language_id import UNDETERMINED, LanguageModel
from gridframe.llm.packing import tokenize_and_split, pack_pieces
from gridframe.llm.quality import classify_quality
from gridframe.llm.substring_dedup import remove_repeated_passages
from gridframe.llm.tables import read_table, get_tokenizer_path, read_trusted_ids

MIN_LANGUAGE_SCORE = 0.65
MAX_BITS_PER_BYTE = 8
PASSAGE_WORDS = 50


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or empty text, and those rejected by a quality classifier fit on the trusted documents.

    A document exactly at its threshold is kept, and a null ``lang`` uses the threshold across all languages. Rows with
    a null ``doc_id`` are classified normally. Rows with the same id and text are kept or dropped together.
    """
    rejected = (
        classify_quality(docs, read_trusted_ids(spark, sf_dir))
        .filter("NOT keep")
        .select("doc_id", "text_hash")
    )
    join_condition = expr("row.doc_id <=> doc_id AND xxhash64(row.text) = text_hash")
    return unpack_row_struct(
        pack_row_struct(docs).join(rejected.hint("merge"), join_condition, "left_anti")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not confidently identified as one of the languages in ``lang``.

    The score is only relative to the other known languages, so a text is also dropped if the best-matching language
    model cannot compress it. Null or empty texts and ties are dropped. Rows with a null ``lang`` are excluded from
    training but still classified, and duplicate rows get the same prediction. If no document has a language label,
    all are kept and a warning is issued.
    """
    model = LanguageModel.fit(docs)
    if not model.trees:
        warnings.warn(
            "No document names its language, so none is dropped for it.", stacklevel=2
        )
        return docs
    predictions = model.predict(pack_row_struct(docs).select("row", "row.text"))
    is_confident = (col("score") >= MIN_LANGUAGE_SCORE) & (
        col("bits_per_byte") < MAX_BITS_PER_BYTE
    )
    return unpack_row_struct(
        predictions.filter((col("lang_pred") != UNDETERMINED) & is_confident)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles and keep the smallest id in each cluster.

    The 0.8 threshold is inclusive. Null or empty text never matches and is kept. Rows with the same id are
    deduplicated to the first in text order, and rows with a null id are dropped.
    """
    clusters = cluster_by_jaccard(docs, ngram=5, threshold=0.8, count_links=False)
    canonical_ids = clusters.filter("doc_id = component_id").select("doc_id")
    canonical_docs = (
        pack_row_struct(docs)
        .selectExpr("row", "bigint(row.doc_id) AS doc_id")
        .join(canonical_ids.hint("merge"), "doc_id", "semi")
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(col("row.text").asc_nulls_last())
    )
    return unpack_row_struct(
        canonical_docs.withColumn("copy", row_num).filter("copy = 1")
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents left with no words.

    ``n_chars`` is recomputed from the new text. Null or empty text and rows with a null id are left unchanged, and rows
    with the same id are not deduplicated against each other.
    """
    texts = pack_row_struct(docs).select(
        "row.doc_id", "row.text", col("row").withField("text", lit("")).alias("row")
    )
    deduplicated = remove_repeated_passages(
        texts, PASSAGE_WORDS, first_length=13, max_length=PASSAGE_WORDS
    )
    remaining = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return unpack_row_struct(remaining.select(updated_row.alias("row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each document piece with its token ``ids`` and position.

    Null or empty text yields a single one-token piece. Every row is packed, even if its ``doc_id`` is null or repeated.
    """
    return pack_pieces(
        tokenize_and_split(docs, get_tokenizer_path("byte_bpe_50k.json"))
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_fluent),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing to Parquet after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
