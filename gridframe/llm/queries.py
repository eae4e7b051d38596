"""Predefined ``(spark, data_dir)`` queries that run each operator on Parquet tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from gridframe.llm.byte_bpe import ByteBpeTokenizer, read_ranks
from gridframe.llm.embedding_dedup import cluster_duplicate_embeddings
from gridframe.llm.html_text import extract_main_text
from gridframe.llm.jaccard_join import cluster_by_jaccard
from gridframe.llm.language_id import LanguageModel
from gridframe.llm.packing import tokenize_and_split, pack_pieces
from gridframe.llm.quality import classify_quality
from gridframe.llm.sharding import shard_evenly
from gridframe.llm.substring_dedup import remove_repeated_passages
from gridframe.llm.tables import read_table, get_tokenizer_path, read_trusted_ids
from gridframe.llm.top_k import top_k_search


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``keep`` flag, using a model trained on the documents labelled good."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    ).drop("text_hash")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, after flooring to steps of 1/64."""
    # Unlike floor, rint preserves infinity and NaN, so the search can filter them out.
    quantize_expr = "transform(embedding, x -> rint(64D * x) - int(rint(64D * x) > 64D * x)) AS embedding"
    vectors_df = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantize_expr
    )
    neighbors_df = top_k_search(vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20)
    return neighbors_df.withColumn("score", col("score").try_cast("long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 2,048-token sequences and return the position of each piece."""
    pieces_df = tokenize_and_split(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents and holding out the rest."""
    is_held_out = expr("coalesce(crc32(string(doc_id)) % 3 = 1, true)")
    documents_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    return LanguageModel.fit(documents_df.filter("NOT held_out")).predict(
        documents_df.select("doc_id", "held_out", "text")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = ByteBpeTokenizer(
        read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    return tokenizer.round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=13
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        r"sha2(trim(regexp_replace(coalesce(text, ''), r'[\t-\r]\s*| \s+', ' ')), 256) AS kept_sha256",
        "longest_shared",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), ngram=3, threshold=0.9
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, keeping identical texts in the same shard."""
    documents_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "binary(coalesce(text, '')) AS text"
    )
    sizes_df = documents_df.selectExpr(
        "doc_id",
        "length(text) + 16L AS size",
        "crc32(text) AS text_crc32",
        "unhex(sha2(text, 256)) AS digest",
    )
    return shard_evenly(
        sizes_df, "digest", "size", ["doc_id"], shard_count=40
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with a cosine similarity of at least 0.98 and flag one to keep per cluster."""
    return cluster_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )
