"""Test the predefined corpus queries on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gridframe.llm import queries, statements
from gridframe.llm.quality import classify_quality
from gridframe.llm.tables import read_table, get_tokenizer_path
from tests.comparison import assert_same_rows
from tests.tables import collect_rows

SQL_BY_QUERY = {
    queries.nearest_vectors: statements.NEAREST_VECTORS_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.similar_documents: statements.SIMILAR_DOCUMENTS_SQL,
    queries.similar_embeddings: statements.SIMILAR_EMBEDDINGS_SQL,
}


def column(sample_dir, table_name, key_col, value_col):
    return dict(
        zip(
            *pq.read_table(
                f"{sample_dir}/{table_name}.parquet", columns=[key_col, value_col]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_rows(
            query(spark, sample_dir).toArrow(),
            conn.sql(SQL_BY_QUERY[query]).to_arrow_table(),
        )


def test_quality_predictions_match_labels(spark, sample_dir):
    classified_df = queries.document_quality(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        collect_rows(
            classified_df.selectExpr("quality", "int(keep) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_quality_predictions_match_held_out_labels(spark, sample_dir):
    documents_df, labels_df = (
        read_table(spark, sample_dir, table_name)
        for table_name in ("documents", "labels")
    )
    labels_df = labels_df.join(
        documents_df.selectExpr("doc_id", "crc32(text) % 2 = 0 AS is_seen"), "doc_id"
    )
    classified_df = classify_quality(
        documents_df, labels_df.filter("is_seen AND quality = 1")
    ).join(labels_df, "doc_id")
    held_out_df = classified_df.filter("NOT is_seen").selectExpr(
        "quality", "int(keep) AS kept"
    )
    keep_rates = dict(collect_rows(held_out_df.groupBy("quality").avg("kept")))
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_language_predictions_match_held_out_labels(spark, sample_dir):
    languages = column(sample_dir, "documents", "doc_id", "lang")
    predictions = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == {
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in predictions
    ) > 0.98 * len(predictions)


def test_page_main_text_extracts_article_blocks(spark, sample_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        page_id: extract_article_text(page_html)
        for page_id, page_html in column(sample_dir, "pages", "page_id", "html").items()
    }
    assert (
        dict(collect_rows(queries.page_main_text(spark, sample_dir), "page_id", "text"))
        == expected
    )


def test_token_digests_and_packed_lengths(spark, sample_dir):
    texts = column(sample_dir, "documents", "doc_id", "text")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    ids_by_doc = {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids_by_doc[doc_id]),
            sha256_hex(" ".join(map(str, ids_by_doc[doc_id]))),
            sha256_hex(texts[doc_id]),
        )
        for doc_id in sorted(texts)
    ]
    assert collect_rows(queries.token_round_trip(spark, sample_dir)) == expected
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in queries.packed_sequences(spark, sample_dir).collect():
        piece_ids = [*ids_by_doc[piece.doc_id], 0][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in piece_ids)
        )
        doc_lengths[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) == 2048
        and len(sequence_lengths) < 1.005 * sequence_lengths.total() / 2048
    )


def test_shard_sizes_are_balanced(spark, sample_dir):
    texts = column(sample_dir, "documents", "doc_id", "text")
    shard_sizes = Counter()
    shard_by_text = {}
    for row in queries.document_shards(spark, sample_dir).collect():
        text = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert shard_by_text.setdefault(text, row.shard) == row.shard
        shard_sizes[row.shard] += row.size
    assert not texts and sorted(shard_sizes) == list(range(40))
    assert sorted(shard_sizes.values())[30] < 1.01 * min(shard_sizes.values())
