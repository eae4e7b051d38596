"""Test the corpus pipeline on a synthetic corpus with an injected test case for each stage."""

import random

import pytest

import corpus_pipeline
from gridframe.llm.frames import checkpoint_to_parquet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    with_extra_columns,
    apply_random_edits,
    random_text,
    table,
)
from tests.tables import collect_rows

RNG = random.Random(9)
CLEAN_DOCS = {
    doc_id: random_text(RNG, 200, "north" if doc_id % 2 else "south")
    for doc_id in range(100)
}
PASSAGE = " ".join(CLEAN_DOCS[1].split()[20:75])
OWN_WORDS = random_text(RNG, 150)
INJECTED_DOCS = {
    200: CLEAN_DOCS[3].upper().replace(" ", "!! "),
    201: None,
    202: CLEAN_DOCS[5],
    203: apply_random_edits(RNG, CLEAN_DOCS[7], 2),
    204: f"{PASSAGE} {OWN_WORDS}",
    205: PASSAGE,
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "south" if doc_id < 100 and doc_id % 2 == 0 else "north")
        for doc_id, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    documents_df = table(
        spark, DOCUMENTS_SCHEMA, [*rows, rows[9], (None, CLEAN_DOCS[9], None)]
    )
    documents_df = with_extra_columns(
        documents_df.selectExpr("*", "bigint(length(text)) AS n_chars"),
        "row",
        "score",
        "n_words",
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.range(90).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_stages_remove_injected_cases_and_preserve_clean_documents(spark, corpus_dir):
    documents_df, remaining_ids = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        [],
    )
    input_dtypes = documents_df.dtypes
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        documents_df = checkpoint_to_parquet(stage(spark, documents_df, corpus_dir))
        assert documents_df.dtypes == input_dtypes
        remaining_ids.append(
            [
                doc_id
                for (doc_id,) in collect_rows(
                    documents_df.filter("doc_id >= 200"), "doc_id"
                )
            ]
        )
    assert remaining_ids == [
        [202, 203, 204, 205],
        [202, 203, 204, 205],
        [204, 205],
        [204],
    ]
    expected = [
        (doc_id, text, len(text), "row", "score", "n_words")
        for doc_id, text in (CLEAN_DOCS | {204: OWN_WORDS}).items()
    ]
    assert collect_rows(documents_df.drop("lang")) == expected


def test_language_filter_drops_text_with_undetermined_language(spark, corpus_dir):
    rows = [
        (1, "skol ve", "north"),
        (2, "mari lo", "south"),
        (3, "12 34", None),
        (4, "Q", None),
        (5, None, None),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, table(spark, DOCUMENTS_SCHEMA, rows), corpus_dir
    )
    assert collect_rows(filtered_df) == rows[:2]


def test_language_filter_warns_and_keeps_all_rows_without_language_labels(
    spark, corpus_dir
):
    rows = [(1, CLEAN_DOCS[1], None), (2, None, None)]
    with pytest.warns(UserWarning, match="No document names its language"):
        assert (
            collect_rows(
                corpus_pipeline.keep_known_languages(
                    spark, table(spark, DOCUMENTS_SCHEMA, rows), corpus_dir
                )
            )
            == rows
        )


def test_language_filter_drops_text_in_unknown_script(spark, corpus_dir):
    rows = [
        (1, CLEAN_DOCS[1] * 9, "north"),
        (2, CLEAN_DOCS[2], "south"),
        (3, CLEAN_DOCS[3], None),
        (4, "日本語のテキスト" * 20, None),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, table(spark, DOCUMENTS_SCHEMA, rows), corpus_dir
    )
    assert collect_rows(filtered_df) == rows[:3]


@pytest.mark.parametrize(
    "name, left",
    [
        ("quality_classifier", [3, 3, 4, None]),
        ("language_id", [3, 3, 4, None]),
        ("ngram_jaccard_join", [1, 2, 3, 4]),
        ("substring_dedup", [1, 2, 3, 3, 4, None]),
        ("best_fit_packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, corpus_dir, name, left):
    rows = [
        (1001, None, None),
        (1002, "", "north"),
        *[(1003, CLEAN_DOCS[1], "north")] * 2,
        (None, CLEAN_DOCS[3], "north"),
    ]
    rows += [(1004, random_text(random.Random(1), 60_000), None)]
    documents_df = table(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    documents_df = with_extra_columns(
        documents_df,
        "row",
        "keep",
        "text_hash",
        "copy",
        "component_id",
        "bits_per_byte",
        "spans",
        "a.b",
        "a.b",
    )
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, documents_df, corpus_dir
    )
    if name == "best_fit_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == documents_df.dtypes
    assert [doc_id for (doc_id,) in collect_rows(result_df, "doc_id - 1000")] == left


def test_run_packs_remaining_documents(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert collect_rows(packed_df, "doc_id", "length * 4 = length(ids)") == [
        (doc_id, True) for doc_id in [*CLEAN_DOCS, 204]
    ]


@pytest.mark.filterwarnings("ignore:No document names its language")
@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_empty_input(spark, corpus_dir, name, stage):
    assert (
        stage(
            spark,
            spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0),
            corpus_dir,
        ).collect()
        == []
    )
