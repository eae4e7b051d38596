"""Test that byte-level BPE and document splitting produce the same token IDs as the public tokenizer libraries."""

import random

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridframe.llm.byte_bpe import ByteBpeTokenizer, read_ranks, serialise_model
from gridframe.llm.packing import tokenize_and_split
from gridframe.llm.tables import get_tokenizer_path
from gridframe.llm.token_cache import SPLIT_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    with_extra_columns,
    random_text,
    table,
)
from tests.tables import collect_rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    fragments = [
        *" \n\t\r'sdtl.1aéЖ日🙂\x00\x1c\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000\u200b",
        "  ",
        "'ll",
        " '",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ]
    multi_script_text = "".join(
        f"{chr(code_point)}'s "
        for code_point in range(0, 0x40000, 29)
        if not 0xD800 <= code_point < 0xE000
    )
    return [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        multi_script_text,
        random_text(rng, 60_000, "south"),
    ]


@pytest.mark.parametrize(
    "vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, texts, vocabulary):
    ranks = read_ranks(get_tokenizer_path(vocabulary))
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = texts + [token.decode(errors="ignore") for token in ranks]
    expected = [
        (doc_id, reference_tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_rows(
            ByteBpeTokenizer(ranks).round_trip(
                table(spark, TEXTS_SCHEMA, enumerate(texts))
            )
        )
        == expected
    )


def test_serialised_model_scores_by_negative_rank_without_normalisation():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"bc": 256, b"ab": 258}
    processor = SentencePieceProcessor(model_proto=serialise_model(ranks))
    assert [processor.get_score(rank) for rank in (7, 256, 258)] == [-7, -256, -258]
    assert processor.encode("".join(chr(0x100 + byte) for byte in b"  abc ab")) == [
        32,
        32,
        97,
        256,
        32,
        258,
    ]
    with pytest.raises(ValueError, match="single bytes"):
        serialise_model({b"a": 0})


def test_encode_and_decode_preserve_rows_and_extra_columns(spark):
    tokenizer = ByteBpeTokenizer(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 256}
    )
    texts_df = with_extra_columns(
        table(spark, TEXTS_SCHEMA, [(1, "abc"), (1, "abc"), (None, None)]),
        "ids",
        "note",
    )
    assert collect_rows(tokenizer.encode(texts_df)) == [(1, "note", [256, 99])] * 2 + [
        (None, "note", [])
    ]
    invalid_ids_df = table(
        spark, "ids array<int>", [([256, None, -1, 257, 10**6, 195],), (None,)]
    )
    assert collect_rows(tokenizer.decode(invalid_ids_df)) == [(b"",), (b"ab\xc3",)]
    assert tokenizer.round_trip(table(spark, TEXTS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_split_preserves_token_ids_and_puts_partial_piece_first(
    spark, texts, vocabulary
):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    reference_tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -16))):
            start = max(end - 16, 0)
            expected.append(
                (doc_id, piece, start, end - start, token_ids[start:end].tobytes())
            )
    documents_df = with_extra_columns(
        table(spark, TEXTS_SCHEMA, enumerate(texts)), "length"
    )
    assert (
        collect_rows(
            tokenize_and_split(
                documents_df, get_tokenizer_path(vocabulary), capacity=16
            )
        )
        == expected
    )
