"""Byte-level BPE tokenizer backed by a SentencePiece model serialised directly from a token rank file.

Each byte is mapped to one character so that tokens can be represented as pieces. A piece's score is its negated rank,
which makes SentencePiece merge the best-ranked pair first, and normalisation is disabled. Texts are split into
pre-tokens that are encoded separately. Decoding looks up the pieces and maps their characters back to bytes.
"""

import base64
import codecs
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, pre_tokenizers

from gridframe.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    column_to_numpy,
    lengths_to_offsets,
)
from gridframe.llm.frames import derive_columns
from gridframe.llm.token_cache import (
    ENCODING_SLICE,
    SPLIT_PATTERN,
    Encoder,
    make_cached_encoder,
)

# Byte n maps to U+0100 + n. These are all letters, so none has a special meaning to SentencePiece.
_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file where each line holds a base64 token, a space and its rank."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE model that uses the ranks as piece ids. Unused ids become control pieces."""
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(f"the vocabulary lacks {len(missing)} of the 256 single bytes")
    model = sentencepiece_model_pb2.ModelProto()
    tokens_by_rank = {rank: token for token, rank in ranks.items() if token}
    for rank in range(max(ranks.values()) + 1):
        if rank in tokens_by_rank:
            model.pieces.add(piece=_to_piece(tokens_by_rank[rank]), score=-rank)
        else:
            model.pieces.add(piece=f"<{rank}>", type=model.SentencePiece.CONTROL)
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    trainer.model_type, trainer.vocab_size, trainer.unk_id = (
        trainer.BPE,
        len(model.pieces),
        len(model.pieces) - 1,
    )
    trainer.bos_id = trainer.eos_id = trainer.pad_id = -1
    normaliser.name = "identity"
    normaliser.add_dummy_prefix = normaliser.remove_extra_whitespaces = (
        normaliser.escape_whitespaces
    ) = False
    return model.SerializeToString()


class ByteBpeTokenizer:
    """Encodes and decodes DataFrame columns with a fixed vocabulary, row by row and without a shuffle.

    Null text and null id arrays are treated as empty, and special tokens are encoded as ordinary text. Null or unknown
    ids decode to empty bytes. Duplicate rows are preserved, and other columns pass through unless an output column has
    the same name. Texts are never truncated.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.model = serialise_model(ranks)
        self._processor = SentencePieceProcessor(model_proto=self.model)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self._tokens = pa.array([_to_bytes(piece) for piece in pieces], pa.binary())

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with its token ``ids``."""
        vocabulary = self._broadcast(df)

        def make_transform():
            encode = _make_encoder(*vocabulary.value)
            return lambda texts: [to_list_array(*encode(texts))]

        return derive_columns(
            df, ["text"], "ids array<int>", make_transform, ENCODING_SLICE
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace the ``ids`` column with the ``decoded`` bytes, which may be invalid UTF-8 for a partial text."""
        vocabulary = self._broadcast(df)

        def make_transform():
            _, tokens = vocabulary.value
            return lambda ids: [_decode(tokens, *flatten_lists(ids))]

        return derive_columns(df, ["ids"], "decoded binary", make_transform)

    def round_trip(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with its token ``ids`` and their ``decoded`` bytes in a single pass."""
        vocabulary = self._broadcast(df)

        def make_transform():
            processor, tokens = vocabulary.value
            encode = _make_encoder(processor, tokens)

            def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
                ids, offsets = encode(texts)
                return [to_list_array(ids, offsets), _decode(tokens, ids, offsets)]

            return encode_and_decode

        return derive_columns(
            df,
            ["text"],
            "ids array<int>, decoded binary",
            make_transform,
            ENCODING_SLICE,
        )

    def _broadcast(self, df: DataFrame) -> Broadcast:
        return df.sparkSession.sparkContext.broadcast((self._processor, self._tokens))


def _to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _ALPHABET)[0]


def _to_bytes(piece: str) -> bytes:
    return (
        b"" if piece.isascii() else bytes(ord(character) - 0x100 for character in piece)
    )


def _make_encoder(processor: SentencePieceProcessor, tokens: pa.BinaryArray) -> Encoder:
    # Regex engines support different Unicode versions. This one matches tiktoken's.
    pre_tokenize = pre_tokenizers.Split(
        Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens = list(map(pre_tokenize, texts.to_numpy(zero_copy_only=False)))
        pieces = [
            _to_piece(pre_token.encode())
            for pre_token, _ in chain.from_iterable(pre_tokens)
        ]
        ids = processor.encode(pieces, num_threads=1)
        offsets = lengths_to_offsets(list(map(len, ids)))[
            lengths_to_offsets(list(map(len, pre_tokens)))
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), offsets

    return make_cached_encoder(encode, column_to_numpy(pc.binary_length(tokens)))


def _decode(
    tokens: pa.BinaryArray, ids: np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    unk_id = len(tokens) - 1
    data, token_offsets = flatten_bytes(
        tokens.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
    )
    return to_binary_array(data, token_offsets[offsets])
