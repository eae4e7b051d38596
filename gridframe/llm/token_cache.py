"""Per-task tokenization cache that encodes each distinct word once.

The byte-level BPE split pattern never merges a visible character with the whitespace that follows it. Text can
therefore be split at those boundaries into chunks (a word and its leading whitespace) that are encoded independently.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from gridframe.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ENCODING_SLICE = 2 << 20

# Maps an array of texts to their concatenated token ids and the offsets of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_CHUNKS_PER_TEXT = 128

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WHITESPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def make_cached_encoder(
    encode: Encoder, token_byte_lengths: np.ndarray, max_chunks: int = 750_000
) -> Encoder:
    """Wrap ``encode`` with a cache that holds about ``max_chunks`` chunks and is cleared when full.

    The results are identical to those of ``encode``. ``token_byte_lengths`` maps each token id to its length in bytes.
    """
    cache: dict[bytes, bytes] = {}
    cached_bytes = 0

    def encode_uncached(chunks: list[bytes]) -> np.ndarray:
        """Encode independent chunks as one concatenated text, then split the tokens per chunk by byte offset."""
        data, offsets = flatten_bytes(pa.array(chunks, pa.binary()))
        is_text_boundary = ~_find_safe_split_points(data)[offsets]
        is_text_boundary[::_CHUNKS_PER_TEXT] = True
        ids, _ = encode(
            to_binary_array(data, offsets[is_text_boundary]).cast(pa.string())
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), offsets)
        ).to_numpy(zero_copy_only=False)

    def encode_with_cache(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal cached_bytes
        if len(cache) > max_chunks or cached_bytes > 32 * max_chunks:
            cache.clear()
            cached_bytes = 0
        data, text_offsets = flatten_bytes(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_split_point)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        if cache_misses := [chunk for chunk in distinct_chunks if chunk not in cache]:
            cache.update(zip(cache_misses, encode_uncached(cache_misses)))
            cached_bytes += sum(map(len, cache_misses))
        ids, id_offsets = flatten_bytes(
            pa.array(list(map(cache.get, distinct_chunks)), pa.binary()).take(
                chunks.indices
            )
        )
        return (
            ids.view(np.int32),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    return encode_with_cache


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces and line feeds after a character known to be visible."""
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (
        data[:-1] > 0x20
    )
    after_multibyte = np.flatnonzero(is_split_point[1:] & (data >= 0x80)) + 1
    is_split_point[
        after_multibyte[
            np.isin(data[after_multibyte - 2], _WHITESPACE_PENULTIMATE_BYTES)
        ]
    ] = False
    return is_split_point
