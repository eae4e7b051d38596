"""Vectorized tokenization and fingerprinting of words and word n-grams. Words are delimited by ASCII whitespace."""

import numpy as np
import xxhash

from gridframe.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    is_run_start,
    iter_chunk_ranges,
    segment_sums,
)

_SHORT_WORD_BYTES = 32
_CHUNK_BYTES = 1 << 18
_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end of each word in ``data``, and each text's offset into those arrays."""
    starts, ends = find_marked_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    return starts, ends, np.searchsorted(starts, offsets)


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of true values in ``mask``. Runs are split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def fingerprint_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit fingerprint of each word, hashing eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), 0, (1,)
    )
    lengths = ends - starts
    fingerprints = combine_hashes(
        lengths.view(np.uint64),
        uint64_view[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - byte_offset
        fingerprints[pending] = combine_hashes(
            fingerprints[pending],
            uint64_view[starts[pending] + byte_offset]
            & _LEADING_BYTE_MASKS[np.minimum(remaining_bytes, 8)],
        )
        pending = pending[remaining_bytes > 8]
    fingerprints[pending] = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts[pending], ends[pending])
    ]
    return fingerprints


def fingerprint_text_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all words and each text's offset into that array."""
    fingerprints = [np.zeros(0, np.uint64)]
    word_counts = [np.zeros(0, np.int64)]
    for start, end in iter_chunk_ranges(offsets, _CHUNK_BYTES):
        chunk = data[offsets[start] : offsets[end]]
        word_starts, word_ends, word_offsets = find_word_bounds(
            chunk, offsets[start : end + 1] - offsets[start]
        )
        fingerprints.append(fingerprint_words(chunk, word_starts, word_ends))
        word_counts.append(np.diff(word_offsets))
    return np.concatenate(fingerprints), lengths_to_offsets(np.concatenate(word_counts))


def count_repeated_word_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the bytes per text in words that repeat the previous word, including the whitespace before them."""
    starts, ends, word_offsets = find_word_bounds(data, offsets)
    is_repeat = np.append(~is_run_start(fingerprint_words(data, starts, ends)), False)
    is_repeat[word_offsets] = False
    return segment_sums(
        np.diff(ends, prepend=0) * is_repeat[:-1], word_offsets, np.int64
    )


def fingerprint_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Fingerprint each sliding window of ``window_size`` words by doubling: each step combines two shorter windows."""
    window_hashes, current_size = word_hashes, 1
    while current_size < window_size and len(window_hashes):
        step = min(current_size, window_size - current_size)
        window_hashes = combine_hashes(window_hashes[:-step], window_hashes[step:])
        current_size = current_size + step
    return window_hashes
