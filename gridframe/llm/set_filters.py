"""Candidate filters for an exact Jaccard join (Xiao, Wang, Lin and Yu, 2008) between two small groups of sets."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from gridframe.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)

_SUFFIX_PARTS = 4


class RankedSets(NamedTuple):
    """Sets stored as ``tokens`` in ascending order. Tokens unique to one set are omitted but counted in ``sizes``.

    Unique tokens are the rarest and sort first, so the stored tokens are always a suffix of the set.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray


class PriorPassState(NamedTuple):
    """Results of a prior pass. Sets with equal ``roots`` are connected; any two flagged in ``met`` were compared."""

    roots: np.ndarray
    met: np.ndarray

    def open_among(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that are in a different component from ``probe`` and not yet compared with it."""
        return candidates[
            (self.roots[candidates] != self.roots[probe])
            & ~(self.met[candidates] & self.met[probe])
        ]


def prefix_lengths(
    sizes: np.ndarray, stored_counts: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the number of stored tokens in each prefix. Any two sets that meet ``threshold`` share a prefix token."""
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.clip(stored_counts - min_overlap + 1, 0, stored_counts)


def find_similar_pairs(
    sets: RankedSets,
    probes: np.ndarray,
    indexed: np.ndarray,
    threshold: Fraction,
    prior_state: PriorPassState | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of a set in ``probes`` and an earlier set in ``indexed`` with similarity at least ``threshold``."""
    vocabulary, tokens = np.unique(sets.tokens, return_inverse=True)
    starts = sets.offsets[:-1]
    ends = sets.offsets[1:]
    sizes = sets.sizes
    prefix_sizes = prefix_lengths(sizes, ends - starts, threshold)
    set_ids = offsets_to_segment_ids(sets.offsets).astype(np.int64)
    set_token_keys = set_ids * len(vocabulary) + tokens
    postings = concat_ranges(starts[indexed], prefix_sizes[indexed])
    postings = postings[np.argsort(tokens[postings], kind="stable")]
    posting_offsets = lengths_to_offsets(
        np.bincount(tokens[postings], minlength=len(vocabulary))
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    probe_positions = np.full(len(vocabulary), -1)
    left = [np.zeros(0, int)]
    right = [np.zeros(0, int)]

    for probe in probes.tolist():
        probe_tokens = tokens[starts[probe] : ends[probe]]
        probe_size = sizes[probe]
        prefix = probe_tokens[: prefix_sizes[probe]]
        hits = postings[
            concat_ranges(
                posting_offsets[prefix],
                posting_offsets[prefix + 1] - posting_offsets[prefix],
            )
        ]
        hits = hits[hits < starts[probe]]
        prefix_overlap = np.bincount(set_ids[hits], minlength=probe)
        last_hit = np.zeros(probe, int)
        np.maximum.at(last_hit, set_ids[hits], hits)

        # Prefix and length filters: require a shared prefix token and a size ratio that can meet the threshold.
        candidates = np.flatnonzero(prefix_overlap)
        candidates = candidates[
            denominator * np.minimum(sizes[candidates], probe_size)
            >= numerator * np.maximum(sizes[candidates], probe_size)
        ]
        if prior_state:
            candidates = prior_state.open_among(probe, candidates)
        if not len(candidates):
            continue
        probe_positions[probe_tokens] = np.arange(len(probe_tokens))
        needed_overlap = (
            -(
                -numerator
                * (sizes[candidates] + probe_size)
                // (numerator + denominator)
            )
            - prefix_overlap[candidates]
        )
        probe_starts = probe_positions[tokens[last_hit[candidates]]] + 1
        candidate_starts = last_hit[candidates] + 1

        # Positional filter: enough tokens must follow the last shared prefix token to supply the overlap still needed.
        mask = (
            np.minimum(
                len(probe_tokens) - probe_starts, ends[candidates] - candidate_starts
            )
            >= needed_overlap
        )
        candidates = candidates[mask]
        needed_overlap = needed_overlap[mask]
        probe_starts = probe_starts[mask]
        candidate_starts = candidate_starts[mask]

        # Suffix filter: split both suffixes at the same pivots; the smaller part of each pair bounds its overlap.
        probe_splits = (
            probe_starts[:, None]
            + (len(probe_tokens) - probe_starts)[:, None]
            * np.arange(_SUFFIX_PARTS + 1)
            // _SUFFIX_PARTS
        )
        pivots = np.append(probe_tokens, len(vocabulary))[probe_splits]
        candidate_splits = np.searchsorted(
            set_token_keys, candidates[:, None] * len(vocabulary) + pivots
        )
        mask = (
            np.minimum(np.diff(probe_splits), np.diff(candidate_splits)).sum(axis=1)
            >= needed_overlap
        )
        candidates = candidates[mask]
        needed_overlap = needed_overlap[mask]
        candidate_starts = candidate_starts[mask]

        suffix_lengths = ends[candidates] - candidate_starts
        suffix_overlap = segment_sums(
            probe_positions[tokens[concat_ranges(candidate_starts, suffix_lengths)]]
            >= 0,
            lengths_to_offsets(suffix_lengths),
            np.int64,
        )
        right.append(candidates[suffix_overlap >= needed_overlap])
        left.append(np.full(len(right[-1]), probe))
        probe_positions[probe_tokens] = -1
    return np.concatenate(left), np.concatenate(right)
