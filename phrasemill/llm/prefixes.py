"""Prefix filtering with token combinations (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).

Tokens are ordered by frequency *band*, the base-2 logarithm of their document frequency. Each rare
token is its own signature. In a high-frequency band, tokens are hashed into small groups, and a
signature is a combination of k tokens from one group, which few unrelated sets share.

A candidate that shares none of a set's signatures up to a given token must be missing all rare
tokens so far, and all but k - 1 tokens of each group. The prefix extends until more tokens are
missing than the threshold allows, so two similar sets always share a signature. A signature's
*maximum overlap* (reach) is the upper bound on the overlap with a candidate that shares no earlier
signature. Its *slack* (spare tokens) is the part of that bound that comes from earlier bands, which
can only match the candidate's own slack tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np

from phrasemill.llm.arrays import (
    find_equal_runs,
    extend_hashes,
    mix64,
    lengths_to_offsets,
    segment_positions,
)

Signatures = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme where k starts at 1 and increases by one at each ``combine_from`` band."""

    threshold: Fraction
    combine_from: tuple[int, ...]

    def signatures(
        self, tokens: np.ndarray, bands: np.ndarray, set_size: int
    ) -> Signatures:
        """Return a set's signature hashes, with the maximum overlap and slack of each.

        ``set_size`` also counts the tokens that are unique to this set.
        """
        order = np.lexsort((tokens, bands))
        parts = self._parts(tokens[order], bands[order], set_size)
        hashes, max_overlap, slack = map(np.concatenate, zip(*parts))
        return hashes, max_overlap.astype(np.int32), slack.astype(np.int32)

    def _parts(
        self, tokens: np.ndarray, bands: np.ndarray, set_size: int
    ) -> Iterator[Signatures]:
        def single_token_signatures(start: int, end: int) -> Signatures:
            positions = np.arange(start, end)
            return tokens[positions], len(tokens) - positions, np.zeros_like(positions)

        min_overlap = ceil(self.threshold * set_size)
        prefix_length = len(tokens) - min_overlap + 1
        arity = 1 + np.searchsorted(self.combine_from, bands, side="right")
        n_rare = min(np.count_nonzero(arity == 1), prefix_length)
        yield single_token_signatures(0, n_rare)
        if n_rare == prefix_length:
            return
        # The group count depends on set size, so a pair matches at the scale of its smaller set.
        exhausted = False
        for scale in range(min_overlap.bit_length(), set_size.bit_length() + 1):
            combinations, remaining_overlap = _generate_combinations(
                tokens[n_rare:], bands[n_rare:], arity[n_rare:], scale, min_overlap
            )
            exhausted |= remaining_overlap >= min_overlap
            yield combinations
        # Two sets that both run out of tokens mid-prefix may share only single-token signatures.
        if exhausted:
            yield single_token_signatures(n_rare, prefix_length)


def _generate_combinations(
    tokens: np.ndarray,
    bands: np.ndarray,
    arity: np.ndarray,
    scale: int,
    min_overlap: int,
) -> tuple[Signatures, int]:
    """Generate the combination signatures whose maximum overlap is at least ``min_overlap``.

    Also return the maximum overlap remaining after the last token.
    """
    group_ids = mix64(tokens) % np.maximum(2 ** (scale - 1) // arity, 1).astype(
        np.uint64
    )
    order = np.lexsort((tokens, group_ids, bands))
    tokens = tokens[order]
    group_ids = group_ids[order]
    rank_in_group = segment_positions(find_equal_runs(bands, group_ids)[1])
    completes_combination = rank_in_group >= arity - 1
    max_overlap = len(tokens) - lengths_to_offsets(completes_combination)
    in_prefix = completes_combination & (max_overlap[:-1] >= min_overlap)
    band_starts, band_sizes = find_equal_runs(bands)
    slack = np.repeat(
        lengths_to_offsets(~completes_combination)[band_starts], band_sizes
    )

    hash_chunks, last_index_chunks = [], []
    for k in np.unique(arity):
        last_indices = np.flatnonzero(in_prefix & (arity == k))
        first_indices = last_indices
        hashes = tokens[last_indices] + np.uint64(scale)
        for _ in range(k - 1):
            n_choices = rank_in_group[first_indices]
            first_indices = segment_positions(n_choices, first_indices - n_choices)
            last_indices = np.repeat(last_indices, n_choices)
            hashes = extend_hashes(np.repeat(hashes, n_choices), tokens[first_indices])
        hash_chunks.append(hashes)
        last_index_chunks.append(last_indices)
    last_indices = np.concatenate(last_index_chunks)
    return (
        np.concatenate(hash_chunks),
        max_overlap[last_indices],
        slack[last_indices],
    ), max_overlap[-1]
