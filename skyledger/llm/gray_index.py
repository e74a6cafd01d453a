"""A hierarchical index over 64-bit fingerprints in Gray code order (based on Tang et al., EDBT 2015).

Adjacent fingerprints in Gray code order differ in few bits. Each node therefore covers a contiguous range and stores
the bits common to that range, excluding those already stored by an ancestor. A search accumulates the Hamming
distance as it descends, and prunes a subtree as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 4

_PAIRS_PER_STEP = 1 << 14


class IndexLevel(NamedTuple):
    """One tree level: each node's first fingerprint, shared-bit mask, and mask of shared bits not in its parent."""

    pattern: np.ndarray
    shared: np.ndarray
    own: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each uint64 in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """An index over a non-empty array of uint64 fingerprints, with ``levels`` ordered from root to leaves."""

    def __init__(self, fingerprints: np.ndarray):
        self._order = np.argsort(gray_rank(fingerprints))
        pattern = fingerprints[self._order]
        shared_mask = ~np.zeros_like(pattern)
        self.levels: list[IndexLevel] = []
        while len(pattern) > 1:
            offsets = np.arange(0, len(pattern), FAN_OUT)
            parents = np.arange(len(pattern)) // FAN_OUT
            parent_mask = np.bitwise_and.reduceat(
                shared_mask & ~(pattern ^ pattern[offsets][parents]), offsets
            )
            self.levels.insert(
                0, IndexLevel(pattern, shared_mask, shared_mask & ~parent_mask[parents])
            )
            pattern = pattern[offsets]
            shared_mask = parent_mask
        self.levels.insert(0, IndexLevel(pattern, shared_mask, shared_mask))

    def close_pairs(
        self, max_distance: int, match_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each unique pair within ``max_distance`` that agrees on the bits in ``match_mask``.

        The search is a depth-first self-join of the index, so pairs are yielded in arrays of bounded size.
        """
        root = np.zeros(1, np.int64)
        stack = [(0, root, root, root)]
        while stack:
            depth, left, right, distance = stack.pop()
            if depth == len(self.levels) - 1:
                is_distinct = left != right
                yield self._order[left[is_distinct]], self._order[right[is_distinct]]
                continue
            level = self.levels[depth + 1]
            left, right, distance = _expand_child_pairs(
                left, right, distance, len(level.pattern)
            )
            new_bits_mask = (
                level.shared[left]
                & level.shared[right]
                & (level.own[left] | level.own[right])
            )
            differing_bits = (
                level.pattern[left] ^ level.pattern[right]
            ) & new_bits_mask
            distance += np.bitwise_count(differing_bits)
            candidates = np.flatnonzero(
                (distance <= max_distance)
                & ((differing_bits & np.uint64(match_mask)) == 0)
            )
            for start in range(0, len(candidates), _PAIRS_PER_STEP):
                chunk = candidates[start : start + _PAIRS_PER_STEP]
                stack.append((depth + 1, left[chunk], right[chunk], distance[chunk]))


def _expand_child_pairs(
    left: np.ndarray, right: np.ndarray, distance: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, ...]:
    left_offset, right_offset = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left = (left[:, None] * FAN_OUT + left_offset).ravel()
    right = (right[:, None] * FAN_OUT + right_offset).ravel()
    is_valid = (left <= right) & (right < n_nodes)
    return left[is_valid], right[is_valid], np.repeat(distance, FAN_OUT**2)[is_valid]
