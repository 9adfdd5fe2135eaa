"""Word shingles and their b-bit MinHash signatures (Li and König, 2010)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from wattshed.llm.words import GOLDEN_RATIO, mix64, tokenize_whitespace, window_hashes

# Number of shingles permuted at once; small enough to fit in the CPU cache.
SHINGLES_PER_CHUNK = 1 << 16


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A too-short text has one shingle, or none if it has no words."""
    words = tokenize_whitespace(texts)
    shingle_hashes = window_hashes(words.hashes, "1" * shingle_words)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_words:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            sets.append(
                window_hashes(words.hashes[start:end], "1" * max(end - start, 1))
            )
    return sets


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted, non-empty sets."""
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


@dataclass(frozen=True)
class MinHasher:
    """b-bit MinHash with ``bands * rows`` permutations. Signatures store the lowest ``bits`` bits of each minimum.

    With the defaults, two sets with similarity 0.8 share no LSH band with probability 3e-6, and their estimate falls
    below the cutoff with probability under 1e-6. Both false negative rates drop quickly as similarity increases.
    """

    bands: int = 32
    rows: int = 5
    bits: int = 4
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "a signature retains 1, 2, 4 or 8 bits of each minimum and must fill 64-bit words"
            )

    @property
    def permutations(self) -> int:
        return self.bands * self.rows

    def minima(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the minimum hashes as a (set, permutation) matrix. Sets must be non-empty."""
        multipliers = (
            mix64(np.arange(1, self.permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        sizes = np.array([len(shingles) for shingles in sets], dtype=np.int64)
        offsets = sizes.cumsum() - sizes
        minima = np.empty((self.permutations, len(sets)), dtype=np.uint64)
        for start, end in pairwise(
            [
                *np.flatnonzero(np.diff(offsets // SHINGLES_PER_CHUNK, prepend=-1)),
                len(sets),
            ]
        ):
            hashes = np.concatenate(sets[start:end]).astype(np.uint32)
            chunk_offsets = offsets[start:end] - offsets[start]
            for row, multiplier in zip(minima, multipliers):
                row[start:end] = np.minimum.reduceat(hashes * multiplier, chunk_offsets)
        return minima.T

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each band of each row."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys * GOLDEN_RATIO + minima[:, row :: self.rows])
        return keys.view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row's minima into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        fields = (minima & np.uint64(2**self.bits - 1)).reshape(
            -1, self.permutations // len(shifts), len(shifts)
        )
        return np.ascontiguousarray(np.bitwise_or.reduce(fields << shifts, axis=2))

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each signature pair, correcting for random collisions in the low bits."""
        diff_bits = left ^ right
        for shift in (1, 2, 4):
            if shift < self.bits:
                diff_bits |= diff_bits >> np.uint64(shift)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            1
            - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1) / self.permutations
        )

    def cutoff(self, similarity: float) -> float:
        """Return the estimate cutoff that pairs with this similarity miss with probability at most ``miss_rate``."""
        n = self.permutations
        match_prob = similarity + (1 - similarity) / 2**self.bits
        cdf = accumulate(
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n + 1)
        )
        min_matches = next(
            k
            for k, cumulative_prob in enumerate(cdf)
            if cumulative_prob > self.miss_rate
        )
        return self._corrected((min_matches - 0.5) / n)

    def _corrected(self, match_rate: np.ndarray | float) -> np.ndarray | float:
        collision_prob = 1 / 2**self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)
