"""MinHash signatures of shingle sets and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from starwright.llm.batches import (
    Columns,
    lengths_to_offsets,
    chunk_ranges_by_weight,
    ranges,
    mix64,
)
from starwright.llm.words import WHITE_SPACE, Words

DIGEST_DTYPE = np.dtype("<u2")

_CACHE_BLOCK_SHINGLES = 2**15


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``percent``%. With the
    defaults, a pair exactly at the threshold shares no band with a probability of 1.3e-7. A candidate is pruned
    once the posterior probability that it reaches the threshold falls below ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5
    batch_hashes: int = 25
    miss_probability: float = 1e-7

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.rows

    def least_matches(self, num_compared: int) -> int:
        """Return the minimum number of matching hashes, out of ``num_compared``, needed to keep a candidate.

        Under a uniform prior the similarity after m matches of n is Beta(m + 1, n - m + 1). Its mass
        above a threshold t is the probability that a Binomial(n + 1, t) is at most m.
        """
        t, n = self.percent / 100, num_compared + 1
        tail_probabilities = accumulate(
            math.comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(num_compared)
        )
        return sum(
            probability < self.miss_probability for probability in tail_probabilities
        )

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune candidate pairs by comparing their signatures in batches, and return the remaining row indices."""
        matches = np.zeros(len(left), np.int64)
        for start, end in pairwise(
            [*range(0, self.hashes, self.batch_hashes), self.hashes]
        ):
            matches += (
                signatures[left, start:end] == signatures[right, start:end]
            ).sum(axis=1)
            keep_mask = matches >= self.least_matches(end)
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right

    def sketch(self, texts: pa.Array) -> Columns:
        """Return the size, 128-bit fingerprint and signature of each text's shingle set, or (0, null, null) if empty."""
        words = Words.split(texts, WHITE_SPACE)
        counts = words.window_counts(self.shingle_words)
        shingles = words.shingle_hashes(self.shingle_words)[
            ranges(words.bounds[:-1], counts)
        ]
        bounds = lengths_to_offsets(counts)
        nonempty_rows = np.flatnonzero(counts)
        sizes = np.zeros(len(texts), np.int64)
        fingerprints = [None] * len(texts)
        signatures = [None] * len(texts)
        for chunk_start, chunk_end in chunk_ranges_by_weight(
            counts[nonempty_rows], _CACHE_BLOCK_SHINGLES
        ):
            rows = nonempty_rows[chunk_start:chunk_end]
            starts = bounds[rows]
            chunk_signatures = self._signatures(
                shingles[starts[0] : bounds[rows[-1] + 1]], starts - starts[0]
            )
            for row, signature in zip(rows.tolist(), chunk_signatures):
                row_shingles = np.sort(shingles[bounds[row] : bounds[row + 1]])
                row_shingles = row_shingles[
                    np.append(True, row_shingles[1:] != row_shingles[:-1])
                ]
                sizes[row], fingerprints[row] = len(row_shingles), xxh3_128_digest(
                    row_shingles
                )
                signatures[row] = signature.tobytes()
        return [sizes, fingerprints, signatures]

    def _signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute signatures with 16 bits per hash. Collisions can cause false positives but never false negatives."""
        halves = shingles.view(np.uint32).reshape(-1, 2).T.copy()
        seeds = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(-1, 2)
        )
        min_hashes = np.empty((self.hashes, len(starts)), np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        for i, (multiplier, mask) in enumerate(seeds):
            np.multiply(
                np.bitwise_xor(halves[i % 2], mask, out=permuted),
                multiplier | 1,
                out=permuted,
            )
            min_hashes[i] = np.minimum.reduceat(permuted, starts)
        return (min_hashes ^ (min_hashes >> 16)).T.astype(DIGEST_DTYPE)
