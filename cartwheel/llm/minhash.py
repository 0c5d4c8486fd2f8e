"""MinHash signatures of word shingles, with a sequential test to prune dissimilar pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012): signatures are compared in batches,
and a pair is pruned as soon as its posterior probability of reaching the threshold is small.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from cartwheel.llm.arrays import GOLDEN_RATIO_64, hash_ngrams, mix64, mark_run_starts
from cartwheel.llm.words import WHITESPACE, Words

SIGNATURE_DTYPE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``min_percent``. Banding and pruning each have a false negative rate of at most
    ``miss_probability`` at that threshold, and a much lower one for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-7
    hashes: int = 256
    batch: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.min_percent < 100 or self._bands_needed(1) > self.hashes:
            raise ValueError(
                "The threshold must be below 100 and within reach of the hashes"
            )

    def _bands_needed(self, rows_per_band: int) -> int:
        mismatch_prob = 1 - (self.min_percent / 100) ** rows_per_band
        return math.ceil(math.log(self.miss_probability) / math.log(mismatch_prob))

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The band count and hashes per band, using the longest bands that meet the miss rate."""
        rows_per_band = 1
        while (rows_per_band + 1) * self._bands_needed(
            rows_per_band + 1
        ) <= self.hashes:
            rows_per_band += 1
        return self._bands_needed(rows_per_band), rows_per_band

    @cached_property
    def checkpoints(self) -> list[tuple[int, int]]:
        """The pruning threshold after each batch, as (hashes compared, minimum matches).

        With a uniform prior and m matches in n hashes, the similarity has the posterior
        Beta(m + 1, n - m + 1), whose mass above t is P(Binomial(n + 1, t) <= m). A pair with
        similarity t has m or fewer matches with at most 1 / (1 - t) times that probability.
        """
        t = self.min_percent / 100
        batch_ends = range(self.batch, self.hashes + 1, self.batch)
        min_posterior = self.miss_probability * (1 - t) / len(batch_ends)

        def compute_min_matches(n: int) -> int:
            terms = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
                for m in range(n + 1)
            )
            return sum(posterior < min_posterior for posterior in accumulate(terms))

        return [(stop, compute_min_matches(stop)) for stop in batch_ends]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        return mix64(seeds).astype(np.uint32)[:, None] | 1

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's sorted distinct 64-bit shingle hashes. A short text is one shingle."""
        words = Words(texts, WHITESPACE)
        size = self.shingle_words
        # Zero-pad each text so that a short text still yields one full shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], size - 1), 0)
        shingles = hash_ngrams(padded, size)
        starts = words.bounds[:-1] + (size - 1) * np.arange(len(texts))
        counts = np.maximum(words.counts - size + 1, words.counts > 0)
        sorted_hashes = (
            np.sort(shingles[start : start + n]) for start, n in zip(starts, counts)
        )
        return [hashes[mark_run_starts(hashes)] for hashes in sorted_hashes]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a shingle set's signature: 16 bits of the minimum under each hash function."""
        min_hashes = np.full(self.hashes, 2**32 - 1, np.uint32)
        values = shingles.astype(np.uint32) | 1
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes >> 1).astype(SIGNATURE_DTYPE)

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs of row indices into ``signatures`` that pass every pruning threshold."""
        matches = np.zeros(len(pairs), np.int64)
        for stop, min_matches in self.checkpoints:
            batch = signatures[:, stop - self.batch : stop]
            matches += np.count_nonzero(
                batch[pairs[:, 0]] == batch[pairs[:, 1]], axis=1
            )
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check if two sets from `shingle_sets` meet the threshold by exact Jaccard similarity."""
        merged = np.sort(np.concatenate([left, right]))
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.min_percent * (
            len(merged) - intersection_size
        )
