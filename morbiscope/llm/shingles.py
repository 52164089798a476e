"""Compute word shingles and MinHash signatures for a batch of texts."""

import math
from dataclasses import dataclass, field
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from morbiscope.errors import InputError
from morbiscope.llm.batches import Ragged, index_ranges, mix64, iter_slices, split_words

# Hashing this many shingles at a time keeps them in the CPU cache across all hash functions.
SHINGLE_CACHE_SIZE = 1 << 15

Count = TypeVar("Count")


@dataclass
class MinHash:
    """MinHash and locality-sensitive hashing (LSH) for near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their shingle sets is at least `percent` / 100. `miss_rate`
    bounds the false negative rate for a pair at that threshold, separately for the band and signature filters.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 4
    miss_rate: float = 5e-6
    least_equal_bands: int = field(init=False)
    least_equal_minima: int = field(init=False)

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise InputError(
                "shingle_words, bands and band_size must be positive, and percent from 1 to 100"
            )
        threshold = self.percent / 100
        self.least_equal_bands = max(
            1,
            _binomial_lower_quantile(
                self.bands, threshold**self.band_size, self.miss_rate
            ),
        )
        self.least_equal_minima = _binomial_lower_quantile(
            self.bands * self.band_size, threshold, self.miss_rate
        )

    def slack(self, total_size: Count, symmetric_diff_size: Count) -> Count:
        """Return a margin that is non-negative if two sets, whose sizes sum to `total_size`, meet the threshold."""
        return (100 - self.percent) * total_size - (
            100 + self.percent
        ) * symmetric_diff_size

    def look_alike(self, signatures: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return a mask of the signatures that match `other` in enough positions to warrant an exact set comparison."""
        return np.count_nonzero(signatures == other, axis=1) >= self.least_equal_minima

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct 64-bit shingle hashes in ascending order.

        Texts are lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than `shingle_words` words
        yields one shingle containing all of them, and a text with no words yields none.
        """
        words, vocabulary = split_words(pc.ascii_lower(texts))
        word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        pad_width = self.shingle_words - 1
        padded_hashes = np.insert(
            word_hashes[words.values], np.repeat(words.offsets[1:], pad_width), 0
        )
        hashes = np.zeros(max(len(padded_hashes) - pad_width, 0), np.uint64)
        for offset in range(self.shingle_words):
            hashes = mix64(hashes + padded_hashes[offset : offset + len(hashes)])

        counts = np.maximum(words.lengths - pad_width, words.lengths > 0)
        starts = words.offsets[:-1] + pad_width * np.arange(len(words))
        shingles = Ragged.from_lengths(hashes[index_ranges(starts, counts)], counts)
        for row in range(len(shingles)):
            shingles[row].sort()
        is_first = np.ones(len(shingles.values) + 1, bool)
        is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Ragged(
            shingles.values[unique_indices],
            np.searchsorted(unique_indices, shingles.offsets),
        )

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute each set's MinHash signature using universal multiply-add-shift hashing (Dietzfelbinger 1996)."""
        n_hashes = self.bands * self.band_size
        multipliers, addends = mix64(
            np.arange(1, 2 * n_hashes + 1, dtype=np.uint64)
        ).reshape(2, n_hashes)
        minima = np.zeros((len(sets), n_hashes), np.uint64)
        for rows in iter_slices(sets.to_lists(), SHINGLE_CACHE_SIZE):
            bounds = sets.offsets[rows.start : rows.stop + 1]
            nonempty_rows = np.flatnonzero(np.diff(bounds))
            keys = sets.values[bounds[0] : bounds[-1]] >> np.uint64(32)
            starts = bounds[nonempty_rows] - bounds[0]
            hashes = np.empty_like(keys)
            chunk_minima = np.empty((n_hashes, len(nonempty_rows)), np.uint64)
            for multiplier, addend, out_row in zip(multipliers, addends, chunk_minima):
                np.multiply(keys, multiplier, out=hashes)
                hashes += addend
                np.minimum.reduceat(hashes, starts, out=out_row)
            minima[rows.start + nonempty_rows] = chunk_minima.T
        return minima >> np.uint64(32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket hash for each band of each signature. Per-band seeds keep the bands' buckets apart."""
        hashes = mix64(np.arange(self.bands, dtype=np.uint64))
        for offset in range(self.band_size):
            hashes = mix64(hashes + signatures[:, offset :: self.band_size])
        return hashes


def _binomial_lower_quantile(trials: int, p: float, alpha: float) -> int:
    """Return the largest success count k such that P(X < k) <= `alpha`, where X ~ Binomial(`trials`, `p`)."""
    pmf = (math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials))
    return sum(cdf <= alpha for cdf in accumulate(pmf))
