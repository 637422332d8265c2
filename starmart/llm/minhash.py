"""Circulant MinHash (Li and Li, 2022) and locality-sensitive hashing (LSH) banding of its signatures."""

import math
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.texts import extend_hash

# Shingles are hashed into this many features. Collisions can only make two sets appear more similar.
NUM_FEATURES = 1 << 20
_SHINGLE_BATCH_SIZE = 4096


class Bands(NamedTuple):
    """LSH parameters: ``count`` bands of ``rows`` hashes each. Sets that match on an entire band are candidates."""

    count: int
    rows: int

    def miss_chance(self, similarity: float) -> float:
        return (1 - similarity**self.rows) ** self.count


def tune_bands(threshold: float, max_miss_rate: float, max_hashes: int) -> Bands:
    """Return the most selective banding that uses at most ``max_hashes`` hashes.

    The false negative rate for pairs with similarity ``threshold`` is at most ``max_miss_rate``.
    """
    for rows_per_band in range(max_hashes, 0, -1):
        match_prob = threshold**rows_per_band
        num_bands = (
            1
            if match_prob == 1
            else math.ceil(
                math.log(max_miss_rate) / math.log1p(-max(match_prob, 1e-12))
            )
        )
        if num_bands * rows_per_band <= max_hashes:
            return Bands(num_bands, rows_per_band)
    raise ValueError(
        f"{max_hashes} hashes are too few to find pairs at {threshold} that reliably"
    )


class CirculantMinHash:
    """MinHash using only two permutations: one shuffles the features, and circular shifts of the other rank them."""

    def __init__(self, num_hashes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(NUM_FEATURES).astype(np.int32)
        self.ranking = rng.permutation(NUM_FEATURES).astype(np.int32)
        self._shifted_ranks = sliding_window_view(
            np.concatenate([self.ranking, self.ranking[: num_hashes - 1]]), num_hashes
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set. Entry ``k`` is the minimum feature rank with the ranking shifted by ``k``."""
        signatures = np.full(
            (len(shingle_sets), self._shifted_ranks.shape[1]), NUM_FEATURES, np.int32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted_idx = self.scatter[
                    shingles[start : start + _SHINGLE_BATCH_SIZE] & (NUM_FEATURES - 1)
                ]
                np.minimum(
                    signature,
                    self._shifted_ranks[permuted_idx].min(axis=0),
                    out=signature,
                )
        return signatures


def band_buckets(signatures: np.ndarray, bands: Bands) -> np.ndarray:
    """Return the LSH bucket for each signature and band: a 64-bit hash of the band's index and values."""
    banded = signatures.reshape(len(signatures), bands.count, bands.rows)
    buckets = np.arange(1, bands.count + 1, dtype=np.uint64)
    for row in range(bands.rows):
        buckets = extend_hash(buckets, banded[:, :, row].astype(np.uint64))
    return buckets.view(np.int64)
