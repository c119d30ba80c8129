"""Shingle sets, MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from estate_analytics.llm.words import shingle_hashes

_MAX_PRODUCTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class MinHashScheme:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a false negative rate of 2 in a million
    from banding and under 1 in a million from the sketch filter. Both rates are far lower for more
    similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    rows_per_band: int = 5
    sketch_samples: int = 1024
    sketch_words: int = 32
    sketch_deviations: float = 5.0

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct shingle hashes. Text with too few words forms a single shingle."""
        words = text.lower().split()
        hashes = np.sort(
            shingle_hashes(words, max(1, min(self.shingle_words, len(words))))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per MinHash band. The shingle set must be non-empty."""
        signature = _compute_minhashes(shingles, *self._band_functions)
        return signature.reshape(self.bands, -1).sum(axis=1).view(np.int64)

    def odd_sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return a bitmap where each MinHash sample flips one bit, so shared samples cancel under XOR."""
        num_bits = 64 * self.sketch_words
        bit_indices = (
            _compute_minhashes(shingles, *self._sketch_functions) >> 32
        ) * num_bits >> 32
        return np.packbits(
            np.bincount(bit_indices.view(np.int64), minlength=num_bits) & 1
        ).view(np.uint64)

    def outline(self, shingles: np.ndarray) -> np.ndarray:
        """Return the size of the shingle set followed by its odd sketch."""
        return np.insert(self.odd_sketch(shingles), 0, len(shingles))

    def may_be_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Prefilter pairs by size and sketch distance, given ``outline`` arrays along the last axis."""
        sizes = left[..., 0], right[..., 0]
        sizes_compatible = 100 * np.minimum(*sizes) >= self.min_percent * np.maximum(
            *sizes
        )
        distance = np.bitwise_count(left[..., 1:] ^ right[..., 1:]).sum(axis=-1)
        return sizes_compatible & (distance <= self.max_sketch_distance)

    def are_similar(
        self, query: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Check each candidate's exact Jaccard similarity to ``query``. All sets must be non-empty."""
        sizes = np.array([len(candidate) for candidate in candidates])
        candidate_shingles = np.concatenate(candidates)
        is_shared = (
            query.take(np.searchsorted(query, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * overlap >= self.min_percent * (len(query) + sizes - overlap)

    @cached_property
    def max_sketch_distance(self) -> int:
        """The maximum plausible Hamming distance between the sketches of two near duplicates."""
        num_bits = 64 * self.sketch_words
        similarity = self.min_percent / 100
        expected_flips = 2 * self.sketch_samples * (1 - similarity)
        decay = math.exp(-2 * expected_flips / num_bits)
        sampling_variance = 2 * expected_flips * similarity * decay**2
        collision_variance = num_bits / 4 * (1 - decay**2) - expected_flips * decay**2
        std_dev = math.sqrt(sampling_variance + collision_variance)
        return math.ceil(num_bits / 2 * (1 - decay) + self.sketch_deviations * std_dev)

    @cached_property
    def _band_functions(self) -> tuple[np.ndarray, np.ndarray]:
        return _generate_hash_multipliers(self.bands * self.rows_per_band, seed=1)

    @cached_property
    def _sketch_functions(self) -> tuple[np.ndarray, np.ndarray]:
        return _generate_hash_multipliers(self.sketch_samples, seed=2)


def _generate_hash_multipliers(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two odd multipliers per sample: one to permute the shingles, one to rehash the minimum."""
    permutations, mixers = np.random.PCG64(seed).random_raw((2, count)) | 1
    return permutations.astype(np.uint32), mixers


def _compute_minhashes(
    shingles: np.ndarray, permutations: np.ndarray, mixers: np.ndarray
) -> np.ndarray:
    keys = (shingles >> 32).astype(np.uint32) | 1
    min_hashes = np.full(len(permutations), 2**32 - 1, np.uint32)
    batch_size = max(1, _MAX_PRODUCTS_PER_BATCH // len(permutations))
    for start in range(0, len(keys), batch_size):
        np.minimum(
            min_hashes,
            (keys[start : start + batch_size, None] * permutations).min(axis=0),
            out=min_hashes,
        )
    return min_hashes * mixers
