"""Compute 64-bit hashes of word shingles (n-grams)."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(words: list[bytes], shingle_size: int) -> np.ndarray:
    """Return the hash of each shingle in order, or an empty array if there are too few words."""
    n_shingles = max(0, len(words) - shingle_size + 1)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = word_hashes[:n_shingles].copy()
    for offset in range(1, shingle_size):
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + n_shingles]
    return shingles
