"""Select the suffixes to sort using minimizers (Roberts et al., 2004).

A window's anchor is the position of its minimizer, the k-mer with the lowest hash. It depends only
on the window's bytes, so identical windows have their anchor at the same offset. Dozens of
consecutive windows share one anchor and together form a segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = 0x9E3779B1


def iter_anchor_segments(
    text: bytes, window_size: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(fingerprint, start, anchor, end)`` per segment, using ``window_size``-byte windows.

    ``fingerprint`` is the hash of the anchor's k-mer. The other values are byte offsets: the start
    of the first window, the anchor, and the end of the last window.
    """
    if len(text) < window_size:
        return
    kmer_size = 1 << max(0, (window_size // 3).bit_length() - 1)
    hashes = _hash_substrings(np.frombuffer(text, np.uint8), kmer_size).astype(
        np.uint64
    )
    sort_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    anchors = _sliding_minimum(sort_keys, window_size - kmer_size + 1).astype(np.uint32)
    boundaries = (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()
    starts = [0, *boundaries]
    for start, anchor, next_start in zip(
        starts, anchors[starts].tolist(), [*boundaries, len(anchors)]
    ):
        fingerprint = xxh3_64_intdigest(text[anchor : anchor + kmer_size]) - 2**63
        yield fingerprint, start, anchor, next_start - 1 + window_size


def _hash_substrings(data: np.ndarray, kmer_size: int) -> np.ndarray:
    hashes = data * np.uint32(_HASH_MULTIPLIER)
    span = 1
    while span < kmer_size:
        hashes = (
            hashes[:-span] * np.uint32(pow(_HASH_MULTIPLIER, span, 2**32))
            + hashes[span:]
        )
        span *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while step := min(span, window_size - span):
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
