"""Per-bucket suffix sorting with multikey quicksort (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """The sort ``order`` of byte strings and their longest common prefix array, ``common``."""

    def __init__(self, strings: list[bytes]):
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        width = 8 * (int(lengths.max()) // 8 + 1)
        padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
        # Pack eight bytes per key. Length is the last key, to distinguish padding from zero bytes.
        keys = np.column_stack(
            [padded.view(">u8").astype(np.uint64), lengths.astype(np.uint64)]
        )
        self.order = multikey_quicksort(keys)
        padded = padded[self.order]
        lengths = lengths[self.order]
        mismatches = padded[1:] != padded[:-1]
        mismatches[:, -1] = True
        self.common = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )

    def classes(self, depth: int) -> np.ndarray:
        """Return each string's dense rank. Strings tie if they share a ``depth``-byte prefix."""
        ranks = np.zeros(len(self.order), np.int64)
        ranks[self.order[1:]] = np.cumsum(self.common < depth)
        return ranks


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``keys`` lexicographically.

    Each range is partitioned three ways around a pivot in its current column, and only the equal
    partition advances to the next column. Each step is vectorized across all unsorted ranges.
    """
    order = np.arange(len(keys))
    positions = order.copy()
    sizes = np.array([len(keys)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while len(positions):
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        values = keys[order[positions], depths[range_ids]]
        pivots = values[np.cumsum(sizes) - 1 - rng.integers(sizes)][range_ids]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        is_active = (sizes > 1) & (depths < keys.shape[1])
        positions = positions[np.repeat(is_active, sizes)]
        sizes = sizes[is_active]
        depths = depths[is_active]
    return order
