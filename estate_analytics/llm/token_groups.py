"""Align two tokenizations of the same texts into groups and count the token links in each group."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from estate_analytics.llm.arrays import (
    sizes_to_offsets,
    offsets_to_run_indices,
    spans,
    concat_pieces,
)

# Two token ids and a text index are bit-packed into one integer, in that order.
ID_BITS = 21
# Groups with more links than this are aggregated by distinct id before the cross product.
_MOST_LISTED_LINKS = 64
_SEPARATORS = (",", "|", ";", "")


class TokenBatch(NamedTuple):
    """Concatenated token ``ids``, per-text offsets (``bounds``) and byte ``widths`` by token id."""

    ids: np.ndarray
    bounds: np.ndarray
    widths: np.ndarray


class LinkCounts(NamedTuple):
    """The link count (``times``) for each token id ``pair`` and ``text``, sorted by pair."""

    pair: np.ndarray
    text: np.ndarray
    times: np.ndarray


@dataclass(frozen=True)
class AlignedGroups:
    """Two tokenizations split into aligned groups.

    Group ``g`` contains tokens ``a_cuts[g]:a_cuts[g + 1]`` of ``a``, and likewise for ``b``.
    """

    a: TokenBatch
    b: TokenBatch
    a_cuts: np.ndarray
    b_cuts: np.ndarray

    @classmethod
    def cut(cls, a: TokenBatch, b: TokenBatch) -> AlignedGroups:
        """Split at every token boundary shared by both sides, including the end of each text.

        This is a hash join on end byte offsets: one side builds an offset-to-index table and the
        other probes it in ascending order. The shared boundaries therefore come out sorted, with
        their index on each side.
        """
        a_ends, b_ends = (
            pa.array(sizes_to_offsets(side.widths[side.ids])) for side in (a, b)
        )
        b_indices = pc.index_in(a_ends, value_set=b_ends).fill_null(-1).to_numpy()
        a_cuts = np.flatnonzero(b_indices >= 0)
        return cls(a, b, a_cuts, b_indices[a_cuts].astype(np.int64))

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first group, followed by the total number of groups."""
        return np.searchsorted(self.a_cuts, self.a.bounds)

    def links(self) -> LinkCounts:
        """Count, per text, all pairs of an ``a`` token and a ``b`` token in the same group."""
        a_sizes = np.diff(self.a_cuts)
        b_sizes = np.diff(self.b_cuts)
        is_large = a_sizes * b_sizes > _MOST_LISTED_LINKS
        a_keys = self.a.ids.astype(np.int64) << 2 * ID_BITS | offsets_to_run_indices(
            self.a.bounds
        )
        b_keys = self.b.ids.astype(np.int64) << ID_BITS
        fanout = np.repeat(np.where(is_large, 0, b_sizes), a_sizes)
        linked_b_keys = b_keys[spans(np.repeat(self.b_cuts[:-1], a_sizes), fanout)]
        keys, counts = np.unique(
            np.repeat(a_keys, fanout) | linked_b_keys, return_counts=True
        )
        if is_large.any():
            large_group_links = [
                self._tallied(group, a_keys, b_keys)
                for group in np.flatnonzero(is_large)
            ]
            all_keys, all_counts = map(
                np.concatenate, zip((keys, counts), *large_group_links)
            )
            keys, inverse = np.unique(all_keys, return_inverse=True)
            counts = np.zeros(len(keys), np.int64)
            np.add.at(counts, inverse, all_counts)
        return LinkCounts(keys >> ID_BITS, keys & (1 << ID_BITS) - 1, counts)

    def _tallied(
        self, group: int, a_keys: np.ndarray, b_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the link keys and counts of a large group, aggregating each side first.

        A long run of one character can form a single group, but it has only a few distinct ids.
        """
        (a_unique, a_counts), (b_unique, b_counts) = (
            np.unique(keys[cuts[group] : cuts[group + 1]], return_counts=True)
            for keys, cuts in ((a_keys, self.a_cuts), (b_keys, self.b_cuts))
        )
        return (
            np.bitwise_or.outer(a_unique, b_unique).ravel(),
            np.outer(a_counts, b_counts).ravel(),
        )

    def as_text(self) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        sizes = np.column_stack([np.diff(self.a_cuts), np.diff(self.b_cuts)]).ravel()
        is_from_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        indices = np.empty(len(is_from_a), np.int32)
        indices[is_from_a], indices[~is_from_a] = self.a.ids, self.b.ids
        indices *= len(_SEPARATORS)
        ends = np.cumsum(sizes) - 1
        offsets = self.a.bounds + self.b.bounds
        indices[ends[0::2]] += _SEPARATORS.index("|")
        indices[ends[1::2]] += _SEPARATORS.index(";")
        indices[offsets[1:][np.diff(offsets) > 0] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        id_strings = _build_id_strings(max(len(self.a.widths), len(self.b.widths)))
        return concat_pieces(id_strings, indices, offsets).cast(pa.string())


@lru_cache(maxsize=1)
def _build_id_strings(count: int) -> pa.Array:
    id_strings = [
        f"{token_id}{separator}"
        for token_id in range(count)
        for separator in _SEPARATORS
    ]
    return pa.array(id_strings, pa.large_binary())
