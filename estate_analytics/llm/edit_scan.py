"""Find strings at edit distance 1 from a query using dynamic programming over a sorted list.

Row ``d`` of the edit distance matrix depends only on a string's first ``d`` characters, so each
string reuses the rows for its common prefix with the previous string. Only the three-cell diagonal
band can be within distance 1. Once all three exceed it, every string with that prefix is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from os.path import commonprefix

_DISTANCE_CAP = 2


class SortedStringIndex:
    """Distinct strings in ascending order, with their longest common prefix (LCP) array."""

    def __init__(self, strings: Sequence[str]):
        self._strings = strings
        self._shared = [0, *(len(commonprefix(pair)) for pair in pairwise(strings)), 0]
        # For each index, the next index with a smaller LCP value.
        self._next_shorter = [len(strings)] * len(strings)
        stack: list[int] = []
        for index in range(len(strings)):
            while stack and self._shared[stack[-1]] > self._shared[index]:
                self._next_shorter[stack.pop()] = index
            stack.append(index)

    def one_edit_from(self, query: str) -> Iterator[int]:
        """Yield the indices of strings exactly one insertion, deletion or substitution away."""
        strings = self._strings
        lcp = self._shared
        query_len = len(query)
        padded_query = [None, *query, None, None, None]
        # Row d holds the distances to the query prefixes of length d - 1, d and d + 1.
        rows, index = [(_DISTANCE_CAP, 0, 1)], 0
        while index < len(strings):
            candidate = strings[index]
            del rows[lcp[index] + 1 :]
            left, diagonal, right = rows[-1]
            for depth in range(len(rows) - 1, len(candidate)):
                char = candidate[depth]
                left = min(left + (char != padded_query[depth]), diagonal + 1)
                diagonal = min(
                    diagonal + (char != padded_query[depth + 1]), right + 1, left + 1
                )
                right = min(right + (char != padded_query[depth + 2]), diagonal + 1)
                if left > 1 and diagonal > 1 and right > 1:
                    index += 1
                    while lcp[index] > depth:
                        index = self._next_shorter[index]
                    break
                rows.append((left, diagonal, right))
            else:
                if (
                    abs(query_len - len(candidate)) <= 1
                    and rows[-1][query_len - len(candidate) + 1] == 1
                ):
                    yield index
                index += 1
