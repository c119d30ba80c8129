"""Range predicates that let scans of sorted Parquet files skip pages irrelevant to a batch."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_CELLS = 512
_BITS_PER_WIDENING = 4


def build_range_filter(column: str, values: DataFrame) -> Column:
    """Build a predicate on ``column`` that matches a superset of the given integer values.

    The predicate ORs a bounded number of ranges, which widen as the values become more scattered.
    """
    for bits in count(0, _BITS_PER_WIDENING):
        buckets_df = (
            values.toDF("value").dropna().select(F.shiftright("value", bits)).distinct()
        )
        buckets = sorted(bucket for (bucket,) in buckets_df.take(_MAX_CELLS + 1))
        if len(buckets) <= _MAX_CELLS:
            break
    starts = sorted(set(buckets) - {bucket + 1 for bucket in buckets})
    ends = sorted(set(buckets) - {bucket - 1 for bucket in buckets})
    ranges = [
        f"{column} >= {start << bits} AND {column} <= {((end + 1) << bits) - 1}"
        for start, end in zip(starts, ends, strict=True)
    ]
    return F.expr(_build_balanced_or(ranges or ["false"]))


def _build_balanced_or(conditions: list[str]) -> str:
    """Combine conditions into a balanced OR tree, as a long chain is too deep for the planner."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:middle])} OR {_build_balanced_or(conditions[middle:])})"
