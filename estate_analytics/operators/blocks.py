"""Range-partition a sort order into blocks to parallelise ordered operations on large groups.

A block expression is non-decreasing in the sort order and maps equal values to the same block.
Operators process the blocks in parallel, then combine one summary row per block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

ROWS_PER_BLOCK = 20_000
_MAX_BLOCKS = 16_384
_SAMPLES_PER_BLOCK = 16
_AMOUNT_BLOCK_WIDTH = 1_000


def assign_amount_blocks(amount: Column) -> Column:
    """Assign fixed-width blocks of at most 100,000 distinct amounts, without scanning the data."""
    return F.floor(amount / _AMOUNT_BLOCK_WIDTH).cast("long")


def assign_balanced_blocks(
    df: DataFrame, order_by: Sequence[str], rows_per_block: int = ROWS_PER_BLOCK
) -> Column:
    """Assign blocks with roughly equal row counts for any ascending sort order.

    Boundaries come from a bounded sample, which affects balance but never results.
    They are embedded as literals, so a recomputed task assigns each row to the same block.
    """
    sort_keys_df = df.select(*order_by)
    return _find_block_index(
        _sample_boundaries(sort_keys_df, rows_per_block), sort_keys_df.schema
    )


def assign_blocks_in_large_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> Column:
    """Assign balanced blocks within each large ``key`` group. Smaller groups get a single block."""
    sort_keys_df = df.select(key, *order_by)
    boundaries = _sample_boundaries(sort_keys_df, rows_per_block)
    boundary_counts = Counter(boundary.place[key] for boundary in boundaries)
    large_groups = [group for group, count in boundary_counts.items() if count > 1]
    if not large_groups:
        return F.lit(0)
    is_large = F.col(key).isin(large_groups) | F.col(key).isNull()
    return F.when(
        is_large, _find_block_index(boundaries, sort_keys_df.schema)
    ).otherwise(0)


def _sample_boundaries(sort_keys_df: DataFrame, rows_per_block: int) -> list[Row]:
    """Sample evenly spaced sort keys, each as a ``place`` struct and its ``json`` encoding."""
    n_rows = sort_keys_df.count()
    n_blocks = min(_MAX_BLOCKS, math.ceil(n_rows / rows_per_block))
    if n_blocks <= 1:
        return []
    sample = (
        sort_keys_df.sample(
            fraction=min(1.0, n_blocks * _SAMPLES_PER_BLOCK / n_rows), seed=0
        )
        .select(F.struct("*").alias("place"))
        .withColumn("json", F.to_json("place"))
        .collect()
    )
    sample.sort(key=lambda row: [(value is not None, value) for value in row.place])
    stride = max(1, len(sample) // n_blocks)
    return sample[stride::stride]


def _find_block_index(boundaries: list[Row], schema: StructType) -> Column:
    if not boundaries:
        return F.lit(0)
    # Use a single JSON literal to avoid one JVM call per boundary value.
    boundaries_json = F.lit(
        "[" + ",".join(boundary.json for boundary in boundaries) + "]"
    )
    sorted_boundaries = F.sort_array(F.from_json(boundaries_json, ArrayType(schema)))
    return count_at_or_below(
        sorted_boundaries, len(boundaries), F.struct(*schema.names)
    )


def count_at_or_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    steps = [1 << power for power in range(length.bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
