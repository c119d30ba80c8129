"""Running totals and consecutive row numbers that avoid processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.operators.blocks import ROWS_PER_BLOCK, assign_balanced_blocks


def with_total_before(
    rows: DataFrame,
    name: str,
    amount: Column,
    *,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each group, which is 0 for the first row.

    ``order_by`` must be unique within a group, and ``block`` must range-partition that order. Each
    block is summed independently, starting from an offset row with the total of preceding blocks.
    """

    def sum_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        total = F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(total, F.lit(0))

    with_blocks = rows.withColumns(
        {"_block": block, "_amount": amount, "_is_row": F.lit(True)}
    )
    block_offsets = (
        with_blocks.groupBy(*keys, "_block")
        .agg(F.sum("_amount").alias("_amount"))
        .withColumns(
            {"_amount": sum_preceding(keys, ["_block"]), "_is_row": F.lit(False)}
        )
    )
    return (
        with_blocks.unionByName(block_offsets, allowMissingColumns=True)
        .withColumn(name, sum_preceding([*keys, "_block"], ["_is_row", *order_by]))
        .filter("_is_row")
        .drop("_block", "_amount", "_is_row")
    )


def assign_surrogate_keys(
    rows: DataFrame,
    order_by: Sequence[str],
    name: str,
    start: int = 1,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Number rows consecutively from ``start``. Deterministic if ``order_by`` is unique."""
    block = assign_balanced_blocks(rows, order_by, rows_per_block)
    numbered = with_total_before(
        rows, name, F.lit(1), keys=[], order_by=order_by, block=block
    )
    return numbered.withColumn(name, F.col(name) + start)
