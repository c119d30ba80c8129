"""Exact moving medians over a window of days, without loading a group or window into one task.

Each group's values are range-partitioned into blocks. A range frame over daily counts gives each
block's value count in each day's window, which identifies the block containing the median and its
rank there. Only those blocks are then searched, in date spans that overlap by the window width.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estate_analytics.operators.blocks import ROWS_PER_BLOCK, assign_balanced_blocks
from estate_analytics.sinks.scratch import ScratchDir

_CELL_KEYS = ["group", "block", "span"]


def moving_median(
    rows: DataFrame,
    keys: Sequence[str],
    day: str,
    value_col: str,
    *,
    days: int,
    scratch: ScratchDir,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return the ``count`` and ``median`` over the trailing ``days`` per group and day with data.

    For an even count, the median is the mean of the two middle values. Rows with a null day or
    value are dropped, and a null key forms its own group.
    """
    epoch_day = F.unix_date(day).alias("day")
    value = F.col(value_col).alias("value")
    value_counts = scratch.keep(
        rows.dropna(subset=[day, value_col]).groupBy(*keys, value, epoch_day).count()
    )
    block = assign_balanced_blocks(
        value_counts, [*keys, "value", "day"], rows_per_block
    ).alias("block")
    group = F.struct(*keys).alias("group")
    value_counts = scratch.keep(
        value_counts.select(group, block, "day", "value", "count")
    )
    span = F.floor(F.col("day") / days)
    span_values = value_counts.withColumn("span", F.explode(F.array(span, span + 1)))

    output_days = value_counts.select("group", "day", span.alias("span")).distinct()
    grid = output_days.join(
        span_values.select(*_CELL_KEYS).distinct(), ["group", "span"]
    )
    median_ranks = scratch.keep(
        _locate_median_ranks(value_counts, grid, days).withColumn("span", span)
    )
    candidates = span_values.join(
        scratch.keep(median_ranks.select(*_CELL_KEYS).distinct()),
        _CELL_KEYS,
        "left_semi",
    )

    def select_values_by_rank(ranks: pa.Table, values: pa.Table) -> pa.Table:
        values = values.select(["day", "value", "count"]).sort_by("value")
        dates = values["day"].to_numpy()
        counts = values["count"].to_numpy()
        indices = [
            np.searchsorted(
                np.cumsum(counts * ((end_day - days < dates) & (dates <= end_day))),
                rank,
            )
            for end_day, rank in zip(
                ranks["day"].to_pylist(), ranks["rank"].to_pylist(), strict=True
            )
        ]
        return ranks.append_column("value", values["value"].take(indices))

    schema = StructType([*median_ranks.schema, value_counts.schema["value"]])
    return (
        median_ranks.groupBy(*_CELL_KEYS)
        .cogroup(candidates.groupBy(*_CELL_KEYS))
        .applyInArrow(select_values_by_rank, schema)
        .groupBy("group", "day", "count")
        .agg((F.sum("value") / 2).alias("median"))
        .select("group.*", F.date_from_unix_date("day").alias(day), "count", "median")
    )


def _locate_median_ranks(
    value_counts: DataFrame, grid: DataFrame, days: int
) -> DataFrame:
    """Return the ``block`` and within-block ``rank`` of each day's lower and upper median."""
    trailing_window = (
        Window.partitionBy("group", "block").orderBy("day").rangeBetween(1 - days, 0)
    )
    day_window = Window.partitionBy("group", "day")
    count = F.col("count")
    block_offset = F.sum("in_block").over(day_window.orderBy("block")) - F.col(
        "in_block"
    )
    median_ranks = F.array(F.shiftright(count + 1, 1), F.shiftright(count, 1) + 1)
    return (
        value_counts.unionByName(grid, allowMissingColumns=True)
        .groupBy("group", "block", "day")
        .agg(F.sum("count").alias("count"))
        .withColumn("in_block", F.sum("count").over(trailing_window))
        .filter(F.col("in_block") > 0)
        .withColumns(
            {"count": F.sum("in_block").over(day_window), "below": block_offset}
        )
        .withColumn("middle", F.explode(median_ranks))
        .withColumn("rank", F.col("middle") - F.col("below"))
        .filter(F.col("rank").between(1, F.col("in_block")))
        .select("group", "block", "day", "count", "rank")
    )
