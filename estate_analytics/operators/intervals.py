"""Count the periods that overlap each interval without materialising the pairs.

Time is bucketed into bins of 1, 4, 16, 64 days and so on. At each level, a period is assigned to
the bin containing its start date. The start dates that overlap an interval form a range, which a
few whole bins cover exactly. Each overlapping pair therefore shares exactly one bin, where a
running total counts it. The cost is O(rows * log(longest interval)), however many pairs overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.operators.blocks import ROWS_PER_BLOCK, assign_balanced_blocks
from estate_analytics.operators.picking import join_as_of_day
from estate_analytics.operators.running_totals import with_total_before

_BITS_PER_LEVEL = 2


def with_overlap_count(
    intervals: DataFrame,
    name: str,
    periods: DataFrame,
    keys: Sequence[str],
    *,
    days: int,
    row_id: str,
) -> DataFrame:
    """Add the number of periods with matching non-null keys that overlap each interval.

    An interval spans ``first_day`` to ``last_day`` inclusive, and a period lasts ``days`` days from
    its ``first_day``. The count is the number of periods started by the interval's last day, minus
    those that ended before its first day.
    """
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_day"))
    daily = periods.dropna(subset="first_day").groupBy(
        *keys, F.col("first_day").alias("_day")
    )
    start_cutoffs = {
        "_begun": F.col("last_day"),
        "_ended": F.date_sub("first_day", days),
    }
    for count_col, cutoff in start_cutoffs.items():
        totals = daily.count().select(*keys, "_day", running_count.alias(count_col))
        with_cutoff = intervals.withColumn("_day", cutoff)
        intervals = join_as_of_day(
            with_cutoff, totals, keys, "_day", row_id=row_id
        ).fillna(0, count_col)
    overlap_count = F.col("_begun") - F.col("_ended")
    return intervals.withColumn(name, overlap_count).drop("_day", "_begun", "_ended")


def count_overlaps_with_min_amount(
    intervals: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    *,
    days: int,
    row_id: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Like ``with_overlap_count``, but only for periods with at least the interval's ``amount``.

    Returns a ``count`` per unique ``row_id``, omitting intervals with a null key or amount.
    Large groups are split into blocks by amount, so no single task processes a whole group.
    """
    start = F.unix_date("first_day")
    high = F.unix_date("last_day").alias("high")
    query_ranges = intervals.select(
        *keys, "amount", row_id, (start - days + 1).alias("low"), high
    )
    period_counts = periods.groupBy(*keys, "amount", start.alias("low")).count()
    combined = (
        query_ranges.unionByName(period_counts, allowMissingColumns=True)
        .dropna(subset=[*keys, "amount", "low"])
        .withColumn("amount", -F.col("amount"))
    )
    max_length = (
        query_ranges.agg(F.max(F.col("high") - F.col("low") + 1)).first()[0] or 1
    )
    shifts = range(0, max_length.bit_length(), _BITS_PER_LEVEL)
    # Periods have a null row ID, so they sort before intervals with the same amount.
    sort_cols = ["amount", row_id, "low"]
    is_period = F.col(row_id).isNull()
    start_bin = F.array(F.expr("shiftright(low, shift)"))
    binned = (
        combined.withColumn(
            "block",
            assign_balanced_blocks(combined, [*keys, *sort_cols], rows_per_block),
        )
        .withColumn("shift", F.explode(F.lit(list(shifts))))
        .withColumn(
            "bin",
            F.explode(
                F.when(is_period, start_bin).otherwise(_covering_bins(shifts[-1]))
            ),
        )
    )
    totals = with_total_before(
        binned,
        "reaching",
        F.col("count"),
        keys=[*keys, "shift", "bin"],
        order_by=sort_cols,
        block=F.col("block"),
    )
    return (
        totals.filter(~is_period).groupBy(row_id).agg(F.sum("reaching").alias("count"))
    )


def _covering_bins(max_shift: int) -> Column:
    """Return this level's bins within ``[low, high]`` whose parent bin is not also within it."""

    def bin_range(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())

    start = -F.expr("shiftright(-low, shift)")
    end = F.expr("shiftright(high + 1, shift)")
    fanout = 2**_BITS_PER_LEVEL
    inner_start = start + F.pmod(-start, fanout)
    inner_end = end - F.pmod(end, fanout)
    covers_parent_bin = (inner_start < inner_end) & (F.col("shift") < max_shift)
    edge_bins = F.concat(bin_range(start, inner_start), bin_range(inner_end, end))
    return F.when(covers_parent_bin, edge_bins).otherwise(bin_range(start, end))
