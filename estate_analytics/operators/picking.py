"""Per-group selection: latest record, as-of joins and running k smallest values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from estate_analytics.operators.joins import lookup


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key by ``order_by``, with nulls sorting first.

    Uses an aggregate rather than a window, so each task shuffles only one candidate per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *other_cols)).alias("_latest"))
        .select(*[name if name in keys else f"_latest.{name}" for name in df.columns])
    )


def match_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    day_col: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Match each ``left`` row to its group's latest ``right`` row on or before its day.

    With ``forward``, match the earliest row on or after it instead. Unmatched rows get nulls, and
    rows with a null key or day are dropped. Both sides must have one row per group and day, so the
    date range bounds the size of each window partition.
    """
    join_keys = [*keys, day_col]
    value_cols = [name for name in right.columns if name not in join_keys]
    is_left_row = F.col("_mark").isNull()
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(day_col) if forward else F.asc(day_col), is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        right.select(*join_keys, F.struct(*value_cols).alias("_mark"))
        .unionByName(left, allowMissingColumns=True)
        .dropna(subset=join_keys)
        .withColumn("_nearest", F.last("_mark", ignorenulls=True).over(as_of_window))
        .filter(is_left_row)
        .select(*left.columns, "_nearest.*")
    )


def join_as_of_day(
    left: DataFrame, right: DataFrame, keys: Sequence[str], day_col: str, *, row_id: str
) -> DataFrame:
    """Left-join each row to its group's latest ``right`` row on or before its day.

    Unlike in ``match_as_of``, ``left`` may have any number of rows per group and day.
    """
    join_keys = [*keys, day_col]
    matches = match_as_of(left.select(*join_keys).distinct(), right, keys, day_col)
    return lookup(left, matches, join_keys, "left", row_id=row_id, nulls_match=True)


def with_running_k_smallest(
    df: DataFrame, name: str, value_col: str, k: int, window: WindowSpec
) -> DataFrame:
    """Add an ascending array of the ``k`` smallest non-null values up to and including each row.

    Computes ``k`` running minimums over a single sort. At each rank, the smaller of the candidate
    and the previous minimum is kept, and the larger becomes the candidate for the next rank.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    candidate = F.col("_contender")
    prev_min = F.col("_holder")
    next_candidate = F.when(
        candidate.isNotNull() & prev_min.isNotNull(), F.greatest(candidate, prev_min)
    )
    rank_cols = [f"_place_{rank}" for rank in range(k)]
    df = df.withColumn("_contender", F.col(value_col))
    for rank_col in rank_cols:
        df = df.withColumn(
            "_holder", F.min(candidate).over(preceding_rows)
        ).withColumns(
            {rank_col: F.least(candidate, prev_min), "_contender": next_candidate}
        )
    smallest = F.array_compact(F.array(*rank_cols))
    return df.withColumn(name, smallest).drop("_contender", "_holder", *rank_cols)
