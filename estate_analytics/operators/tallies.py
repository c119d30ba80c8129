"""Pre-aggregate before a join and derive subtotals from the partial aggregates.

A partial aggregate holds a row count plus the sum and count of each measure. These are additive,
so a large table can be reduced to one row per join key before the shuffle and still give exact
means at any coarser grain. A hot key becomes one row, and a cube expands aggregates, not raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType

from estate_analytics.functions.measures import rounded_ratio

_PREFIX = "tally_"
ROWS = f"{_PREFIX}rows"


def _sum_column_name(measure: str) -> str:
    return f"{_PREFIX}sum_{measure}"


def _count_column_name(measure: str) -> str:
    return f"{_PREFIX}count_{measure}"


def pre_aggregate(
    df: DataFrame, keys: Sequence[Column | str], *measures: str
) -> DataFrame:
    """Return one row of partial aggregates for each combination of the keys."""
    return df.groupBy(*keys).agg(
        F.count("*").alias(ROWS),
        *[F.sum(measure).alias(_sum_column_name(measure)) for measure in measures],
        *[F.count(measure).alias(_count_column_name(measure)) for measure in measures],
    )


def reaggregate(aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial aggregates by a different set of keys."""
    agg_cols = [name for name in aggregates.columns if name.startswith(_PREFIX)]
    return aggregates.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in agg_cols]
    )


def negate_aggregates(aggregates: DataFrame) -> DataFrame:
    """Negate partial aggregates, so that adding them retracts the originals."""
    agg_cols = [name for name in aggregates.columns if name.startswith(_PREFIX)]
    return aggregates.withColumns({name: -F.col(name) for name in agg_cols})


def aggregate_column_types(measure: str) -> dict[str, DataType]:
    """Return the column names and types used to store a monetary measure's partial aggregates."""
    return {
        ROWS: LongType(),
        _sum_column_name(measure): DecimalType(24, 2),
        _count_column_name(measure): LongType(),
    }


def total_rows(name: str) -> Column:
    """Return an aggregate expression for a group's source row count, or 0 if it has no rows."""
    return F.coalesce(F.sum(ROWS), F.lit(0)).alias(name)


def mean_of(measure: str, name: str) -> Column:
    """Return an aggregate expression for a measure's rounded mean over a group's source rows."""
    return rounded_ratio(
        F.sum(_sum_column_name(measure)), F.sum(_count_column_name(measure))
    ).alias(name)


def mean_exceeds(measure: str, threshold: float) -> Column:
    """Return an aggregate predicate for an unrounded mean above ``threshold``, without dividing."""
    return F.sum(_sum_column_name(measure)) > F.sum(
        _count_column_name(measure)
    ) * F.lit(threshold).cast("decimal(16,4)")


def rollup(
    aggregates: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    include_grouping_id: bool,
) -> DataFrame:
    """Compute the measures for every prefix of the keys, including the grand total."""
    return (
        reaggregate(aggregates, keys)
        .rollup(*keys)
        .agg(*measures, *_grouping_id_columns(include_grouping_id))
    )


def cube(
    aggregates: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    include_grouping_id: bool,
) -> DataFrame:
    """Compute the measures for every subset of the keys."""
    return (
        reaggregate(aggregates, keys)
        .cube(*keys)
        .agg(*measures, *_grouping_id_columns(include_grouping_id))
    )


def _grouping_id_columns(include_grouping_id: bool) -> list[Column]:
    return [F.grouping_id().alias("grouping_id")] if include_grouping_id else []
