"""Register DataFrames as temporary views for SQL queries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.measures import count_rows
from estate_analytics.operators.joins import union_all


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Create or replace a session-scoped temporary view for each name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def drop_views(spark: SparkSession, names: Iterable[str]) -> None:
    """Drop the named temporary views if they exist."""
    for name in names:
        spark.catalog.dropTempView(name)


def count_view_rows(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return the row count of each named view."""
    return union_all(
        spark.table(name).agg(F.lit(name).alias("view_name"), count_rows("row_count"))
        for name in names
    )
