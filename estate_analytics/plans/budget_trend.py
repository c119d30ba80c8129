"""Compute the moving median of customer budgets per preferred city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import REQUESTS
from estate_analytics.operators.moving_medians import moving_median
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.tables import Source, read_table


def moving_median_budget(
    spark: SparkSession, source: Source, output: Output = None, *, days: int = 90
) -> DataFrame:
    """Return the exact trailing ``days``-day median of positive budgets per city and date."""
    requests = read_table(spark, source, REQUESTS).filter(F.col("max_budget") > 0)
    with ScratchDir(spark) as scratch:
        medians = moving_median(
            requests,
            ["preferred_city"],
            "request_date",
            "max_budget",
            days=days,
            scratch=scratch,
        ).select(
            "preferred_city",
            "request_date",
            F.col("count").alias("period_requests"),
            F.col("median").cast("decimal(13,3)").alias("median_budget"),
        )
        return Warehouse.at(spark, output).replace("moving_median_budget", medians)
