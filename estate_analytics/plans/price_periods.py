"""Measure the demand for each listing during each period of constant price."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.functions.calendar import REPORTING_DATE
from estate_analytics.functions.parsing import parse_date
from estate_analytics.operators.blocks import ROWS_PER_BLOCK
from estate_analytics.operators.intervals import (
    count_overlaps_with_min_amount,
    with_overlap_count,
)
from estate_analytics.operators.joins import lookup
from estate_analytics.operators.picking import latest_per_key
from estate_analytics.reports.joined import MARKET_KEYS
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source


def price_period_demand(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    open_days: int = 30,
    today: date | None = REPORTING_DATE,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Count open requests in the same market per price period, and those with sufficient budget.

    A period runs from a price change to the day before the next one, capped at ``today``. A request
    stays open for ``open_days``. Listings without a city name or type name match no requests.
    """
    tables = LinkedTables(spark, source)
    overlap_options = {"days": open_days, "row_id": "mongo_id"}
    requests = tables.requests.select(
        "preferred_city", "property_type", "request_date", "max_budget"
    ).toDF(*MARKET_KEYS, "first_day", "amount")
    with ScratchDir(spark) as scratch:
        periods = scratch.keep(_build_price_periods(tables, today or date.today()))
        affordable_counts = count_overlaps_with_min_amount(
            periods,
            requests,
            MARKET_KEYS,
            **overlap_options,
            rows_per_block=rows_per_block,
        )
        demand = (
            with_overlap_count(
                periods, "open_requests", requests, MARKET_KEYS, **overlap_options
            )
            .join(affordable_counts, "mongo_id", "left")
            .select(
                "property_id",
                "first_day",
                "last_day",
                F.col("amount").alias("price"),
                "open_requests",
                F.coalesce("count", F.lit(0)).alias("affordable_requests"),
            )
        )
        return Warehouse.at(spark, output).replace("price_period_demand", demand)


def _build_price_periods(tables: LinkedTables, today: date) -> DataFrame:
    """Build price periods, keeping only the last price change per listing and day."""
    changes = tables.price_changes.select(
        "mongo_id",
        "property_id",
        parse_date("modification_date").alias("first_day"),
        F.col("new_price").alias("amount"),
    )
    effective_changes = changes.dropna().filter(F.col("first_day") <= today)
    next_start = F.lead("first_day").over(
        Window.partitionBy("property_id").orderBy("first_day")
    )
    listings = tables.listings
    for join_key, dim_df in {
        "city_id": tables.cities,
        "property_type_id": tables.property_types,
    }.items():
        listings = lookup(
            listings,
            dim_df,
            [join_key],
            "left",
            row_id="property_id",
            keys_like=tables.listings,
        )
    markets = listings.select("property_id", "city_name", "type_name").toDF(
        "property_id", *MARKET_KEYS
    )
    return (
        latest_per_key(effective_changes, ["property_id", "first_day"], ["mongo_id"])
        .withColumn("last_day", F.coalesce(F.date_sub(next_start, 1), F.lit(today)))
        .join(markets, "property_id")
    )
