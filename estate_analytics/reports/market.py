"""Reports that compare listings with market snapshots and active requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.functions.measures import amount_ratio, count_rows, rounded_mean
from estate_analytics.functions.parsing import parse_timestamp
from estate_analytics.operators.joins import lookup
from estate_analytics.operators.picking import (
    join_as_of_day,
    latest_per_key,
    with_running_k_smallest,
)
from estate_analytics.reports.joined import MARKET_KEYS, active_demand, available_supply
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source

# Sentinel for a null size that sorts below all real sizes: a request with no minimum size accepts
# any size, and a listing with no size matches only those requests.
_NO_SIZE = -(2**63)


def listing_vs_market_price(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each listing's price with its city's market price as of the listing date."""
    tables = LinkedTables(spark, source)
    snapshots = tables.market_snapshots.filter(F.col("average_price") > 0).select(
        "city_name",
        parse_timestamp("timestamp").cast("date").alias("day"),
        "timestamp",
        F.col("mongo_id").alias("snapshot_id"),
        F.col("average_price").alias("market_price"),
    )
    daily_snapshots = latest_per_key(
        snapshots, ["city_name", "day"], ["timestamp", "snapshot_id"]
    )
    enriched = lookup(
        tables.listings, tables.cities, ["city_id"], "left", row_id="property_id"
    )
    listings = enriched.select(
        "property_id", "city_name", "price", F.expr("listed_date AS day")
    )
    return (
        join_as_of_day(
            listings, daily_snapshots, ["city_name"], "day", row_id="property_id"
        )
        .withColumn("price_ratio", amount_ratio(F.col("price"), F.col("market_price")))
        .drop("day", "timestamp")
    )


def city_supply_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compare active requests with available listings per city and property type.

    Non-positive budgets and prices are placeholders and are excluded from the means.
    """
    tables = LinkedTables(spark, source)
    budget = F.col("max_budget")
    price = F.col("price")
    demand = (
        active_demand(tables)
        .groupBy(*MARKET_KEYS)
        .agg(
            count_rows("active_requests"),
            rounded_mean(F.when(budget > 0, budget)).alias("avg_budget"),
        )
    )
    supply = (
        available_supply(tables)
        .groupBy(*MARKET_KEYS)
        .agg(
            count_rows("available_listings"),
            rounded_mean(F.when(price > 0, price)).alias("avg_price"),
        )
    )
    count_columns = ["active_requests", "available_listings"]
    return (
        demand.join(supply, MARKET_KEYS, "full")
        .fillna(0, count_columns)
        .select(*MARKET_KEYS, *count_columns, "avg_budget", "avg_price")
        .withColumn("requests_per_listing", F.try_divide(*count_columns))
    )


def request_listing_matches(
    spark: SparkSession, source: Source, *, k: int = 3
) -> DataFrame:
    """Return the ``k`` cheapest available listings that match each active request.

    A listing matches if it has the requested city and type, meets the minimum size and is within
    budget. The top ``k`` candidates depend only on market and minimum size, so they are computed
    once per combination and then filtered by budget. This avoids joining each request to every
    listing in its market.
    """
    tables = LinkedTables(spark, source)
    min_size = F.coalesce("min_surface", F.lit(_NO_SIZE)).alias("size")
    requests = active_demand(tables).select(
        "request_id", *MARKET_KEYS, "max_budget", min_size
    )
    offers = (
        available_supply(tables)
        .filter(F.col("price") > 0)
        .select(
            *MARKET_KEYS,
            F.coalesce(F.floor("house_size").cast("long"), F.lit(_NO_SIZE)).alias(
                "size"
            ),
            F.struct("price", "property_id", "house_size").alias("offer"),
        )
    )
    join_keys = [*MARKET_KEYS, "size"]
    candidates = _top_k_cheapest_offers(
        requests.select(*join_keys).distinct(), offers, k
    )
    return (
        lookup(requests, candidates, join_keys, row_id="request_id")
        .select(
            "request_id",
            "max_budget",
            F.posexplode("shortlist").alias("index", "offer"),
        )
        .filter(F.col("offer.price") <= F.col("max_budget"))
        .select(
            "request_id",
            (F.col("index") + 1).alias("match_rank"),
            "offer.property_id",
            "offer.price",
            "offer.house_size",
        )
    )


def _top_k_cheapest_offers(criteria: DataFrame, offers: DataFrame, k: int) -> DataFrame:
    """For each ``criteria`` row, return the ``k`` cheapest offers in its market of at least its size.

    Each task keeps only ``k`` offers per whole square metre before the shuffle, so a market's
    window partition is bounded by its range of sizes, regardless of its listing count.
    """
    size_window = Window.partitionBy(*MARKET_KEYS, "size").orderBy("offer")
    cheapest = offers.withColumn("place", F.row_number().over(size_window)).filter(
        F.col("place") <= k
    )
    is_criteria_row = F.col("offer").isNull()
    market_window = Window.partitionBy(*MARKET_KEYS).orderBy(
        F.desc("size"), is_criteria_row
    )
    combined = cheapest.drop("place").unionByName(criteria, allowMissingColumns=True)
    return (
        with_running_k_smallest(combined, "shortlist", "offer", k, market_window)
        .filter(is_criteria_row)
        .drop("offer")
    )
