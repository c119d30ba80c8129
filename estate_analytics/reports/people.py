"""Customer and owner reports that combine all three source systems.

Each table is aggregated to one row per person or listing before it is joined, which avoids double
counting from join fan-out and skew from very active accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import ENQUIRY_ACTION
from estate_analytics.functions.calendar import format_month
from estate_analytics.functions.measures import count_rows
from estate_analytics.functions.parsing import parse_timestamp
from estate_analytics.operators.picking import match_as_of
from estate_analytics.operators.tallies import mean_of, pre_aggregate, total_rows
from estate_analytics.reports.joined import ratings_by_request
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source


def customer_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per customer with request, feedback and site activity metrics."""
    tables = LinkedTables(spark, source)
    request_stats_df = (
        ratings_by_request(tables, "left")
        .groupBy("customer_id")
        .agg(
            count_rows("total_requests"),
            F.max("request_date").alias("last_request_date"),
            total_rows("feedback_count"),
            mean_of("rating", "avg_rating"),
        )
    )
    activity_stats_df = tables.activity.groupBy("customer_id").agg(
        F.count_distinct("mongo_id").alias("site_events"),
        F.max(parse_timestamp("timestamp")).alias("last_seen"),
    )
    return (
        tables.customers.select("customer_id", "full_name")
        .join(request_stats_df, "customer_id", "left")
        .join(activity_stats_df, "customer_id", "left")
        .fillna(0, ["total_requests", "feedback_count", "site_events"])
    )


def owner_portfolio(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per owner with listing, available value, price drop and review metrics."""
    tables = LinkedTables(spark, source)
    price_drops_df = (
        tables.price_changes.filter(F.col("new_price") < F.col("previous_price"))
        .groupBy("property_id")
        .agg(count_rows("cuts"))
    )
    owner_stats_df = (
        tables.listings.join(price_drops_df, "property_id", "left")
        .join(
            pre_aggregate(tables.reviews, ["property_id"], "rating"),
            "property_id",
            "left",
        )
        .groupBy("owner_id")
        .agg(
            count_rows("listings"),
            F.sum(F.when(F.col("is_available"), F.col("price"))).alias(
                "available_value"
            ),
            F.sum("cuts").alias("price_drops"),
            total_rows("total_reviews"),
            mean_of("rating", "avg_rating"),
        )
    )
    zero_fill_cols = ["listings", "available_value", "price_drops", "total_reviews"]
    return (
        tables.owners.select("owner_id", "full_name")
        .join(owner_stats_df, "owner_id", "left")
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in zero_fill_cols})
    )


def enquiry_to_request_conversion(
    spark: SparkSession, source: Source, *, days: int = 7
) -> DataFrame:
    """Return the enquiry-to-request conversion rate within ``days`` days, by month and customer city."""
    tables = LinkedTables(spark, source)
    daily_enquiries_df = (
        tables.activity.filter(F.col("action") == ENQUIRY_ACTION)
        .groupBy("customer_id", parse_timestamp("timestamp").cast("date").alias("day"))
        .agg(F.count_distinct("mongo_id").alias("enquiries"))
    )
    request_dates_df = tables.requests.select(
        "customer_id", F.col("request_date").alias("day"), "request_date"
    ).distinct()
    has_converted = F.datediff("request_date", "day") <= days
    return (
        match_as_of(
            daily_enquiries_df, request_dates_df, ["customer_id"], "day", forward=True
        )
        .join(tables.customers, "customer_id")
        .groupBy(format_month(F.col("day")).alias("enquiry_month"), "city")
        .agg(
            F.sum("enquiries").alias("enquiries"),
            F.sum(F.when(has_converted, F.col("enquiries")).otherwise(0)).alias(
                "converted"
            ),
        )
        .withColumn("conversion_rate", F.col("converted") / F.col("enquiries"))
    )
