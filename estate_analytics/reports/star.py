"""Star schema fact and dimension tables for the analytical layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import REQUESTS
from estate_analytics.functions.measures import count_rows, rounded_mean
from estate_analytics.functions.parsing import parse_date
from estate_analytics.operators.tallies import mean_of, total_rows
from estate_analytics.reports.joined import (
    budgets_by_customer,
    feedback_with_requests,
    listings_with_city_and_type,
    left_join_feedback,
    with_listings,
)
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source, read_table


def property_price_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Return price changes joined to their listing's price and city. Invalid dates become null."""
    tables = LinkedTables(spark, source)
    return with_listings(tables.price_changes, tables).select(
        "property_id",
        F.col("price").alias("current_price"),
        "previous_price",
        "new_price",
        parse_date("modification_date").alias("modification_date"),
        "city_id",
    )


def property_requests_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's budget and surface area, once per rating or once if it has no feedback."""
    tables = LinkedTables(spark, source)
    return left_join_feedback(tables.requests, tables).select(
        "request_id", "customer_id", "max_budget", "min_surface", "rating"
    )


def view_fact_requests_feedback(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per request with its feedback count and average rating."""
    tables = LinkedTables(spark, source)
    feedback_stats_df = tables.feedback.groupBy("request_id").agg(
        count_rows("feedback_count"), rounded_mean("rating").alias("avg_rating")
    )
    return (
        tables.requests.select("request_id", "property_type", "request_date")
        .join(feedback_stats_df, "request_id", "left")
        .fillna({"feedback_count": 0})
    )


def view_fact_budget_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per request, with the same measures as the dimensions it rolls up to.

    The grain is the request's primary key, so no aggregation or shuffle is needed.
    """
    return read_table(spark, source, REQUESTS).select(
        "request_id",
        "property_type",
        "preferred_city",
        F.lit(1).cast("long").alias("total_requests"),
        F.col("max_budget").alias("avg_budget"),
    )


def dim_customers_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Return all customers, keyed by ``customer_id``."""
    return LinkedTables(spark, source).customers


def dim_properties_extended(spark: SparkSession, source: Source) -> DataFrame:
    """Return listings with their city and property type names, excluding unmatched listings."""
    attribute_cols = [
        "price",
        "beds",
        "baths",
        "house_size",
        "listed_date",
        "is_available",
    ]
    return listings_with_city_and_type(LinkedTables(spark, source)).select(
        "property_id", *attribute_cols, "city_name", "state", "type_name"
    )


def dim_feedback_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return feedback that matches a request, with the request's customer and preferred city."""
    tables = LinkedTables(spark, source)
    return feedback_with_requests(tables).select(
        *tables.feedback.columns, "customer_id", "preferred_city"
    )


def view_dim_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the request count and average budget per customer city with requests."""
    return (
        budgets_by_customer(LinkedTables(spark, source), valid_only=False)
        .groupBy("city")
        .agg(total_rows("total_requests"), mean_of("max_budget", "avg_budget"))
    )


def view_dim_property_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the request count and average budget per property type."""
    requests_df = read_table(spark, source, REQUESTS)
    return requests_df.groupBy("property_type").agg(
        count_rows("total_requests"), rounded_mean("max_budget").alias("avg_budget")
    )
