"""Consolidation views that join related rows across tables and stores.

Rows with a null or orphaned foreign key are dropped. Duplicate rows are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators.joins import lookup
from estate_analytics.operators.tallies import mean_of, pre_aggregate, total_rows
from estate_analytics.reports.joined import (
    budgets_by_customer,
    feedback_with_requests,
    requests_with_customers,
    with_listings,
)
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source


def view_consolidare_customers_requests(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return each request with its customer's name, email address and home city."""
    return requests_with_customers(LinkedTables(spark, source)).select(
        "full_name", "email", "city", "property_type", "request_date", "request_status"
    )


def view_consolidare_requests_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request with its customer's home city."""
    return view_consolidare_customers_requests(spark, source).drop("full_name", "email")


def view_consolidare_requests_feedback(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return each feedback record with its request's property type and date."""
    return feedback_with_requests(LinkedTables(spark, source)).select(
        "request_id", "property_type", "request_date", "rating", "comments"
    )


def request_budget_summary_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and mean budget of requests with a valid budget, by home country and city."""
    return (
        budgets_by_customer(LinkedTables(spark, source), valid_only=True)
        .groupBy("country", "city")
        .agg(total_rows("total_requests"), mean_of("max_budget", "avg_max_budget"))
    )


def customer_request_summary_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return the request count and a sorted list of requested cities for each customer name.

    Customers with the same name are grouped together. Cities are deduplicated first, so the size
    of each group is bounded by its output list.
    """
    tables = LinkedTables(spark, source)
    requested_city = F.nullif(F.col("preferred_city"), F.lit(""))
    return (
        pre_aggregate(tables.requests, ["customer_id", requested_city.alias("wanted")])
        .join(tables.customers, "customer_id")
        .groupBy("full_name", "wanted")
        .agg(total_rows("requests"))
        .groupBy("full_name")
        .agg(
            F.sum("requests").alias("total_requests"),
            F.expr(
                "listagg(wanted, ', ') WITHIN GROUP (ORDER BY wanted) AS cities_requested"
            ),
        )
    )


def latest_requests_by_customer_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's latest request, keeping ties and ignoring null dates."""
    tables = LinkedTables(spark, source)
    dated_requests = tables.requests.filter(F.col("request_date").isNotNull())
    latest_dates = (
        dated_requests.groupBy("customer_id")
        .agg(F.max("request_date").alias("request_date"))
        .join(tables.customers, "customer_id")
    )
    return lookup(
        dated_requests,
        latest_dates,
        ["customer_id", "request_date"],
        row_id="request_id",
    ).select(
        "full_name", "request_date", "preferred_city", "property_type", "max_budget"
    )


def property_price_changes_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return each price change with its listing's current price."""
    return _price_changes_with_listings(LinkedTables(spark, source)).drop(
        "city_id", "mongo_id"
    )


def property_price_evolution_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return price changes with the current price, sorted by listing and raw date string."""
    # Including the document id lets the sort split even one listing's same-day changes across tasks.
    return (
        _price_changes_with_listings(LinkedTables(spark, source))
        .orderBy("property_id", F.asc_nulls_last("modification_date"), "mongo_id")
        .drop("mongo_id")
    )


def _price_changes_with_listings(tables: LinkedTables) -> DataFrame:
    return with_listings(tables.price_changes, tables).select(
        "mongo_id",
        "property_id",
        F.col("price").alias("current_price"),
        "city_id",
        "previous_price",
        "new_price",
        "modification_date",
        "reason",
    )


def property_review_analysis_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return each review with its listing's price and city."""
    tables = LinkedTables(spark, source)
    return with_listings(tables.reviews, tables).select(
        "property_id",
        "price",
        "city_id",
        "rating",
        "review_date",
        "reviewer",
        "comment_text",
    )


def site_activity_monitoring_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return each site activity event with the customer's name, without deduplicating."""
    tables = LinkedTables(spark, source)
    # Redelivered events share an id and differ only by partition, so salt on both.
    salt_key = F.struct("mongo_id", F.spark_partition_id())
    return lookup(
        tables.activity, tables.customers, ["customer_id"], row_id=salt_key
    ).select("full_name", "action", "timestamp", "ip_address")
