"""Joins shared by several reports: salted for row-level output, pre-aggregated for aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.entities import ACTIVE_STATUS
from estate_analytics.operators.joins import left_join_children, lookup
from estate_analytics.operators.tallies import reaggregate, pre_aggregate
from estate_analytics.sources.linked import LinkedTables

# Requests and listings join on city and type names because their source systems share no IDs.
MARKET_KEYS = ["city", "property_type"]


def requests_with_customers(
    tables: LinkedTables, condition: Column | None = None
) -> DataFrame:
    """Join requests, optionally filtered by ``condition``, to their customers."""
    requests = (
        tables.requests if condition is None else tables.requests.filter(condition)
    )
    return lookup(requests, tables.customers, ["customer_id"], row_id="request_id")


def feedback_with_requests(tables: LinkedTables) -> DataFrame:
    """Join each feedback record to its request."""
    return lookup(
        tables.feedback, tables.requests, ["request_id"], row_id="feedback_id"
    )


def feedback_with_customers(
    tables: LinkedTables, condition: Column, request_condition: Column | None = None
) -> DataFrame:
    """Join each feedback record matching ``condition`` to its request and customer."""
    requests = requests_with_customers(tables, request_condition)
    return lookup(
        tables.feedback.filter(condition),
        requests,
        ["request_id"],
        row_id="feedback_id",
    )


def left_join_feedback(requests: DataFrame, tables: LinkedTables) -> DataFrame:
    """Left join requests to feedback, returning one row per match or one with nulls if unmatched."""
    return left_join_children(
        requests, tables.feedback, "request_id", child_id="feedback_id"
    )


def with_listings(documents: DataFrame, tables: LinkedTables) -> DataFrame:
    """Join each price change or review to its listing."""
    return lookup(documents, tables.listings, ["property_id"], row_id="mongo_id")


def listings_with_city_and_type(tables: LinkedTables) -> DataFrame:
    """Join listings to the city and property type dimension tables."""
    enriched = tables.listings
    for key, dimension in {
        "city_id": tables.cities,
        "property_type_id": tables.property_types,
    }.items():
        enriched = lookup(
            enriched, dimension, [key], row_id="property_id", keys_like=tables.listings
        )
    return enriched


def ratings_by_request(tables: LinkedTables, how: str, *keys: str) -> DataFrame:
    """Join requests to partial aggregates of their feedback ``rating``.

    A ``left`` join keeps requests without feedback.
    """
    ratings = pre_aggregate(tables.feedback, ["request_id", *keys], "rating")
    return tables.requests.join(ratings, "request_id", how)


def ratings_by_customer(tables: LinkedTables, *keys: str) -> DataFrame:
    """Return customers who gave feedback, with partial aggregates of their ``rating``."""
    ratings = reaggregate(
        ratings_by_request(tables, "inner", *keys), ["customer_id", *keys]
    )
    return ratings.join(tables.customers, "customer_id")


def budgets_by_customer(
    tables: LinkedTables, *keys: str, valid_only: bool
) -> DataFrame:
    """Return customers who made requests, with partial aggregates of their ``max_budget``.

    With ``valid_only``, requests with a null or negative budget are dropped before aggregation.
    """
    requests = (
        tables.requests.filter(F.col("max_budget") >= 0)
        if valid_only
        else tables.requests
    )
    budgets = pre_aggregate(requests, ["customer_id", *keys], "max_budget")
    return budgets.join(tables.customers, "customer_id")


def reviews_by_listing(tables: LinkedTables, *keys: Column) -> DataFrame:
    """Return reviewed listings with partial aggregates of their ``rating``."""
    reviews = pre_aggregate(tables.reviews, ["property_id", *keys], "rating")
    return reviews.join(tables.listings, "property_id")


def active_demand(tables: LinkedTables) -> DataFrame:
    """Return active requests with a non-null city and property type."""
    return (
        tables.requests.filter(F.col("request_status") == ACTIVE_STATUS)
        .withColumnRenamed("preferred_city", "city")
        .filter(_has_market_keys())
    )


def available_supply(tables: LinkedTables) -> DataFrame:
    """Return available listings with a non-null city and property type."""
    return (
        listings_with_city_and_type(tables)
        .filter("is_available")
        .withColumnsRenamed({"city_name": "city", "type_name": "property_type"})
        .filter(_has_market_keys())
    )


def _has_market_keys() -> Column:
    return F.col("city").isNotNull() & F.col("property_type").isNotNull()
