"""Views that read the remote source tables directly, without copying them first.

As in SQL, names ending in ``_view`` always refer to a stored table. Names ending in ``_on_pages``
refer to the gateway's JSON pages, deduplicated to the latest record per key, with missing and
malformed values set to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estate_analytics import entities
from estate_analytics.operators.running_totals import assign_surrogate_keys
from estate_analytics.sources.json_pages import (
    DELIVERY_ORDER,
    parse_latest_records,
    parse_json_table,
)
from estate_analytics.sources.tables import Source, read_landed, read_table


def cities_view(spark: SparkSession, source: Source) -> DataFrame:
    """Read cities from the listings database."""
    return read_table(spark, source, entities.CITIES)


def owners_view(spark: SparkSession, source: Source) -> DataFrame:
    """Read owners from the listings database."""
    return read_table(spark, source, entities.OWNERS)


def property_types_view(spark: SparkSession, source: Source) -> DataFrame:
    """Read property types from the listings database."""
    return read_table(spark, source, entities.PROPERTY_TYPES)


def real_estate_view(spark: SparkSession, source: Source) -> DataFrame:
    """Read listings from the listings database."""
    return read_table(spark, source, entities.LISTINGS)


def customers_on_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the latest customer records from the gateway pages."""
    return _read_latest_gateway_records(spark, source, entities.CUSTOMERS)


def requests_on_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the latest property request records from the gateway pages."""
    return _read_latest_gateway_records(spark, source, entities.REQUESTS)


def feedback_on_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the latest feedback records from the gateway pages."""
    return _read_latest_gateway_records(spark, source, entities.FEEDBACK)


def price_changes_on_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the latest price change records from the gateway pages."""
    return _read_latest_gateway_records(spark, source, entities.PRICE_HISTORY)


def market_snapshots_on_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the latest market snapshot records from the gateway pages."""
    return _read_latest_gateway_records(spark, source, entities.MARKET_INSIGHTS)


def reviews_on_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the latest review records from the gateway pages."""
    return _read_latest_gateway_records(spark, source, entities.REVIEWS)


def site_events_on_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the latest site event records from the gateway pages."""
    return _read_latest_gateway_records(spark, source, entities.ACTIVITY)


def request_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return all received versions of each request, with page and position for tracing changes."""
    pages_df = read_landed(spark, source, "gateway", entities.REQUESTS)
    versions_df = parse_json_table(pages_df, entities.REQUESTS.columns).dropna(
        subset="request_id"
    )
    return versions_df.select(*entities.REQUESTS.columns, *DELIVERY_ORDER)


def numbered_price_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Add a sequential ``change_number`` to stored price changes, for sinks needing a surrogate key."""
    price_history_df = read_table(spark, source, entities.PRICE_HISTORY)
    return assign_surrogate_keys(
        price_history_df, [entities.DOCUMENT_ID], "change_number"
    )


def _read_latest_gateway_records(
    spark: SparkSession, source: Source, entity: entities.Entity
) -> DataFrame:
    return parse_latest_records(read_landed(spark, source, "gateway", entity), entity)
