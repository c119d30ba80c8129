"""End-to-end jobs that build and write reports from raw gateway pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.entities import CUSTOMERS, REQUESTS, REVIEWS
from estate_analytics.functions.parsing import is_unsigned_amount
from estate_analytics.reports.olap import (
    city_and_month_order,
    olap_monthly_city_reviews_view,
    olap_request_summary_view,
)
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse, quarantine_table_name
from estate_analytics.sources.json_pages import (
    parse_deliveries,
    field_text,
    get_latest_records,
    get_rejected_records,
)
from estate_analytics.sources.tables import Source, read_landed, override_tables


def federated_request_rollup(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Roll up request counts and mean budgets by city, country and overall from gateway pages.

    A request is included only if its customer appears in the customer pages and the budget in its
    latest version has no sign, exponent or padding.
    """
    customer_pages = read_landed(spark, source, "gateway", CUSTOMERS)
    request_pages = read_landed(spark, source, "gateway", REQUESTS)
    is_unsigned = is_unsigned_amount(field_text("max_budget"))
    with ScratchDir(spark) as scratch:
        customers, requests = scratch.keep_all(
            [
                parse_deliveries(customer_pages, CUSTOMERS),
                parse_deliveries(request_pages, REQUESTS, is_unsigned=is_unsigned),
            ]
        )
        latest_tables = {
            CUSTOMERS.name: get_latest_records(customers, CUSTOMERS),
            REQUESTS.name: get_latest_records(requests, REQUESTS).filter("is_unsigned"),
        }
        tables = {
            "request_rollup": olap_request_summary_view(spark, latest_tables),
            quarantine_table_name(CUSTOMERS.name, "gateway"): get_rejected_records(
                customers
            ),
            quarantine_table_name(REQUESTS.name, "gateway"): get_rejected_records(
                requests
            ),
        }
        return Warehouse.at(spark, output).replace_all(tables)["request_rollup"]


def federated_monthly_city_reviews(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Aggregate ratings by city and month, with totals, from review pages and the listing store."""
    review_pages = read_landed(spark, source, "gateway", REVIEWS)
    with ScratchDir(spark) as scratch:
        reviews = scratch.keep(parse_deliveries(review_pages, REVIEWS))
        report_source = override_tables(
            source, {REVIEWS.name: get_latest_records(reviews, REVIEWS)}
        )
        tables = {
            "monthly_city_reviews": olap_monthly_city_reviews_view(
                spark, report_source
            ),
            quarantine_table_name(REVIEWS.name, "gateway"): get_rejected_records(
                reviews
            ),
        }
        written_tables = Warehouse.at(spark, output).replace_all(tables)
    return written_tables["monthly_city_reviews"].orderBy(city_and_month_order())
