"""OLAP summary, rollup and cube reports.

Subtotal rows have null in their rolled-up keys, so they look like groups whose key is null. Pass
``mark_totals=True`` to add a ``grouping_id`` column that distinguishes them: it is 0 on detail rows.
Totals average the underlying rows, not the group averages. Empty input produces no grand total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import REQUESTS
from estate_analytics.functions.calendar import format_month
from estate_analytics.functions.measures import count_rows, rounded_mean
from estate_analytics.functions.parsing import parse_date
from estate_analytics.operators.tallies import (
    cube,
    mean_of,
    reaggregate,
    rollup,
    pre_aggregate,
    total_rows,
)
from estate_analytics.reports.joined import (
    budgets_by_customer,
    ratings_by_customer,
    ratings_by_request,
    reviews_by_listing,
)
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source, read_table


def view_analitic_olap_budget_per_city(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return the request count and average budget per preferred city."""
    requests_df = read_table(spark, source, REQUESTS)
    return requests_df.groupBy("preferred_city").agg(
        count_rows("total_requests"), rounded_mean("max_budget").alias("avg_budget")
    )


def view_rollup_city_property_type(
    spark: SparkSession, source: Source, *, mark_totals: bool = False
) -> DataFrame:
    """Roll up request count and average budget by preferred city and property type."""
    group_cols = ["preferred_city", "property_type"]
    budgets_df = pre_aggregate(
        read_table(spark, source, REQUESTS), group_cols, "max_budget"
    )
    measures = [total_rows("total_requests"), mean_of("max_budget", "avg_budget")]
    return rollup(budgets_df, group_cols, measures, mark_totals)


def busy_city_type_rollup(
    spark: SparkSession, source: Source, *, over: int = 3, mark_totals: bool = False
) -> DataFrame:
    """Return the city and property type rollup rows with more than ``over`` requests.

    The filter runs after aggregation, so totals still include the groups that are filtered out.
    """
    rollup_df = view_rollup_city_property_type(spark, source, mark_totals=mark_totals)
    return rollup_df.filter(F.col("total_requests") > over).drop("avg_budget")


def request_status_grouping_sets(
    spark: SparkSession, source: Source, *, mark_totals: bool = False
) -> DataFrame:
    """Roll up request counts by preferred city and request status."""
    group_cols = ["preferred_city", "request_status"]
    request_counts_df = pre_aggregate(read_table(spark, source, REQUESTS), group_cols)
    return rollup(
        request_counts_df, group_cols, [total_rows("total_requests")], mark_totals
    )


def high_budget_status_cube(
    spark: SparkSession,
    source: Source,
    *,
    over: float = 60_000,
    mark_totals: bool = False,
) -> DataFrame:
    """Build a cube of requests with a budget above ``over`` by preferred city and status."""
    group_cols = ["preferred_city", "request_status"]
    requests_df = read_table(spark, source, REQUESTS).filter(F.col("max_budget") > over)
    measures = [total_rows("nr"), mean_of("max_budget", "avg_budget")]
    return cube(
        pre_aggregate(requests_df, group_cols, "max_budget"),
        group_cols,
        measures,
        mark_totals,
    )


def olap_request_summary_view(
    spark: SparkSession, source: Source, *, mark_totals: bool = False
) -> DataFrame:
    """Roll up the count and average of valid request budgets by customer country and city."""
    budgets_df = budgets_by_customer(LinkedTables(spark, source), valid_only=True)
    measures = [total_rows("total_requests"), mean_of("max_budget", "avg_max_budget")]
    return rollup(budgets_df, ["country", "city"], measures, mark_totals)


def olap_property_type_city_cube_view(
    spark: SparkSession, source: Source, *, mark_totals: bool = False
) -> DataFrame:
    """Build a cube of requests with a valid budget by property type and customer city."""
    budgets_df = budgets_by_customer(
        LinkedTables(spark, source), "property_type", valid_only=True
    )
    measures = [total_rows("total_requests"), mean_of("max_budget", "avg_max_budget")]
    return cube(budgets_df, ["property_type", "city"], measures, mark_totals)


def view_analitic_olap_rating_per_property_type(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return the feedback count and average rating per requested property type with feedback."""
    return (
        ratings_by_request(LinkedTables(spark, source), "inner")
        .groupBy("property_type")
        .agg(total_rows("feedback_count"), mean_of("rating", "avg_rating"))
    )


def olap_feedback_by_city_view(
    spark: SparkSession, source: Source, *, mark_totals: bool = False
) -> DataFrame:
    """Roll up average rating and feedback count by preferred city, for cities with feedback."""
    ratings_df = ratings_by_request(LinkedTables(spark, source), "inner")
    measures = [mean_of("rating", "avg_rating"), total_rows("total_feedbacks")]
    return rollup(ratings_df, ["preferred_city"], measures, mark_totals)


def feedback_grouping_sets(
    spark: SparkSession, source: Source, *, mark_totals: bool = False
) -> DataFrame:
    """Roll up feedback by preferred city and property type, including groups with no feedback."""
    ratings_df = ratings_by_request(LinkedTables(spark, source), "left")
    measures = [total_rows("feedback_count"), mean_of("rating", "avg_rating")]
    return rollup(
        ratings_df, ["preferred_city", "property_type"], measures, mark_totals
    )


def view_status_rating_per_city(
    spark: SparkSession, source: Source, *, mark_totals: bool = False
) -> DataFrame:
    """Build a feedback cube by preferred city and status, including groups with no feedback."""
    ratings_df = ratings_by_request(LinkedTables(spark, source), "left")
    measures = [total_rows("feedback_count"), mean_of("rating", "avg_rating")]
    return cube(ratings_df, ["preferred_city", "request_status"], measures, mark_totals)


def view_cube_city_rating(
    spark: SparkSession, source: Source, *, mark_totals: bool = False
) -> DataFrame:
    """Build a feedback cube by customer city and rating."""
    ratings_df = ratings_by_customer(LinkedTables(spark, source), "rating")
    measures = [total_rows("total_feedback"), mean_of("rating", "avg_rating")]
    return cube(ratings_df, ["city", "rating"], measures, mark_totals)


def olap_review_summary_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average rating and review count for each reviewed listing."""
    tables = LinkedTables(spark, source)
    review_stats_df = tables.reviews.groupBy("property_id").agg(
        rounded_mean("rating").alias("avg_rating"), count_rows("total_reviews")
    )
    return tables.listings.select("property_id", "price", "city_id").join(
        review_stats_df, "property_id"
    )


def olap_review_summary_rollup_view(
    spark: SparkSession, source: Source, *, mark_totals: bool = False
) -> DataFrame:
    """Roll up average rating and review count by city and listing."""
    reviews_df = reviews_by_listing(LinkedTables(spark, source))
    measures = [mean_of("rating", "avg_rating"), total_rows("total_reviews")]
    return rollup(reviews_df, ["city_id", "property_id"], measures, mark_totals)


def olap_monthly_city_reviews_view(
    spark: SparkSession, source: Source, *, mark_totals: bool = False
) -> DataFrame:
    """Roll up review ratings by city name and month, sorting totals after their detail rows."""
    tables = LinkedTables(spark, source)
    review_month = format_month(parse_date("review_date")).alias("review_month")
    city_month_df = reaggregate(
        reviews_by_listing(tables, review_month), ["city_id", "review_month"]
    )
    reviews_df = city_month_df.join(tables.cities, "city_id")
    measures = [mean_of("rating", "avg_rating"), total_rows("total_reviews")]
    rollup_df = rollup(reviews_df, ["city_name", "review_month"], measures, mark_totals)
    return rollup_df.orderBy(city_and_month_order())


def city_and_month_order() -> list[Column]:
    """Return the sort order of the monthly review report, with totals after their detail rows."""
    return [
        F.asc_nulls_last(name)
        for name in ("city_name", "review_month", "total_reviews")
    ]


def olap_user_activity_summary_view(
    spark: SparkSession, source: Source, *, mark_totals: bool = False
) -> DataFrame:
    """Roll up event counts by action and customer city, without deduplicating events."""
    tables = LinkedTables(spark, source)
    action_counts_df = pre_aggregate(tables.activity, ["customer_id", "action"])
    customer_actions_df = action_counts_df.join(tables.customers, "customer_id")
    return rollup(
        customer_actions_df,
        ["action", "city"],
        [total_rows("total_actions")],
        mark_totals,
    )
