"""Standard reports on customers, their property requests and their feedback.

Strings are compared exactly, and null keys form their own group. Means ignore nulls and are
rounded to two decimal places. Reports that include customer or request details drop rows with no
matching customer or request.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import CUSTOMERS, REQUESTS
from estate_analytics.functions.calendar import REPORTING_DATE, is_recent
from estate_analytics.functions.measures import count_rows, rounded_mean, rounded_ratio
from estate_analytics.operators.blocks import assign_amount_blocks
from estate_analytics.operators.joins import lookup, anti_join_children
from estate_analytics.operators.running_totals import with_total_before
from estate_analytics.operators.tallies import (
    ROWS,
    mean_exceeds,
    mean_of,
    pre_aggregate,
    total_rows,
)
from estate_analytics.reports.joined import (
    feedback_with_customers,
    ratings_by_customer,
    ratings_by_request,
    requests_with_customers,
    left_join_feedback,
)
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source, read_table

# The agency's labels for the small, medium and large surface area buckets.
SMALL, MEDIUM, LARGE = "Mică", "Medie", "Mare"


def customer_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer accounts."""
    return read_table(spark, source, CUSTOMERS).agg(count_rows("count"))


def customers_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers per home city."""
    return (
        read_table(spark, source, CUSTOMERS)
        .groupBy("city")
        .agg(count_rows("nr_clienti"))
    )


def v_recent_customers(
    spark: SparkSession,
    source: Source,
    *,
    today: date | None = REPORTING_DATE,
    days: int = 30,
) -> DataFrame:
    """Return customers who registered in the last ``days`` days."""
    return read_table(spark, source, CUSTOMERS).filter(
        is_recent("registration_date", days, today)
    )


def customers_without_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the name and email address of each customer with no requests."""
    tables = LinkedTables(spark, source)
    unmatched_customers = anti_join_children(
        tables.customers, tables.requests, "customer_id"
    )
    return unmatched_customers.select("full_name", "email")


def recent_requests(
    spark: SparkSession,
    source: Source,
    *,
    today: date | None = REPORTING_DATE,
    days: int = 15,
) -> DataFrame:
    """Return requests from the last ``days`` days, with the customer's name."""
    date_filter = is_recent("request_date", days, today)
    requests = requests_with_customers(LinkedTables(spark, source), date_filter)
    return requests.select("request_id", "full_name", "property_type", "request_date")


def requests_without_feedback(spark: SparkSession, source: Source) -> DataFrame:
    """Return requests of any status that have no feedback, with the customer's name."""
    unmatched_requests = _requests_without_feedback(LinkedTables(spark, source))
    return unmatched_requests.select("request_id", "full_name", "property_type")


def v_closed_requests_no_feedback(
    spark: SparkSession, source: Source, *, status: str = "Closed"
) -> DataFrame:
    """Return closed requests that have no feedback."""
    closed = _requests_without_feedback(
        LinkedTables(spark, source), F.col("request_status") == status
    )
    return closed.select("request_id", "property_type", "full_name", "request_status")


def _requests_without_feedback(
    tables: LinkedTables, condition: Column | None = None
) -> DataFrame:
    return anti_join_children(
        requests_with_customers(tables, condition), tables.feedback, "request_id"
    )


def requests_per_property_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests per property type."""
    requests = read_table(spark, source, REQUESTS)
    return requests.groupBy("property_type").agg(count_rows("total_requests"))


def v_property_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the request count, mean budget and mean minimum surface area per property type."""
    requests = read_table(spark, source, REQUESTS)
    return requests.groupBy("property_type").agg(
        count_rows("num_requests"),
        rounded_mean("max_budget").alias("avg_budget"),
        rounded_mean("min_surface").alias("avg_surface"),
    )


def v_surface_by_type(
    spark: SparkSession, source: Source, *, low: int = 50, high: int = 80
) -> DataFrame:
    """Return the request count and mean minimum surface area per property type and size bucket.

    The medium bucket includes both bounds. A null ``min_surface`` falls into the large bucket.
    """
    surface = F.col("min_surface")
    size_bucket = (
        F.when(surface < low, SMALL).when(surface <= high, MEDIUM).otherwise(LARGE)
    )
    return (
        read_table(spark, source, REQUESTS)
        .groupBy("property_type", size_bucket.alias("surface_group"))
        .agg(count_rows("total_requests"), rounded_mean(surface).alias("avg_surface"))
    )


def v_top_cities_by_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests per preferred city, ordered by count descending."""
    return (
        read_table(spark, source, REQUESTS)
        .groupBy("preferred_city")
        .agg(count_rows("total_requests"))
        .orderBy(F.desc("total_requests"), F.asc_nulls_last("preferred_city"))
    )


def popular_types_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests per preferred city and property type, ordered by city, then count descending."""
    return (
        read_table(spark, source, REQUESTS)
        .groupBy("preferred_city", "property_type")
        .agg(count_rows("total_requests"))
        .orderBy(
            F.asc_nulls_last("preferred_city"),
            F.desc("total_requests"),
            "property_type",
        )
    )


def avg_budget_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean budget per preferred city."""
    requests = read_table(spark, source, REQUESTS)
    return requests.groupBy("preferred_city").agg(
        rounded_mean("max_budget").alias("avg_budget")
    )


def high_budget_cities(
    spark: SparkSession, source: Source, *, over: float = 80_000
) -> DataFrame:
    """Return preferred cities whose unrounded mean budget exceeds ``over``."""
    budgets = pre_aggregate(
        read_table(spark, source, REQUESTS), ["preferred_city"], "max_budget"
    )
    return _filter_means_above(
        budgets, "preferred_city", "max_budget", "avg_budget", over
    )


def budget_rank_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Rank requests by descending budget within each preferred city.

    As with SQL ``RANK``, ties share a rank and leave a gap. Null budgets rank first. Ranks are
    computed over the distinct budgets, in blocks, so no single task sorts an entire city.
    """
    rank_keys = ["preferred_city", "max_budget"]
    requests = read_table(spark, source, REQUESTS).select("request_id", *rank_keys)
    negated_budget = -F.col("max_budget")
    ranks = with_total_before(
        requests.groupBy(*rank_keys).agg(count_rows("requests")),
        "higher",
        F.col("requests"),
        keys=["preferred_city"],
        order_by=[negated_budget],
        block=assign_amount_blocks(negated_budget),
    ).select(*rank_keys, (F.col("higher") + 1).alias("budget_rank"))
    return lookup(requests, ranks, rank_keys, row_id="request_id", nulls_match=True)


def v_request_feedback_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Join requests to their customers and left join their feedback."""
    tables = LinkedTables(spark, source)
    return left_join_feedback(requests_with_customers(tables), tables).select(
        "full_name",
        F.col("city").alias("customer_city"),
        "request_id",
        "property_type",
        "max_budget",
        "request_date",
        "feedback_date",
        "rating",
        "comments",
    )


def request_feedback_preview(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the first ``k`` rows of the request feedback summary, ordered by request ID."""
    summary = v_request_feedback_summary(spark, source)
    return summary.orderBy("request_id", "feedback_date", "rating", "comments").limit(k)


def v_recent_feedback(
    spark: SparkSession,
    source: Source,
    *,
    today: date | None = REPORTING_DATE,
    days: int = 20,
) -> DataFrame:
    """Return feedback from the last ``days`` days, with the customer's name and property type."""
    date_filter = is_recent("feedback_date", days, today)
    return (
        feedback_with_customers(LinkedTables(spark, source), date_filter)
        .withColumnRenamed("feedback_id", "id")
        .select("id", "full_name", "property_type", "rating", "feedback_date")
    )


def v_negative_feedback_clients(
    spark: SparkSession, source: Source, *, max_rating: int = 2
) -> DataFrame:
    """Return feedback rated at most ``max_rating``, with customer contact details for follow-up."""
    low_rated = feedback_with_customers(
        LinkedTables(spark, source), F.col("rating") <= max_rating
    )
    return low_rated.select("full_name", "email", "rating", "comments")


def low_rating_feedback(
    spark: SparkSession, source: Source, *, max_rating: int = 2
) -> DataFrame:
    """Return feedback rated at most ``max_rating``, with the customer's name."""
    return v_negative_feedback_clients(spark, source, max_rating=max_rating).drop(
        "email"
    )


def v_high_budget_positive_feedback(
    spark: SparkSession,
    source: Source,
    *,
    budget_over: float = 90_000,
    min_rating: int = 4,
) -> DataFrame:
    """Return feedback rated at least ``min_rating`` where the budget exceeds ``budget_over``."""
    is_positive = F.col("rating") >= min_rating
    is_high_budget = F.col("max_budget") > budget_over
    feedback = feedback_with_customers(
        LinkedTables(spark, source), is_positive, is_high_budget
    )
    return feedback.select("request_id", "full_name", "max_budget", "rating")


def v_city_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return request and feedback statistics per preferred city.

    The request count and mean budget weight each request by its number of feedback records, or by
    one if it has none.
    """
    weight = F.coalesce(F.col(ROWS), F.lit(1))
    budget = F.col("max_budget")
    avg_budget = rounded_ratio(
        F.sum(budget * weight), F.sum(F.when(budget.isNotNull(), weight))
    )
    return (
        ratings_by_request(LinkedTables(spark, source), "left")
        .groupBy("preferred_city")
        .agg(
            F.sum(weight).alias("total_requests"),
            avg_budget.alias("avg_budget"),
            total_rows("feedback_count"),
            mean_of("rating", "avg_rating"),
        )
    )


def avg_rating_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean feedback rating per customer home city."""
    ratings = ratings_by_customer(LinkedTables(spark, source))
    return ratings.groupBy("city").agg(mean_of("rating", "avg_rating"))


def high_rating_cities(
    spark: SparkSession, source: Source, *, over: float = 4
) -> DataFrame:
    """Return home cities whose unrounded mean feedback rating exceeds ``over``."""
    ratings = ratings_by_customer(LinkedTables(spark, source))
    return _filter_means_above(ratings, "city", "rating", "avg_rating", over)


def _filter_means_above(
    partial_aggs: DataFrame, key: str, measure: str, name: str, over: float
) -> DataFrame:
    means = partial_aggs.groupBy(key).agg(
        mean_of(measure, name), mean_exceeds(measure, over).alias("is_above")
    )
    return means.filter("is_above").select(key, name)
