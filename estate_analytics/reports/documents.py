"""Reports on the document collections: price history, reviews, market snapshots and activity.

Documents are returned unmodified. When ranking documents, nulls and invalid dates sort last, and
ties are broken by ascending document ID. The activity log may contain duplicate events, so these
reports deduplicate it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import ACTIVITY, MARKET_INSIGHTS, PRICE_HISTORY, REVIEWS
from estate_analytics.functions.measures import amount_ratio, count_rows, mean
from estate_analytics.functions.parsing import parse_date, parse_timestamp
from estate_analytics.operators.picking import latest_per_key
from estate_analytics.operators.tallies import pre_aggregate, total_rows
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source, read_table

# Inclusive lower bounds of the Medium and High price brackets.
MEDIUM_PRICE, HIGH_PRICE = 200_000, 400_000


def by_id() -> list[Column]:
    """Return sort columns that order documents by ascending ID."""
    return [F.asc("mongo_id")]


def newest_first() -> list[Column]:
    """Return sort columns that order snapshots or events by descending timestamp."""
    return [parse_timestamp("timestamp").desc(), *by_id()]


def latest_change_first() -> list[Column]:
    """Return sort columns that order price changes by descending modification date."""
    return [parse_date("modification_date").desc(), *by_id()]


def best_rated_first() -> list[Column]:
    """Return sort columns that order reviews by descending rating."""
    return [F.desc("rating"), *by_id()]


def price_change() -> Column:
    """Return the new price minus the previous price."""
    return F.col("new_price") - F.col("previous_price")


def _assign_bracket(column: str, low: float, high: float) -> Column:
    price = F.col(column)
    label = (
        F.when(price < low, "Low")
        .when(price < high, "Medium")
        .when(price >= high, "High")
    )
    return label.alias("bracket")


def only_price_drops(spark: SparkSession, source: Source) -> DataFrame:
    """Return all price changes that lowered the price."""
    history = read_table(spark, source, PRICE_HISTORY)
    return history.filter(F.col("new_price") < F.col("previous_price"))


def filter_by_specific_reason(
    spark: SparkSession, source: Source, *, reason: str = "renovation"
) -> DataFrame:
    """Return all price changes with the given ``reason``."""
    return read_table(spark, source, PRICE_HISTORY).filter(F.col("reason") == reason)


def recent_price_changes(
    spark: SparkSession, source: Source, *, k: int = 6
) -> DataFrame:
    """Return the ``k`` latest price changes."""
    return (
        read_table(spark, source, PRICE_HISTORY).orderBy(latest_change_first()).limit(k)
    )


def top_price_increases(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Return the ``k`` price changes with the largest increase."""
    return (
        read_table(spark, source, PRICE_HISTORY)
        .select("mongo_id", "property_id", price_change().alias("diff"))
        .filter(F.col("diff").isNotNull())
        .orderBy(F.desc("diff"), *by_id())
        .limit(k)
    )


def count_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Count price changes per reason, ordered by count descending."""
    history = read_table(spark, source, PRICE_HISTORY)
    return history.groupBy("reason").count().orderBy(F.desc("count"), "reason")


def average_diff_by_price_bracket(
    spark: SparkSession,
    source: Source,
    *,
    low: float = MEDIUM_PRICE,
    high: float = HIGH_PRICE,
) -> DataFrame:
    """Return the mean price change per ``previous_price`` bracket."""
    return (
        read_table(spark, source, PRICE_HISTORY)
        .groupBy(_assign_bracket("previous_price", low, high))
        .agg(mean(price_change()).alias("avg_diff"))
    )


def average_rating_per_property(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean rating and review count per property UUID."""
    return (
        read_table(spark, source, REVIEWS)
        .groupBy("property_id")
        .agg(mean("rating").alias("avg_rating"), count_rows("total_reviews"))
    )


def review_count_per_property(spark: SparkSession, source: Source) -> DataFrame:
    """Count reviews per property UUID."""
    return average_rating_per_property(spark, source).drop("avg_rating")


def rating_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count reviews per rating, ordered by rating ascending with nulls first."""
    return (
        read_table(spark, source, REVIEWS).groupBy("rating").count().orderBy("rating")
    )


def comments_with_low_rating(
    spark: SparkSession, source: Source, *, max_rating: int = 2
) -> DataFrame:
    """Return the ID, property and rating of each review rated at most ``max_rating``."""
    low_rated = read_table(spark, source, REVIEWS).filter(F.col("rating") <= max_rating)
    return low_rated.select("mongo_id", "property_id", "rating")


def only_bad_reviews(
    spark: SparkSession, source: Source, *, max_rating: int = 2, k: int = 5
) -> DataFrame:
    """Return the first ``k`` reviews rated at most ``max_rating``, ordered by ID."""
    low_rated = read_table(spark, source, REVIEWS).filter(F.col("rating") <= max_rating)
    return low_rated.orderBy(by_id()).limit(k)


def top_rated_properties(
    spark: SparkSession, source: Source, *, k: int = 6
) -> DataFrame:
    """Return the ``k`` reviews with the highest rating."""
    return read_table(spark, source, REVIEWS).orderBy(best_rated_first()).limit(k)


def avg_price_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return each city's mean price across all snapshots, ordered by price descending."""
    return (
        read_table(spark, source, MARKET_INSIGHTS)
        .groupBy("city")
        .agg(mean("average_price").alias("avg_price"))
        .orderBy(F.desc("avg_price"), "city")
    )


def price_range_classification(
    spark: SparkSession,
    source: Source,
    *,
    low: float = MEDIUM_PRICE,
    high: float = HIGH_PRICE,
) -> DataFrame:
    """Return the mean market snapshot price per price bracket."""
    return (
        read_table(spark, source, MARKET_INSIGHTS)
        .groupBy(_assign_bracket("average_price", low, high))
        .agg(mean("average_price").alias("avg_price"))
    )


def recent_insights(spark: SparkSession, source: Source, *, k: int = 6) -> DataFrame:
    """Return the ``k`` latest market snapshots."""
    return read_table(spark, source, MARKET_INSIGHTS).orderBy(newest_first()).limit(k)


def sort_by_listings(spark: SparkSession, source: Source, *, k: int = 6) -> DataFrame:
    """Return the latest snapshot of the top ``k`` cities by listing count, available or not."""
    tables = LinkedTables(spark, source)
    listing_counts = (
        pre_aggregate(tables.listings, ["city_id"])
        .join(tables.cities, "city_id")
        .groupBy(F.col("city_name").alias("city"))
        .agg(total_rows("listings"))
    )
    return (
        latest_per_key(
            _read_valid_snapshots(spark, source), ["city"], ["timestamp", "mongo_id"]
        )
        .join(listing_counts, "city", "left")
        .select(
            *MARKET_INSIGHTS.columns, F.coalesce("listings", F.lit(0)).alias("listings")
        )
        .orderBy(F.desc("listings"), *by_id())
        .limit(k)
    )


def top_markets_by_growth(
    spark: SparkSession, source: Source, *, k: int = 6
) -> DataFrame:
    """Return the latest snapshot of the top ``k`` cities by price growth since their first one."""
    sort_key = F.struct("timestamp", "mongo_id")
    growth = amount_ratio(
        F.col("last.average_price") - F.col("first_price"), F.col("first_price")
    )
    return (
        _read_valid_snapshots(spark, source)
        .filter(F.col("average_price") > 0)
        .groupBy("city")
        .agg(
            F.min_by("average_price", sort_key).alias("first_price"),
            F.max_by(F.struct(*MARKET_INSIGHTS.columns), sort_key).alias("last"),
        )
        .select("last.*", growth.alias("growth"))
        .orderBy(F.desc("growth"), *by_id())
        .limit(k)
    )


def _read_valid_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Read snapshots with a non-null city and a valid timestamp.

    Valid timestamp strings sort chronologically, so callers can order by the raw column.
    """
    snapshots = read_table(spark, source, MARKET_INSIGHTS)
    return snapshots.filter(
        F.col("city").isNotNull() & parse_timestamp("timestamp").isNotNull()
    )


def activity_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct site events per day, in date order with invalid timestamps first."""
    return (
        read_table(spark, source, ACTIVITY)
        .groupBy(parse_timestamp("timestamp").cast("date").alias("day"))
        .agg(F.count_distinct("mongo_id").alias("count"))
        .orderBy("day")
    )


def most_active_users(spark: SparkSession, source: Source, *, k: int = 6) -> DataFrame:
    """Return the ``k`` users with the most distinct site events."""
    return (
        read_table(spark, source, ACTIVITY)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("mongo_id").alias("actions"))
        .orderBy(F.desc("actions"), "user_id")
        .limit(k)
    )


def last_actions(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Return the ``k`` most recent site events.

    These fall within the ``k`` latest minutes that contain events, so only those minutes need to be
    read in full and deduplicated. Falls back to a full scan if the log has fewer such minutes.
    """
    activity = read_table(spark, source, ACTIVITY)
    latest_minutes = (
        activity.filter(parse_timestamp("timestamp").isNotNull())
        .select(F.substring("timestamp", 1, len("yyyy-MM-ddTHH:mm")).alias("minute"))
        .distinct()
        .orderBy(F.desc("minute"))
        .take(k)
    )
    if latest_minutes and len(latest_minutes) == k:
        activity = activity.filter(F.col("timestamp") >= latest_minutes[-1].minute)
    return activity.distinct().orderBy(newest_first()).limit(k)


def recent_logins(
    spark: SparkSession, source: Source, *, action: str = "login"
) -> DataFrame:
    """Return all distinct login events, newest first."""
    logins = read_table(spark, source, ACTIVITY).filter(F.col("action") == action)
    return logins.distinct().orderBy(newest_first())
