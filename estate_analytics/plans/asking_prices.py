"""Reconstruct each listing's month-end asking price from its price history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.calendar import REPORTING_DATE
from estate_analytics.functions.measures import count_rows, rounded_mean
from estate_analytics.functions.parsing import parse_date
from estate_analytics.operators.picking import match_as_of
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source


def month_end_asking_prices(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    today: date | None = REPORTING_DATE,
) -> DataFrame:
    """Return the listing count, mean price and repriced count per city and month end.

    Also writes ``listing_month_prices``, with one row per listing and month from the month it was
    listed through the month of ``today``. The price comes from the latest change as of month end,
    falling back to the price before the first change, then to the listing's own price.
    """
    listing_months = _build_listing_months(
        LinkedTables(spark, source), today or date.today()
    )
    asking_price = F.col("asking_price")
    return (
        Warehouse.at(spark, output)
        .replace("listing_month_prices", listing_months)
        .groupBy("city_id", "month_end")
        .agg(
            count_rows("listings"),
            rounded_mean(F.when(asking_price > 0, asking_price)).alias("avg_price"),
            F.count_if("was_repriced").alias("repriced_listings"),
        )
    )


def _build_listing_months(tables: LinkedTables, today: date) -> DataFrame:
    """Build monthly prices, pre-aggregating changes by month to bound the rows per listing."""
    monthly_changes = (
        tables.price_changes.withColumn("day", parse_date("modification_date"))
        .dropna(subset=["property_id", "previous_price", "new_price", "day"])
        .groupBy("property_id", F.last_day("day").alias("month_end"))
        .agg(
            F.min(F.struct("day", "mongo_id", "previous_price")).alias("first_change"),
            F.max(F.struct("day", "mongo_id", "new_price")).alias("last_change"),
        )
    )
    first_changes = monthly_changes.groupBy("property_id").agg(
        F.min("first_change").alias("opening")
    )
    age_months = (
        12 * (today.year - F.year("listed_date")) + today.month - F.month("listed_date")
    )
    month_spine = (
        tables.listings.filter(age_months >= 0)
        .join(first_changes, "property_id", "left")
        .withColumn("step", F.explode(F.sequence(F.lit(0), age_months)))
        .select(
            "property_id",
            "city_id",
            F.last_day(F.add_months("listed_date", "step")).alias("month_end"),
            F.coalesce("opening.previous_price", "price").alias("first_price"),
        )
    )
    return match_as_of(
        month_spine, monthly_changes.drop("first_change"), ["property_id"], "month_end"
    ).select(
        "property_id",
        "city_id",
        "month_end",
        F.coalesce("last_change.new_price", "first_price").alias("asking_price"),
        F.last_day("last_change.day")
        .eqNullSafe(F.col("month_end"))
        .alias("was_repriced"),
    )
