"""Approximate reports that use fixed-size sketches where exact results would need a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import ACTIVITY, AMOUNT, REQUESTS
from estate_analytics.functions.calendar import format_month
from estate_analytics.functions.measures import to_cents, count_rows
from estate_analytics.functions.parsing import parse_timestamp
from estate_analytics.sources.tables import Source, read_table

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 500
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct site users per day, per month and overall.

    The log is scanned once to build daily HyperLogLog sketches, which are merged for coarser grains.
    """
    day = F.col("day")
    daily_sketches = (
        read_table(spark, source, ACTIVITY)
        .filter(F.col("user_id").isNotNull())
        .groupBy(parse_timestamp("timestamp").cast("date").alias("day"))
        # Hash the user ID first because the sketch ignores empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("user_id"), _REGISTER_BITS).alias("users"))
        .filter(day.isNotNull())
    )
    periods = F.map_from_arrays(
        F.lit(["day", "month", "all"]),
        F.array(day.cast("string"), format_month(day), F.lit("all")),
    )
    # Union the sketch with itself because an unmerged sketch's estimate depends on row order.
    estimate = F.hll_sketch_estimate(F.hll_union("users", "users"))
    return (
        daily_sketches.select(F.explode(periods).alias("grain", "period"), "users")
        .groupBy("grain", "period")
        .agg(F.hll_union_agg("users").alias("users"))
        .select("grain", "period", estimate.alias("active_users"))
    )


def approx_budget_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p10, p50 and p90 of positive budgets per preferred city and property type."""
    quantiles_in_cents = F.percentile_approx(
        to_cents(F.col("max_budget")), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = {
        name: (F.col("in_cents")[index].cast("decimal(14,0)") / 100).cast(AMOUNT)
        for index, name in enumerate(_QUANTILES)
    }
    return (
        read_table(spark, source, REQUESTS)
        .filter(F.col("max_budget") > 0)
        .groupBy("preferred_city", "property_type")
        .agg(count_rows("total_requests"), quantiles_in_cents.alias("in_cents"))
        .withColumns(quantile_columns)
        .drop("in_cents")
    )


def approx_heavy_addresses(
    spark: SparkSession, source: Source, *, share: float = 0.005
) -> DataFrame:
    """Return IP addresses that account for at least ``share`` of log rows with a non-empty address.

    A frequent-items sketch yields at most ``2 / share`` heavy-hitter candidates, with no false
    negatives. A second scan counts the candidates exactly, so the long tail is never shuffled.
    """
    address = F.col("ip_address")
    addresses = (
        read_table(spark, source, ACTIVITY).filter(address != "").select(address)
    )
    (candidates,) = addresses.freqItems(["ip_address"], share / 2).first()
    candidate = F.when(address.isin(candidates), address).alias("ip_address")
    counts = addresses.groupBy(candidate).agg(count_rows("hits"))
    min_hits = counts.agg(F.sum("hits") * F.lit(share).cast("decimal(10,9)")).scalar()
    # A single predicate is not pushed below the aggregate, so both uses of counts share one scan.
    return counts.filter(F.col("hits") >= F.when(address.isNotNull(), min_hits))
