"""Aggregate requests by the customer's home city as of the request date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import CUSTOMER_MOVES, REQUESTS
from estate_analytics.functions.measures import count_rows, rounded_mean
from estate_analytics.operators.joins import lookup
from estate_analytics.operators.picking import latest_per_key, match_as_of
from estate_analytics.plans.customer_history import dim_customers_history
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.tables import Source, read_table

_CUSTOMER, _DAY = "customer_id", "request_date"


def facts_by_home_city_at_the_time(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return request counts, moved-customer request counts and mean budgets by as-of home city.

    The home city is the ``previous_city`` of the customer's next move. Without a later move, it is
    the city in the customer history at the end of the request date. It is null for undated requests.
    Each request from a known customer is written with its home city to ``requests_by_home_city``.
    """
    warehouse = Warehouse.at(spark, output)
    requests = read_table(spark, source, REQUESTS)
    history = dim_customers_history(spark, source, warehouse.path)
    customers = history.groupBy(_CUSTOMER).agg(
        F.max(F.when(F.col("valid_from").isNull(), F.col("city"))).alias("stored_city"),
        F.max(F.when(F.col("valid_to").isNull(), F.col("city"))).alias("present_city"),
    )
    customer_days = requests.select(_CUSTOMER, _DAY).distinct()
    customer_days = match_as_of(
        customer_days, _latest_version_per_day(history), [_CUSTOMER], _DAY
    )
    moves = _previous_homes_by_day(read_table(spark, source, CUSTOMER_MOVES))
    customer_days = match_as_of(customer_days, moves, [_CUSTOMER], _DAY, forward=True)

    home_city = (
        F.when(F.col("move").isNotNull(), F.col("move.previous_city"))
        .when(F.col("version").isNotNull(), F.col("city"))
        .when(F.col(_DAY).isNotNull(), F.col("stored_city"))
    )
    matched_df = lookup(requests, customers, [_CUSTOMER], row_id=REQUESTS.key)
    enriched_df = lookup(
        matched_df,
        customer_days,
        [_CUSTOMER, _DAY],
        "left",
        row_id=REQUESTS.key,
        keys_like=requests,
    )
    facts = enriched_df.select(
        *REQUESTS.columns, home_city.alias("city"), "present_city"
    )
    return (
        warehouse.replace("requests_by_home_city", facts)
        .groupBy("city")
        .agg(
            count_rows("total_requests"),
            F.count_if(F.col("city") != F.col("present_city")).alias("moved_requests"),
            rounded_mean("max_budget").alias("avg_budget"),
        )
    )


def _latest_version_per_day(history: DataFrame) -> DataFrame:
    """Return the latest version per customer and day. Versions after 23:59:59 apply the next day."""
    effective_date = (F.col("valid_from") + F.expr("INTERVAL '0.999999' SECOND")).cast(
        "date"
    )
    versions = history.select(_CUSTOMER, effective_date.alias(_DAY), "version", "city")
    return latest_per_key(versions, [_CUSTOMER, _DAY], ["version"])


def _previous_homes_by_day(moves: DataFrame) -> DataFrame:
    """Return the first move per customer and day, keyed by the last day at the previous home."""
    first_move = F.min(F.struct("id", "previous_city")).alias("move")
    return moves.groupBy(_CUSTOMER, F.date_sub("move_date", 1).alias(_DAY)).agg(
        first_move
    )
