"""Tables maintained incrementally from the price change stream."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import (
    AMOUNT,
    DATE,
    ID,
    PRICE_HISTORY,
    TEXT,
    build_schema,
)
from estate_analytics.functions.measures import count_rows
from estate_analytics.functions.parsing import parse_date
from estate_analytics.operators.blocks import assign_amount_blocks
from estate_analytics.operators.joins import lookup
from estate_analytics.operators.picking import match_as_of
from estate_analytics.operators.ranges import build_range_filter
from estate_analytics.operators.running_totals import with_total_before
from estate_analytics.reports.joined import MARKET_KEYS, active_demand, available_supply
from estate_analytics.sinks.keyed import KeyedTable
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse, quarantine_table_name
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source
from estate_analytics.streaming.runner import (
    FILES_PER_BATCH,
    Flow,
    read_stream,
    run_flows,
)

_ALERT_COLUMNS = {
    "mongo_id": TEXT,
    "property_id": ID,
    "previous_price": AMOUNT,
    "new_price": AMOUNT,
    "reached_requests": ID,
}


def latest_price_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each listing's latest price and number of price changes."""
    columns = {
        "property_id": ID,
        "latest_price": AMOUNT,
        "modification_date": DATE,
        "reason": TEXT,
        "changes": ID,
    }
    return KeyedTable(warehouse.table("latest_prices"), columns, ["property_id"])


def stream_latest_listing_price(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each listing's latest price, by date then document id, regardless of arrival order.

    Changes missing a listing id, a new price or a valid date are quarantined.
    """
    warehouse = Warehouse.at(spark, output)
    prices = latest_price_table(warehouse)
    quarantine = warehouse.table(quarantine_table_name("latest_prices"))

    change_date = parse_date("modification_date")
    reject_reason = (
        F.when(F.col("oracle_id").isNull(), "no_listing")
        .when(F.col("new_price").isNull(), "no_price")
        .when(change_date.isNull(), "no_date")
    )
    changes = read_stream(spark, source, PRICE_HISTORY, files_per_batch).withColumn(
        "fault", reject_reason
    )
    change = F.struct(
        change_date.alias("modification_date"), "mongo_id", "new_price", "reason"
    )
    latest_df = (
        changes.filter(F.col("fault").isNull())
        .groupBy(F.col("oracle_id").alias("property_id"))
        .agg(F.max(change).alias("latest"), count_rows("changes"))
        .select("property_id", "latest.*", "changes")
        .withColumnRenamed("new_price", "latest_price")
    )
    flows = [
        Flow(latest_df, prices.table, prices.upsert),
        Flow(changes.filter(F.col("fault").isNotNull()), quarantine, quarantine.append),
    ]
    run_flows(spark, flows, interval)
    return prices.read()


def stream_price_drop_alerts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert for each price drop that brings an available listing within active budgets.

    A drop reaches requests for the same city and type whose budget covers the new price but not
    the old one. Cumulative budget counts are computed once per run; batches only look them up.
    """
    alerts = Warehouse.at(spark, output).table("price_drop_alerts")
    tables = LinkedTables(spark, source)
    static_dfs = [
        available_supply(tables).select("property_id", *MARKET_KEYS),
        _build_cumulative_budget_counts(tables),
    ]
    new_price = F.col("new_price")
    price_drop_stream = (
        read_stream(spark, source, PRICE_HISTORY, files_per_batch)
        .filter((new_price > 0) & (new_price < F.col("previous_price")))
        .select(
            "mongo_id",
            F.col("oracle_id").alias("property_id"),
            "previous_price",
            "new_price",
        )
    )
    with ScratchDir(spark) as run_scratch:
        supply, budget_counts = run_scratch.keep_all(static_dfs)
        block_offsets = run_scratch.keep(
            budget_counts.groupBy(
                *MARKET_KEYS, (F.col("block") + 1).alias("block")
            ).agg(F.max("up_to").alias("in_lower_blocks"))
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with ScratchDir(spark) as batch_scratch:
                matched_df = lookup(
                    batch_df, supply, ["property_id"], row_id="mongo_id"
                )
                price_drops = batch_scratch.keep(matched_df)
                counts = batch_scratch.keep(
                    _count_budgets_below_prices(
                        price_drops, budget_counts, block_offsets
                    )
                )
                alerts.append(_build_price_drop_alerts(price_drops, counts), batch_id)

        run_flows(spark, [Flow(price_drop_stream, alerts, process_batch)], interval)
    return alerts.read(build_schema(_ALERT_COLUMNS))


def _build_cumulative_budget_counts(tables: LinkedTables) -> DataFrame:
    """Return distinct budgets per market with their ``block`` and cumulative count ``up_to``."""
    budgets = (
        active_demand(tables)
        .filter(F.col("max_budget").isNotNull())
        .groupBy(*MARKET_KEYS, F.col("max_budget").alias("budget"))
        .agg(count_rows("requests"))
    )
    block = assign_amount_blocks(F.col("budget"))
    requests = F.col("requests")
    return (
        with_total_before(
            budgets,
            "lower",
            requests,
            keys=MARKET_KEYS,
            order_by=["budget"],
            block=block,
        )
        .select(
            *MARKET_KEYS,
            block.alias("block"),
            "budget",
            (F.col("lower") + requests).alias("up_to"),
        )
        .sortWithinPartitions("block")
    )


def _count_budgets_below_prices(
    price_drops: DataFrame, budget_counts: DataFrame, block_offsets: DataFrame
) -> DataFrame:
    """Count the budgets in the same market below each previous and new price (``amount``).

    Uses the cumulative count at the next lower budget in the price's block, falling back to the
    block's starting count from ``block_offsets`` if there is none.
    """
    amounts = F.explode(F.array("previous_price", "new_price"))
    one_cent_below = F.col("amount") - F.lit(Decimal("0.01"))
    prices = (
        price_drops.select(*MARKET_KEYS, amounts.alias("amount"))
        .distinct()
        .withColumns(
            {"budget": one_cent_below, "block": assign_amount_blocks(one_cent_below)}
        )
    )
    join_keys = [*MARKET_KEYS, "block"]
    pruned_counts = budget_counts.filter(
        build_range_filter("block", prices.select("block"))
    ).join(prices, join_keys, "left_semi")
    blocks = prices.select(*join_keys).distinct()
    offsets = match_as_of(
        blocks,
        block_offsets.join(prices, MARKET_KEYS, "left_semi"),
        MARKET_KEYS,
        "block",
    )
    count_below = F.coalesce("up_to", "in_lower_blocks", F.lit(0)).alias("below")
    nearest_budgets = match_as_of(prices, pruned_counts, join_keys, "budget")
    return nearest_budgets.join(offsets, join_keys).select(
        *MARKET_KEYS, "amount", count_below
    )


def _build_price_drop_alerts(price_drops: DataFrame, below: DataFrame) -> DataFrame:
    """Build alerts by subtracting cumulative counts, which avoids joining drops to requests."""
    enriched_df = price_drops
    for price_col in ("previous_price", "new_price"):
        counts = below.withColumnsRenamed(
            {"amount": price_col, "below": f"below_{price_col}"}
        )
        enriched_df = lookup(
            enriched_df,
            counts,
            [*MARKET_KEYS, price_col],
            row_id="mongo_id",
            keys_like=price_drops,
        )
    reached_requests = F.col("below_previous_price") - F.col("below_new_price")
    alerts = enriched_df.filter(reached_requests > 0).withColumn(
        "reached_requests", reached_requests
    )
    return alerts.select(*_ALERT_COLUMNS)
