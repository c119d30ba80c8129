"""Upsert REST gateway pages into copies of the customer and request tables.

Each target row tracks the delivery that last wrote it, so replayed or stale pages have no effect.
The first run is a full load, and later runs write only the upserted rows. Outcomes are never stored
in the target table: they are computed on demand by comparing it with the source table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import CUSTOMERS, REQUESTS, Entity
from estate_analytics.session import run_in_parallel
from estate_analytics.sinks.keyed import KeyedTable, id_range_bucket
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse, quarantine_table_name
from estate_analytics.sources.json_pages import (
    DELIVERY_ORDER,
    parse_deliveries,
    get_latest_records,
    get_rejected_records,
)
from estate_analytics.sources.tables import Source, read_landed, read_table

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def get_merge_target(warehouse: Warehouse, entity: Entity) -> KeyedTable:
    """Return the target table that the entity's pages are merged into."""
    columns = {**entity.columns, **DELIVERY_ORDER}
    table = warehouse.table(entity.name)
    return KeyedTable(table, columns, [entity.key], place=id_range_bucket(entity.key))


def gateway_customers_upsert(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert customer pages into the customer table and return it with each row's outcome."""
    baseline_df = read_table(spark, source, CUSTOMERS)
    merged_df = _upsert_pages(
        source, baseline_df, Warehouse.at(spark, output), CUSTOMERS
    )
    is_from_gateway = F.col("file_id").isNotNull()
    unchanged_df = merged_df.filter(~is_from_gateway).withColumn(
        "outcome", F.lit(UNCHANGED)
    )
    compared_df = _with_outcome(
        merged_df.filter(is_from_gateway), baseline_df, CUSTOMERS
    ).drop("given")
    return unchanged_df.unionByName(compared_df).select(*CUSTOMERS.columns, "outcome")


def gateway_requests_upsert(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert request pages into the request table and write the changes relative to the source."""
    warehouse = Warehouse.at(spark, output)
    baseline_df = read_table(spark, source, REQUESTS)
    merged_df = _upsert_pages(source, baseline_df, warehouse, REQUESTS)
    compared_df = with_request_outcomes(
        merged_df.filter(F.col("file_id").isNotNull()), baseline_df
    )
    return warehouse.replace(
        "request_changes", compared_df.filter(F.col("outcome") != UNCHANGED)
    )


def with_request_outcomes(requests: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``previous_status`` by comparing the requests with ``baseline_df``."""
    return _with_outcome(requests, baseline_df, REQUESTS).select(
        *REQUESTS.columns,
        "outcome",
        F.col("given.request_status").alias("previous_status"),
    )


def filter_newer_records(incoming_df: DataFrame, target: KeyedTable) -> DataFrame:
    """Return the records that have no target row or were delivered later than their target row."""
    (key,) = target.keys
    # In struct comparisons, null sorts before any value.
    delivery_order = F.struct(*DELIVERY_ORDER)
    existing_df = target.read_touched(incoming_df, key).select(
        key, delivery_order.alias("applied")
    )
    is_newer = F.col("applied").isNull() | (delivery_order > F.col("applied"))
    return incoming_df.join(existing_df, key, "left").filter(is_newer).drop("applied")


def _upsert_pages(
    source: Source, baseline_df: DataFrame, warehouse: Warehouse, entity: Entity
) -> DataFrame:
    spark = warehouse.spark
    target = get_merge_target(warehouse, entity)
    with ScratchDir(spark) as scratch:
        parsed_df = scratch.keep(
            parse_deliveries(read_landed(spark, source, "gateway", entity), entity)
        )
        incoming_df = get_latest_records(parsed_df, entity)

        def merge() -> None:
            if not (version := target.table.next_number()):
                baseline_only_df = baseline_df.join(
                    incoming_df, entity.key, "left_anti"
                )
                target.upsert(
                    baseline_only_df.unionByName(incoming_df, allowMissingColumns=True),
                    version,
                )
            elif not (
                changes_df := scratch.keep(filter_newer_records(incoming_df, target))
            ).isEmpty():
                target.upsert(changes_df, version)

        quarantine_table = quarantine_table_name(entity.name, "gateway")
        run_in_parallel(
            spark,
            [
                merge,
                partial(
                    warehouse.replace, quarantine_table, get_rejected_records(parsed_df)
                ),
            ],
        )
    return target.read()


def _with_outcome(rows: DataFrame, baseline_df: DataFrame, entity: Entity) -> DataFrame:
    """Add the baseline row as ``given``, plus ``outcome``. Shuffles only matching baseline rows."""
    row_struct = F.struct(*entity.columns)
    previous_df = baseline_df.join(rows, entity.key, "left_semi").select(
        entity.key, row_struct.alias("given")
    )
    outcome = (
        F.when(F.col("given").isNull(), INSERTED)
        .when(F.col("given") != row_struct, UPDATED)
        .otherwise(UNCHANGED)
    )
    return rows.join(previous_df, entity.key, "left").withColumn("outcome", outcome)
