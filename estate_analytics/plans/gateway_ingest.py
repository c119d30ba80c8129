"""Ingest REST gateway pages into typed tables.

Records are deduplicated by key, keeping the latest delivered version without merging fields.
Unparseable pages and records without a key go to ``<table>_gateway_quarantine`` and never fail
the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import (
    FEEDBACK,
    MARKET_INSIGHTS,
    PRICE_HISTORY,
    REVIEWS,
    Entity,
)
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse, quarantine_table_name
from estate_analytics.sources.json_pages import (
    parse_deliveries,
    explode_pages,
    get_latest_records,
    parse_pages,
    get_rejected_records,
)
from estate_analytics.sources.tables import Source, read_landed


def gateway_page_scan(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Report each gateway page's status and record count.

    The raw JSON records are written to ``gateway_records`` with their page and position.
    To scan live page URLs, pass a ``Gateway`` as the source.
    """
    files = read_landed(spark, source, "gateway").select("file_id", "entity", "body")
    with ScratchDir(spark) as scratch:
        pages = scratch.keep(parse_pages(files, verbatim=lambda _: F.lit(True)))
        records = (
            explode_pages(pages)
            .filter(F.col("position").isNotNull())
            .select("file_id", "entity", "position", "record")
        )
        tables = {"gateway_pages": pages.drop("objects"), "gateway_records": records}
        return Warehouse.at(spark, output).replace_all(tables)["gateway_pages"]


def gateway_feedback_ingest(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Ingest feedback pages and return the latest version of each record."""
    return ingest_pages(spark, source, output, FEEDBACK)


def gateway_price_history_ingest(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Ingest and return price changes, with exact prices and parsed dates."""
    return ingest_pages(spark, source, output, PRICE_HISTORY)


def gateway_market_ingest(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Ingest and return market snapshots, with parsed timestamps."""
    return ingest_pages(spark, source, output, MARKET_INSIGHTS)


def gateway_reviews_ingest(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Ingest and return reviews, with parsed dates and untruncated comments."""
    return ingest_pages(spark, source, output, REVIEWS)


def ingest_pages(
    spark: SparkSession, source: Source, output: Output, entity: Entity
) -> DataFrame:
    """Overwrite the entity's table with the latest records from its pages and return it."""
    with ScratchDir(spark) as scratch:
        parsed_df = scratch.keep(
            parse_deliveries(read_landed(spark, source, "gateway", entity), entity)
        )
        tables = {
            entity.name: get_latest_records(parsed_df, entity).select(*entity.columns),
            quarantine_table_name(entity.name, "gateway"): get_rejected_records(
                parsed_df
            ),
        }
        return Warehouse.at(spark, output).replace_all(tables)[entity.name]
