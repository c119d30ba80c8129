"""Inventory landed JSON fields to detect schema drift, such as new fields or changed types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.json_paths import extract_typed_paths
from estate_analytics.functions.measures import count_rows
from estate_analytics.operators.joins import union_all
from estate_analytics.session import default_settings
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.json_pages import explode_pages, parse_pages
from estate_analytics.sources.tables import Source, read_landed

_LAST_OF_EQUAL_NAMES = {"spark.sql.variant.allowDuplicateKeys": "true"}


def landed_field_inventory(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return every JSON path and type, including nested, in parseable pages and dumps.

    Each row has a record count, first-seen and last-seen timestamps, and the first file containing
    the field. For duplicate keys within an object, the last value is used. Paths are extracted
    before the shuffle, so each task shuffles only one row per field and fetch timestamp.
    """
    files = union_all(
        read_landed(spark, source, channel) for channel in ("gateway", "dump")
    )
    with default_settings(spark, _LAST_OF_EQUAL_NAMES):
        return Warehouse.at(spark, output).replace(
            "landed_field_inventory", _build_field_inventory(files)
        )


def _build_field_inventory(files: DataFrame) -> DataFrame:
    records = explode_pages(parse_pages(files, verbatim=lambda _: F.lit(True)))
    group_keys = ["channel", "entity", "path", "json_type"]
    return (
        records.select("*", F.inline(extract_typed_paths(F.col("record"))))
        .groupBy(*group_keys, "fetched_at")
        .agg(count_rows("records"), F.min("file_id").alias("file_id"))
        .groupBy(*group_keys)
        .agg(
            F.sum("records").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.min_by("file_id", "fetched_at").alias("first_file_id"),
        )
    )
