"""Copy full gateway collections into tables of raw JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import ENTITIES, TEXT, Entity
from estate_analytics.operators.joins import union_all
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.gateway import PagedGateway
from estate_analytics.sources.json_pages import parse_json_table


def copy_collections(
    spark: SparkSession, gateway: PagedGateway, output: Output = None
) -> DataFrame:
    """Overwrite ``<entity>_records`` for each gateway collection and return all records.

    Each row has the record's ``page``, ``position`` within the page, raw key and JSON text. Nothing
    is overwritten until every collection is fully read, so a failure leaves existing tables intact.
    """
    pages = gateway.pages(spark)
    tables = {
        f"{name}_records": _records(pages, ENTITIES[name]) for name in gateway.addresses
    }
    return union_all(Warehouse.at(spark, output).replace_all(tables).values())


def extract_raw_key(entity: Entity) -> Column:
    """Return the key as text, or null if the key in ``record`` is not a JSON string or number."""
    key_path = """$._id["$oid"]""" if entity.is_collection else f"$.{entity.key}"
    key_type = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json("record"), key_path, "variant")
    )
    return F.when(key_type.rlike("^(OBJECT|ARRAY|BOOLEAN)"), None).otherwise(
        F.col(entity.key)
    )


def _records(pages: DataFrame, entity: Entity) -> DataFrame:
    entity_pages = pages.filter(F.col("entity") == entity.name).select(
        "entity", "page", "body"
    )
    parsed_df = parse_json_table(
        entity_pages, {entity.key: TEXT}, verbatim=lambda _: F.lit(True)
    )
    record_key = extract_raw_key(entity).alias("record_key")
    return parsed_df.select("entity", "page", "position", record_key, "record")
