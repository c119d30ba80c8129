"""Catalog views that fetch live data from the REST gateways on every query."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import ENTITIES
from estate_analytics.functions.measures import count_rows
from estate_analytics.operators.joins import union_all
from estate_analytics.sinks.catalog_entries import CatalogDatabase, to_sql_literal
from estate_analytics.sources.gateway_source import (
    FORMAT,
    RECORD_FIELDS,
    Collection,
    register_gateway_format,
)
from estate_analytics.sources.json_pages import record_columns_sql, record_object_sql


def define_gateway_views(
    spark: SparkSession,
    urls: Mapping[str, str],
    *,
    database: str = "gateways",
    credentials_file: str | None = None,
) -> dict[str, str]:
    """Create a ``<table>_live`` view for each full-table endpoint and return the view names.

    Each view has its table's schema and one row per JSON object, including duplicates and objects
    without a key. Missing and malformed values are null. Nothing is fetched until a view is queried.
    Other sessions only need to register the connector with ``register_gateway_format``.
    """
    register_gateway_format(spark)
    catalog = CatalogDatabase(spark, database)
    catalog.create()
    for name in urls:
        for entry in (f"{name}_gateway", f"{name}_live"):
            catalog.has_own(entry)
    # No files are written here. LOCATION only makes the tables external rather than managed.
    database_uri = spark.catalog.getDatabase(database).locationUri
    for name, url in urls.items():
        table = f"{name}_gateway"
        columns = ENTITIES[name].columns
        location = to_sql_literal(f"{database_uri}/{table}")
        catalog.define_table(
            table, f"({RECORD_FIELDS}) USING {FORMAT} LOCATION {location}"
        )
        # Spark passes only query options to a Python data source, not table options.
        options = Collection(url, False, credentials_file).options()
        options_sql = ", ".join(
            f"{option} = {to_sql_literal(value)}" for option, value in options.items()
        )
        relation_sql = f"{catalog.qualified(table)} WITH ({options_sql})"
        objects_sql = f"SELECT {record_object_sql(columns)} FROM {relation_sql}"
        columns_sql = ", ".join(record_columns_sql(columns))
        catalog.define_view(
            f"{name}_live", f"SELECT {columns_sql} FROM ({objects_sql})"
        )
    return {name: catalog.qualified(f"{name}_live") for name in urls}


def profile_views(spark: SparkSession, views: Mapping[str, str]) -> DataFrame:
    """Count rows, distinct keys and null values in each view, using one query per view."""

    def profile_view(name: str) -> DataFrame:
        entity = ENTITIES[name]
        null_count = sum(F.count("*") - F.count(column) for column in entity.columns)
        return spark.sql(f"SELECT * FROM {views[name]}").agg(
            F.lit(name).alias("entity"),
            count_rows("row_count"),
            F.count_distinct(entity.key).alias("distinct_keys"),
            null_count.alias("null_cells"),
        )

    return union_all(map(profile_view, views))
