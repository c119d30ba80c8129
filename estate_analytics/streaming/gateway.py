"""Incremental ingestion of paginated gateway collections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import ENTITIES, ID, INTEGER, TEXT, build_schema
from estate_analytics.operators.joins import union_all
from estate_analytics.plans.gateway_copy import extract_raw_key
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.gateway_source import (
    FORMAT,
    Collection,
    register_gateway_format,
)
from estate_analytics.sources.json_pages import record_columns_sql, record_object_sql
from estate_analytics.streaming.runner import Flow, run_flows

_FOLLOWED_SCHEMA = build_schema(
    {
        "entity": TEXT,
        "page": ID,
        "position": INTEGER,
        "record_key": TEXT,
        "record": TEXT,
        "run": INTEGER,
    }
)


def follow_collections(
    spark: SparkSession,
    urls: Mapping[str, str],
    output: Output = None,
    *,
    run: int | None = None,
    credentials_file: str | None = None,
    pages_per_batch: int = 100_000,
    interval: str | None = None,
) -> DataFrame:
    """Append the records from each table's URL to ``<table>_followed`` and return all stored rows.

    Each row holds the record's page and position, raw key, JSON text, and the caller-supplied
    number of the ``run`` that stored it. When restarted on the same output, the streams resume
    after the last stored page. An unreadable page stops the streams and is retried on restart.
    """
    register_gateway_format(spark)
    warehouse, flows = Warehouse.at(spark, output), []
    for name, url in urls.items():
        entity = ENTITIES[name]
        table = warehouse.table(f"{name}_followed")
        last_write = table.read_versions(
            table.current_versions()[-1:], _FOLLOWED_SCHEMA
        )
        last_page = last_write.agg(F.max("page")).first()[0] or 0
        collection = Collection(url, True, credentials_file, last_page, pages_per_batch)
        records = (
            spark.readStream.load(format=FORMAT, **collection.options())
            .selectExpr("*", record_object_sql([entity.key]))
            .selectExpr("*", *record_columns_sql({entity.key: TEXT}))
            .withColumns({"entity": F.lit(name), "run": F.lit(run).cast(INTEGER)})
            .withColumn("record_key", extract_raw_key(entity))
        )
        flows.append(
            Flow(records.to(_FOLLOWED_SCHEMA), table, table.append, is_polled=True)
        )
    run_flows(spark, flows, interval)
    return union_all(flow.table.read(_FOLLOWED_SCHEMA) for flow in flows)
