"""Deduplicate records that were imported more than once under different ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import (
    ACTIVITY,
    DOCUMENT_STORE,
    FEEDBACK,
    ID,
    REQUESTS,
    Entity,
)
from estate_analytics.operators.joins import lookup, union_all
from estate_analytics.session import run_in_parallel
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.tables import Source, read_table


def double_import_removal(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Deduplicate requests, feedback and the document collections, and list the retained records.

    Among records that differ only by id, the one with the lowest id is kept. Feedback on a removed
    request is first remapped to the retained request, which may reveal more duplicates. Requests
    are written last, so an interrupted run never leaves feedback referencing a removed request.
    """
    warehouse = Warehouse.at(spark, output)
    inputs = {
        entity: read_table(spark, source, entity)
        for entity in (FEEDBACK, *DOCUMENT_STORE)
    }
    requests = read_table(spark, source, REQUESTS)

    def write_and_summarize(entity: Entity, deduplicated: DataFrame) -> DataFrame:
        warehouse.replace(entity.name, deduplicated.select(*entity.columns))
        request_id = F.col("request_id") if entity is FEEDBACK else F.lit(None).cast(ID)
        return deduplicated.select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.key).cast("string").alias("record_id"),
            "removed_copies",
            request_id.alias("request_id"),
        )

    def deduplicate_and_write(entity: Entity) -> DataFrame:
        return write_and_summarize(
            entity, scratch.keep(_deduplicate_records(inputs[entity], entity))
        )

    with ScratchDir(spark) as scratch:
        unique_requests = scratch.keep(_deduplicate_records(requests, REQUESTS))
        inputs[FEEDBACK] = _remap_feedback_to_originals(
            inputs[FEEDBACK], requests, unique_requests
        )
        summaries = run_in_parallel(
            spark, [partial(deduplicate_and_write, entity) for entity in inputs]
        )
        summaries.append(write_and_summarize(REQUESTS, unique_requests))
        return warehouse.replace("double_import_removal", union_all(summaries))


def _deduplicate_records(rows: DataFrame, entity: Entity) -> DataFrame:
    key, *non_key_columns = entity.columns
    records = rows.distinct() if entity is ACTIVITY else rows
    duplicate_count = (F.count("*") - 1).alias("removed_copies")
    return records.groupBy(*non_key_columns).agg(F.min(key).alias(key), duplicate_count)


def _remap_feedback_to_originals(
    feedback: DataFrame, requests: DataFrame, unique_requests: DataFrame
) -> DataFrame:
    key, *non_key_columns = REQUESTS.columns
    content = F.struct(*non_key_columns).alias("content")
    duplicate_groups = unique_requests.filter("removed_copies > 0").select(
        content, F.col(key).alias("original")
    )
    id_mapping = lookup(
        requests.select(key, content), duplicate_groups, ["content"], row_id=key
    ).drop("content")
    joined = lookup(feedback, id_mapping, [key], "left", row_id=FEEDBACK.key)
    return joined.withColumn(key, F.coalesce("original", key))
