"""Load the demand store from landed CSV files.

Each distinct record is written either to the typed table or to ``<table>_csv_quarantine``, along
with its source file and the first validation rule it fails. ``import_report`` holds the loaded and
rejected counts. A rerun overwrites all of these tables.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import (
    CUSTOMERS,
    DEMAND_STORE,
    FEEDBACK,
    REQUESTS,
    Entity,
)
from estate_analytics.operators.joins import lookup, union_all
from estate_analytics.plans.rules import DUPLICATE_KEY, FOREIGN_KEY, validate_records
from estate_analytics.reports.demand import customers_per_city
from estate_analytics.reports.olap import view_cube_city_rating
from estate_analytics.session import is_broadcastable
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.views import register_views
from estate_analytics.sinks.warehouse import Output, Warehouse, quarantine_table_name
from estate_analytics.sources.csv_records import (
    parse_csv_records,
    parse_distinct_records,
    field_text,
    field_value,
)
from estate_analytics.sources.tables import (
    Source,
    read_landed,
    read_table,
    override_tables,
)

log = logging.getLogger(__name__)

# Fraction of files sampled to detect hot foreign keys, so that most files are parsed only once.
_GLIMPSED_SHARE = 0.1


class ParsedRecords(NamedTuple):
    """Parsed input records for one entity.

    ``distinct`` holds the deduplicated records in a ``fields`` column, plus source lineage columns.
    ``glimpse`` is a representative sample that is cheap to read, used to detect hot foreign keys.
    """

    entity: Entity
    distinct: DataFrame
    glimpse: DataFrame


class ImportResult(NamedTuple):
    """The loaded and quarantine tables written for one entity."""

    entity: Entity
    loaded: DataFrame
    rejected: DataFrame


def customers_csv_import(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Import the customer files, and return customer counts per city as a sanity check."""
    return customers_per_city(spark, import_csv(spark, source, output, CUSTOMERS))


def requests_csv_import(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Import and return requests, validating foreign keys against the source's customers."""
    return import_csv(spark, source, output, REQUESTS)[REQUESTS.name]


def feedback_csv_import(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Import and return feedback, validating foreign keys against the source's requests."""
    return import_csv(spark, source, output, FEEDBACK)[FEEDBACK.name]


def demand_store_rebuild(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Rebuild all three demand tables from files, and register the city and rating cube view."""
    cube = view_cube_city_rating(
        spark, import_csv(spark, source, output, *DEMAND_STORE)
    )
    register_views({"view_cube_city_rating": cube})
    return cube


def import_csv(
    spark: SparkSession, source: Source, output: Output, *entities: Entity
) -> dict[str, DataFrame]:
    """Import each entity's landed files in order, and return the loaded tables by name."""

    def parse_landed_files(entity: Entity) -> ParsedRecords:
        files = read_landed(spark, source, "csv", entity)
        sample_df = parse_csv_records(files.sample(fraction=_GLIMPSED_SHARE, seed=0))
        return ParsedRecords(
            entity, parse_distinct_records(files).select("file_id", "fields"), sample_df
        )

    return import_records(
        spark, source, output, [parse_landed_files(entity) for entity in entities]
    )


def import_records(
    spark: SparkSession,
    source: Source,
    output: Output,
    deliveries: Sequence[ParsedRecords],
) -> dict[str, DataFrame]:
    """Validate and load each entity's records in order, and return the loaded tables by name.

    Foreign keys are validated against the parent table loaded earlier in this call, if any, and
    otherwise against the source table.
    """
    warehouse = Warehouse.at(spark, output)
    results = []
    for delivery in deliveries:
        results.append(_import_entity(spark, source, warehouse, delivery))
        source = override_tables(source, {delivery.entity.name: results[-1].loaded})
    report = warehouse.replace(
        "import_report", union_all(_count_import_outcomes(result) for result in results)
    )
    for counts in report.collect():
        log.info("%s: %d loaded, %d rejected", *counts)
    return {result.entity.name: result.loaded for result in results}


def _import_entity(
    spark: SparkSession, source: Source, warehouse: Warehouse, delivery: ParsedRecords
) -> ImportResult:
    entity, reason = delivery.entity, F.col("reason")
    records = validate_records(delivery.distinct, entity).select(
        *delivery.distinct.columns,
        "key",
        "parent_key",
        F.get("breaches", 0).alias("reason"),
    )
    if entity.foreign_key:
        parents = read_table(spark, source, entity.foreign_key.target)
        records = _reject_orphans(records, parents, entity, delivery.glimpse)

    typed_columns = [
        field_text(entity, name).cast(dtype).alias(name)
        for name, dtype in entity.columns.items()
    ]
    with ScratchDir(spark) as scratch:
        validated = _reject_duplicates(
            scratch.keep(records.drop("parent_key")), scratch
        )
        tables = {
            entity.name: validated.filter(reason.isNull()).select(*typed_columns),
            quarantine_table_name(entity.name, "csv"): validated.filter(
                reason.isNotNull()
            ).drop("key"),
        }
        return ImportResult(entity, *warehouse.replace_all(tables).values())


def _reject_orphans(
    records: DataFrame, parents: DataFrame, entity: Entity, glimpse: DataFrame
) -> DataFrame:
    foreign_key = entity.foreign_key
    parent_keys = parents.select(foreign_key.target.key, F.lit(True)).toDF(
        "parent_key", "has_parent"
    )
    if not is_broadcastable(parents):
        # Force a sort-merge join: Spark estimates the key column's size as a fraction of the
        # compressed file size, and would otherwise broadcast millions of keys.
        parent_keys = parent_keys.hint("merge")
    glimpse = glimpse.select(
        field_value(entity, foreign_key.column).alias("parent_key")
    )
    is_orphan = F.col("parent_key").isNotNull() & F.col("has_parent").isNull()
    return (
        lookup(
            records,
            parent_keys,
            ["parent_key"],
            "left",
            row_id="fields",
            keys_like=glimpse,
        )
        .withColumn("reason", F.coalesce("reason", F.when(is_orphan, FOREIGN_KEY)))
        .drop("has_parent")
    )


def _reject_duplicates(records: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Reject all otherwise valid records that share a key, since the correct one is unknown."""
    duplicate_keys = (
        records.filter(F.col("reason").isNull())
        .groupBy("key")
        .agg((F.count("*") > 1).alias("is_contested"))
        .filter("is_contested")
    )
    return (
        lookup(records, scratch.keep(duplicate_keys), ["key"], "left", row_id="fields")
        .withColumn(
            "reason", F.coalesce("reason", F.when(F.col("is_contested"), DUPLICATE_KEY))
        )
        .drop("is_contested")
    )


def _count_import_outcomes(result: ImportResult) -> DataFrame:
    is_loaded = F.col("is_loaded")
    outcomes = result.loaded.select(F.lit(True)).union(
        result.rejected.select(F.lit(False))
    )
    return outcomes.toDF("is_loaded").agg(
        F.lit(result.entity.name).alias("table_name"),
        F.count_if(is_loaded).alias("loaded"),
        F.count_if(~is_loaded).alias("rejected"),
    )
