"""Overwrite a table with the contents of a single large file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import DEMAND_STORE, Entity
from estate_analytics.plans.csv_import import ParsedRecords, import_records
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.single_files import (
    read_single_array,
    read_single_csv,
    read_csv_records,
)
from estate_analytics.sources.tables import Source


def import_single_csv(
    spark: SparkSession, path: str, entity: Entity, output: Output = None, **sizes: int
) -> DataFrame:
    """Overwrite a table with a CSV file's numbered records. A malformed file changes nothing."""
    records = read_single_csv(spark, path, entity, **sizes)
    return Warehouse.at(spark, output).replace(entity.name, records)


def import_checked_csv(
    spark: SparkSession,
    paths: Mapping[str, str],
    parents: Source,
    output: Output = None,
    **sizes: int,
) -> dict[str, DataFrame]:
    """Validate one CSV file per demand table, overwrite the tables, and return them by name.

    The result matches an import of the same records from many small files: exact duplicates are
    dropped, and an empty field is null even when quoted. A record that violates a constraint goes
    to ``<table>_csv_quarantine`` with its first ``position`` in the file. Foreign keys are checked
    against the parent table in the same load, falling back to the one in ``parents``.

    All files are read before any table is overwritten, so a malformed file changes nothing.
    """
    entities = [entity for entity in DEMAND_STORE if entity.name in paths]
    if not entities or len(entities) < len(paths):
        raise ValueError(
            f"name one or more of {[entity.name for entity in DEMAND_STORE]}"
        )
    fields = F.transform("fields", lambda field: F.when(field != "", field)).alias(
        "fields"
    )
    with ScratchDir(spark) as scratch:

        def read_distinct(entity: Entity) -> ParsedRecords:
            records = read_csv_records(spark, paths[entity.name], entity, **sizes)
            first_occurrences = records.groupBy(fields).agg(
                F.min("position").alias("position")
            )
            distinct = scratch.keep(first_occurrences.select("position", "fields"))
            return ParsedRecords(entity, distinct, glimpse=distinct)

        return import_records(
            spark, parents, output, [read_distinct(entity) for entity in entities]
        )


def load_single_dump(
    spark: SparkSession, path: str, entity: Entity, output: Output = None, **sizes: int
) -> DataFrame:
    """Overwrite a collection with a JSON array's objects. A malformed file changes nothing."""
    documents = read_single_array(spark, path, entity, **sizes)
    return Warehouse.at(spark, output).replace(entity.name, documents)
