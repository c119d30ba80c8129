"""Backfill missing cross-store foreign keys in documents by matching on UUID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import (
    ACTIVITY,
    CUSTOMERS,
    LISTINGS,
    PRICE_HISTORY,
    REVIEWS,
)
from estate_analytics.operators.joins import lookup, union_all
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.tables import Source, read_table

# Each entry is (collections whose links are combined, shared UUID column, referenced table).
LINK_POOLS = (
    ((PRICE_HISTORY, REVIEWS), "property_id", LISTINGS),
    ((ACTIVITY,), "user_id", CUSTOMERS),
)


def document_link_backfill(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write backfilled copies of three collections and report each unlinked document's outcome.

    A document is ``linked`` if other documents with its UUID reference exactly one existing row,
    ``ambiguous`` if they reference several, and ``unmatched`` if none. Existing links never change,
    and documents that already have one are copied without a shuffle.
    """
    linked, unlinked = {}, {}
    with ScratchDir(spark) as scratch:
        for entities, uuid_col, target in LINK_POOLS:
            collections = {
                entity.name: read_table(spark, source, entity) for entity in entities
            }
            links = union_all(
                df.select(uuid_col, "oracle_id") for df in collections.values()
            )
            candidates = scratch.keep(
                _find_link_candidates(
                    links, uuid_col, read_table(spark, source, target)
                )
            )
            for name, df in collections.items():
                linked[name] = df.filter(F.col("oracle_id").isNotNull())
                unlinked[name] = _backfill_links(df, candidates, uuid_col)

        backfilled = dict(
            zip(unlinked, scratch.keep_all(unlinked.values()), strict=True)
        )
        tables = {
            name: linked[name].unionByName(backfilled[name].drop("outcome"))
            for name in linked
        }
        tables["document_links"] = union_all(
            df.select(F.lit(name).alias("entity"), "mongo_id", "outcome", "oracle_id")
            for name, df in backfilled.items()
        ).distinct()
        return Warehouse.at(spark, output).replace_all(tables)["document_links"]


def _find_link_candidates(
    links: DataFrame, uuid_col: str, target_df: DataFrame
) -> DataFrame:
    """Return each UUID matching a target row, with ``outcome`` and, if unique, ``oracle_id``."""
    is_unique = F.count("*") == 1
    return (
        links.filter(F.col(uuid_col) != "")
        .distinct()
        .join(target_df.select(F.col("id").alias("oracle_id")), "oracle_id")
        .groupBy(uuid_col)
        .agg(
            F.when(is_unique, F.min("oracle_id")).alias("oracle_id"),
            F.when(is_unique, "linked").otherwise("ambiguous").alias("outcome"),
        )
    )


def _backfill_links(
    documents: DataFrame, candidates: DataFrame, uuid_col: str
) -> DataFrame:
    """Return the unlinked documents with their ``outcome`` and any resolved ``oracle_id``."""
    unlinked_df = documents.filter(F.col("oracle_id").isNull()).drop("oracle_id")
    # Duplicate events share an ID and differ only in the log partition that contains them.
    row_id = F.struct("mongo_id", F.spark_partition_id())
    joined_df = lookup(unlinked_df, candidates, [uuid_col], "left", row_id=row_id)
    return joined_df.fillna({"outcome": "unmatched"})
