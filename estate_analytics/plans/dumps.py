"""Load JSON dumps and assign each document an id and a cross-store sequence number.

``oracle_id`` numbers a collection's documents from 1, ordered by file and then position.
``mongo_id`` is the hex encoding of that file and position, so it is unique. Both ids are
deterministic across reruns. Unreadable files are recorded in ``dumps_quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import (
    ACTIVITY,
    DOCUMENT_STORE,
    MARKET_INSIGHTS,
    PRICE_HISTORY,
    REVIEWS,
    Entity,
)
from estate_analytics.operators.blocks import assign_balanced_blocks
from estate_analytics.operators.joins import union_all
from estate_analytics.operators.running_totals import with_total_before
from estate_analytics.reports.documents import price_change
from estate_analytics.sinks.documents import export_documents
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse, quarantine_table_name
from estate_analytics.sources.json_pages import parse_json_table, page_error_reason
from estate_analytics.sources.tables import Source, read_landed

_ASSIGNED = ("mongo_id", "oracle_id")
_QUARANTINE = quarantine_table_name("dumps")
# The column that identifies a document's subject (property, city or user), per collection.
_SUBJECTS = {
    PRICE_HISTORY: "property_id",
    REVIEWS: "property_id",
    MARKET_INSIGHTS: "city",
    ACTIVITY: "user_id",
}


def collection_dump_load(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write a typed table per collection, and return each document's file, position and new ids."""
    with ScratchDir(spark) as scratch:
        dumps = scratch.keep(_read_dumps(spark, source, *DOCUMENT_STORE), "entity")
        documents = _assign_ids(dumps, scratch.keep(_compute_file_offsets(dumps)))
        tables = {
            entity.name: documents.filter(F.col("entity") == entity.name).select(
                *entity.columns, "file_id", "position"
            )
            for entity in DOCUMENT_STORE
        }
        tables[_QUARANTINE] = _find_unreadable_files(dumps)
        written_tables = Warehouse.at(spark, output).replace_all(tables)
    return union_all(
        written_tables[entity.name]
        .withColumns({"entity": F.lit(entity.name), "subject": F.col(subject_col)})
        .select("entity", "file_id", "position", "oracle_id", "subject", "mongo_id")
        for entity, subject_col in _SUBJECTS.items()
    )


def price_dump_top_increases(
    spark: SparkSession, source: Source, output: Output = None, *, k: int = 5
) -> DataFrame:
    """Export and return the ``k`` largest price increases in the price history dumps."""
    warehouse = Warehouse.at(spark, output)
    with ScratchDir(spark) as scratch:
        dumps = scratch.keep(_read_dumps(spark, source, PRICE_HISTORY))
        warehouse.replace(_QUARANTINE, _find_unreadable_files(dumps))
        top_increases = (
            _assign_ids(dumps, _compute_file_offsets(dumps))
            .select(
                "mongo_id", "oracle_id", "property_id", price_change().alias("diff")
            )
            .filter(F.col("diff").isNotNull())
            .orderBy(F.desc("diff"), "oracle_id")
            .limit(k)
        )
        return export_documents(top_increases, warehouse, "top_price_increases").drop(
            "mongo_id"
        )


def _read_dumps(spark: SparkSession, source: Source, *entities: Entity) -> DataFrame:
    """Read the entities' documents in a single pass, using the union of their schemas."""
    columns = {
        name: dtype
        for entity in entities
        for name, dtype in entity.columns.items()
        if name not in _ASSIGNED
    }
    files = read_landed(spark, source, "dump", *entities).select(
        "entity", "file_id", "body"
    )
    return parse_json_table(files, columns).drop("object")


def _find_unreadable_files(dumps: DataFrame) -> DataFrame:
    return dumps.select(
        "entity", "file_id", page_error_reason().alias("reason")
    ).dropna(subset="reason")


def _compute_file_offsets(dumps: DataFrame) -> DataFrame:
    """Count the documents preceding each file in its collection, without sorting the documents."""
    file_counts = dumps.filter(F.col("position") == 1).select(
        "entity", "file_id", "records"
    )
    return with_total_before(
        file_counts,
        "earlier",
        F.col("records"),
        keys=["entity"],
        order_by=["file_id"],
        block=assign_balanced_blocks(file_counts, ["file_id"]),
    ).select("file_id", "earlier")


def _assign_ids(dumps: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add both ids. Files without documents have no offset, so the inner join drops their rows."""
    hex_id = F.concat(
        F.lpad(F.hex("file_id"), 16, "0"), F.lpad(F.hex("position"), 8, "0")
    )
    return dumps.join(offsets, "file_id").withColumns(
        {"mongo_id": F.lower(hex_id), "oracle_id": F.col("earlier") + F.col("position")}
    )
