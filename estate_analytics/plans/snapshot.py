"""Snapshot a remote store so that reports do not have to query it repeatedly."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import DEMAND_STORE, LISTING_STORE, Entity
from estate_analytics.functions.measures import count_rows
from estate_analytics.operators.differences import row_digest
from estate_analytics.session import run_in_parallel
from estate_analytics.sinks.views import register_views
from estate_analytics.sinks.warehouse import Output, Version, Warehouse
from estate_analytics.sources.tables import Source, read_table

_REPORT_COLUMNS = (
    "table_name string, row_count long, min_id long, max_id long, null_cells long"
)


class SnapshotMismatchError(RuntimeError):
    """Raised when a written snapshot's metrics differ from those of the source rows."""


def listing_store_snapshot(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Snapshot the four listing tables, register a view on each, and return their metrics."""
    return save_tables(spark, source, Warehouse.at(spark, output), LISTING_STORE)


def demand_store_snapshot(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Snapshot the three demand tables, register a view on each, and return their metrics."""
    return save_tables(spark, source, Warehouse.at(spark, output), DEMAND_STORE)


def save_tables(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse,
    entities: Sequence[Entity],
) -> DataFrame:
    """Stage a snapshot of each entity, and replace the tables and views only if all reconcile.

    The source may be a ``Database``. Its metrics, including a checksum of all values, are observed
    during the write. It is therefore read only once, and concurrent changes to it cannot fail the
    reconciliation.
    """

    def stage_and_reconcile(entity: Entity) -> tuple[Version, dict]:
        table = warehouse.table(entity.name)
        observation = Observation()
        staged = table.draft(
            source_dfs[entity].observe(observation, *_table_metrics(entity)),
            table.next_number(),
        )
        snapshot_df = table.read_versions([staged], entity.schema)
        metrics = snapshot_df.agg(*_table_metrics(entity)).first().asDict()
        if metrics != observation.get:
            raise SnapshotMismatchError(
                f"{entity.name}: read {observation.get}, but the copy has {metrics}"
            )
        del metrics["digest"]
        return staged, {"table_name": entity.name, **metrics}

    source_dfs = {entity: read_table(spark, source, entity) for entity in entities}
    snapshots = run_in_parallel(
        spark, [partial(stage_and_reconcile, entity) for entity in entities]
    )
    for entity, (staged, _) in zip(entities, snapshots, strict=True):
        table = warehouse.table(entity.name)
        table.commit(staged)
        register_views({entity.view_name: table.read(entity.schema)})
    report = pa.Table.from_pylist([metrics for _, metrics in snapshots])
    return warehouse.replace(
        "snapshot_report", spark.createDataFrame(report, _REPORT_COLUMNS)
    )


def _table_metrics(entity: Entity) -> list[Column]:
    return [
        count_rows("row_count"),
        F.min(entity.key).alias("min_id"),
        F.max(entity.key).alias("max_id"),
        sum(F.count("*") - F.count(name) for name in entity.columns).alias(
            "null_cells"
        ),
        F.sum(row_digest([F.col(name) for name in entity.columns])).alias("digest"),
    ]
