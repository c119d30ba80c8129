"""Row-level reconciliation between tables and their copies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import ACTIVITY, DEMAND_STORE, Entity
from estate_analytics.operators.differences import diff_tables
from estate_analytics.operators.joins import union_all
from estate_analytics.plans.csv_import import import_csv
from estate_analytics.session import run_in_parallel
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.tables import Source, read_table


def store_content_reconciliation(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """List the rows that reloading the demand tables from CSV files would add, remove or change.

    The dry-run imports write to separate directories, so they overwrite no source or output table.
    """
    import_tasks = [
        partial(import_csv, spark, source, None, entity) for entity in DEMAND_STORE
    ]
    imported_tables = {
        name: df
        for tables in run_in_parallel(spark, import_tasks)
        for name, df in tables.items()
    }
    return reconcile(spark, source, imported_tables, DEMAND_STORE, output)


def reconcile(
    spark: SparkSession,
    before: Source,
    after: Source,
    entities: Sequence[Entity],
    output: Output = None,
) -> DataFrame:
    """Compare tables in any two sources, such as a snapshot and its source store.

    Both versions of each differing row are written to ``<table>_differences``. The result lists
    each row's key and outcome and, for changed rows, the columns that differ.
    """
    warehouse = Warehouse.at(spark, output)

    def diff_entity(entity: Entity) -> DataFrame:
        dfs = [read_table(spark, source, entity) for source in (before, after)]
        if entity is ACTIVITY:
            dfs = [df.distinct() for df in dfs]
        with ScratchDir(spark) as scratch:
            diff_df = diff_tables(*dfs, [entity.key], scratch)
            written_df = warehouse.replace(f"{entity.name}_differences", diff_df)
        return written_df.select(
            F.lit(entity.name).alias("entity"),
            F.col("key")[entity.key].cast(key_type).alias("record_id"),
            "outcome",
            F.array_join("changed_columns", ",").alias("changed_columns"),
        )

    key_type = "string" if any(entity.is_collection for entity in entities) else "long"
    return union_all(
        run_in_parallel(spark, [partial(diff_entity, entity) for entity in entities])
    )
