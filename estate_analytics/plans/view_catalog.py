"""Register the tables and all published reports in the Spark catalog, visible to every session.

The views are not materialized, so they reflect the contents of their tables at query time.
They persist as long as the catalog does: with a metastore, they outlive the application.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import ENTITIES
from estate_analytics.operators.joins import hot_keys, get_salt_count
from estate_analytics.plans.layers import FEDERATED_SOURCES
from estate_analytics.plans.view_definitions import DEFINITIONS, LINKS
from estate_analytics.session import run_in_parallel
from estate_analytics.sinks.catalog_entries import CatalogDatabase, to_sql_literal
from estate_analytics.sinks.views import count_view_rows
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.tables import (
    Source,
    check_schemas,
    conform_to_schema,
    read_table,
)


def view_catalog_publish(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    database: str = "default",
    today: date | None = None,
) -> DataFrame:
    """Load the eleven tables into the catalog, create all views, and return report row counts."""
    catalog = ViewCatalog(spark, database)
    catalog.load(source, output)
    catalog.define_views(today)
    return catalog.count_rows()


class ViewCatalog(CatalogDatabase):
    """The catalog database that holds the tables and the report views."""

    def load(self, source: Source, output: Output = None) -> None:
        """Copy the tables, then point the catalog at the copies. Existing files are not deleted."""
        check_schemas(self.spark, source, FEDERATED_SOURCES)
        self.create()
        existing = [entity for entity in FEDERATED_SOURCES if self.has_own(entity.name)]
        warehouse = Warehouse.at(self.spark, output)
        tables = {e.name: read_table(self.spark, source, e) for e in FEDERATED_SOURCES}
        warehouse.replace_all(tables)
        for entity in FEDERATED_SOURCES:
            (version,) = warehouse.table(entity.name).current_versions()
            table = self.qualified(entity.name)
            location = to_sql_literal(version.path)
            if entity in existing:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            else:
                definition = (
                    f"({entity.schema.toDDL()}) USING parquet LOCATION {location}"
                )
                self.define_table(entity.name, definition)

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to the named tables. Other sessions see them after calling ``refresh``."""
        writers = {
            name: conform_to_schema(df, ENTITIES[name]).write
            for name, df in tables.items()
        }
        inserts = [
            partial(writer.insertInto, self.qualified(name))
            for name, writer in writers.items()
        ]
        run_in_parallel(self.spark, inserts)

    def define_views(self, today: date | None = None) -> None:
        """Create or replace the source and report views. ``today`` defaults to each query's date.

        The joins salt the keys that are currently skewed. Recreate the views when other keys become
        skewed; stale hot keys affect only load balancing, not the results.
        """
        substitutions = {
            entity.name: self.qualified(entity.name) for entity in FEDERATED_SOURCES
        }
        for placeholder, (table, column) in LINKS.items():
            skewed_keys = hot_keys(self.spark.table(substitutions[table]), [column])
            substitutions[placeholder] = ", ".join(map(str, skewed_keys)) or "NULL"
        substitutions["salts"] = str(get_salt_count(self.spark))
        substitutions["today"] = (
            f"DATE '{today.isoformat()}'" if today else "current_date()"
        )
        source_views = {
            table.view_name: f"SELECT * FROM ${table.name}"
            for table in FEDERATED_SOURCES
        }
        statements = {**source_views, **DEFINITIONS}
        for view in statements:
            self.has_own(view)
        for view, statement in statements.items():
            self.define_view(view, Template(statement).substitute(substitutions))

    def refresh(self) -> None:
        """Refresh cached table metadata so this session sees other sessions' loads and appends."""
        for entity in FEDERATED_SOURCES:
            self.spark.catalog.refreshTable(self.qualified(entity.name))

    def count_rows(self) -> DataFrame:
        """Return the ``view_name`` and ``row_count`` of each report view."""
        counts = count_view_rows(self.spark, map(self.qualified, DEFINITIONS))
        return counts.withColumn("view_name", F.substring_index("view_name", ".", -1))
