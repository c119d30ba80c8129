"""Create and drop this library's tables and views in the Spark catalog.

Entries are tagged with a comment so that an unrelated entry with the same name is never replaced.
All tables are external, so dropping one does not delete its data files.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from estate_analytics.sources.gateway_source import register_gateway_format

MANAGED_ENTRY_COMMENT = "Loaded by estate_analytics"


def to_sql_literal(text: str) -> str:
    """Escape and quote the text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class CatalogDatabase:
    """A catalog database accessed through a Spark session."""

    spark: SparkSession
    database: str = "default"

    def create(self) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}"
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def has_own(self, name: str) -> bool:
        """Return whether the entry exists. Raise ``FileExistsError`` if this library does not own it."""
        metadata = self._entry(name)
        if metadata and not metadata.comment().contains(MANAGED_ENTRY_COMMENT):
            raise FileExistsError(
                f"{self.qualified(name)} is not this job's; use another database"
            )
        return metadata is not None

    def define_view(self, name: str, query: str) -> None:
        """Create a view, or replace one owned by this library."""
        self.has_own(name)
        view_clause = f"VIEW {self.qualified(name)} COMMENT {to_sql_literal(MANAGED_ENTRY_COMMENT)}"
        self.spark.sql(f"CREATE OR REPLACE {view_clause} AS {query}")

    def define_table(self, name: str, definition: str) -> None:
        """Create a table, or replace one owned by this library. ``definition`` must set a location."""
        if self.has_own(name):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        table_clause = f"TABLE {self.qualified(name)} {definition}"
        self.spark.sql(
            f"CREATE {table_clause} COMMENT {to_sql_literal(MANAGED_ENTRY_COMMENT)}"
        )

    def drop(self, name: str) -> list[str]:
        """Drop a table or view if it exists, cascading to dependent views in any database.

        Returns the dropped entries as ``database.name``. Views are dropped before their
        dependencies, so an interruption leaves no broken views. A managed table raises
        ``ValueError``, because dropping it would delete its data files.
        """
        if (metadata := self._entry(name)) is None:
            return []
        if (table_type := metadata.tableType().name()) == "MANAGED":
            raise ValueError(f"dropping {self.qualified(name)} would delete its files")
        register_gateway_format(self.spark)
        target = (metadata.database(), metadata.identifier().table())
        dependencies = {
            view: self._entries_read_by(*view) for view in self._all_views()
        }
        dependents = [
            view
            for view in dependencies
            if target in dependencies[view] and view != target
        ]
        # Dependencies are transitive, so sorting by descending count puts views before their sources.
        drop_order = [
            *sorted(dependents, key=lambda view: -len(dependencies[view])),
            target,
        ]
        for database, entry_name in drop_order:
            is_table = (database, entry_name) == target and table_type != "VIEW"
            qualified_name = CatalogDatabase(self.spark, database).qualified(entry_name)
            self.spark.sql(f"DROP {'TABLE' if is_table else 'VIEW'} {qualified_name}")
        return [".".join(name_parts) for name_parts in drop_order]

    def _entry(self, name: str) -> JavaObject | None:
        """Return the entry's JVM metadata, or ``None`` if it does not exist.

        ``spark.catalog`` exposes neither the comment nor the table type for Python data sources.
        """
        session_state = self.spark._jsparkSession.sessionState()
        identifier = session_state.sqlParser().parseTableIdentifier(
            self.qualified(name)
        )
        catalog = session_state.catalog()
        return (
            catalog.getTableMetadata(identifier)
            if catalog.tableExists(identifier)
            else None
        )

    def _all_views(self) -> list[tuple[str, str]]:
        return [
            (database.name, view.viewName)
            for database in self.spark.catalog.listDatabases()
            for view in self.spark.sql(
                f"SHOW VIEWS IN {_quote_identifier(database.name)}"
            ).collect()
            if not view.isTemporary
        ]

    def _entries_read_by(self, database: str, view: str) -> set[tuple[str, str]]:
        """Return the view and its transitive dependencies, or an empty set if it fails to resolve."""
        try:
            df = self.spark.table(CatalogDatabase(self.spark, database).qualified(view))
        except AnalysisException:
            return set()
        plan = df._jdf.queryExecution().analyzed().treeString().lower()
        return set(
            re.findall(r"^[ :+-]*subqueryalias \w+\.(\w+)\.(\w+)$", plan, re.MULTILINE)
        )


def _quote_identifier(name: str) -> str:
    return (
        name
        if re.fullmatch("[a-z][a-z0-9_]*", name)
        else "`" + name.replace("`", "``") + "`"
    )
