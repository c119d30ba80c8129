"""Read tables from a remote database over JDBC."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from estate_analytics.entities import Entity
from estate_analytics.sources.tables import conform_to_schema

_DEFAULT_OPTIONS = {"fetchsize": "10000"}


@dataclass(frozen=True)
class Database:
    """A JDBC source whose table names match the entity names.

    ``options`` are JDBC options such as ``user`` and ``password``. Put credentials there rather
    than in the URL: options never appear in query plans, logs or ``repr``.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    connections: int = 16

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """Read the entity's table and conform it to the declared schema."""
        table = f"{self.schema}.{entity.name}" if self.schema else entity.name
        df = read_remote_table(
            spark, self.url, table, entity.key, self.connections, self.options
        )
        return conform_to_schema(df, entity)


def read_remote_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    connections: int,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table over parallel connections, range-partitioned on its integer primary key.

    Partitions have equal row counts, since equal-width ranges would be heavily skewed by a few
    very large keys. The first and last ranges are unbounded, so no new row is missed.
    """
    properties = {**_DEFAULT_OPTIONS, **(options or {})}

    def fetch_one(query: str) -> Row | None:
        return spark.read.jdbc(url, f"({query}) answer", properties=properties).first()

    row_count, boundary = fetch_one(
        f"SELECT COUNT(*) AS total, MIN({key}) AS lowest FROM {table}"
    )
    rows_per_partition = math.ceil(row_count / connections)
    boundaries = []
    while row_count and len(boundaries) < connections - 1:
        boundary_row = fetch_one(
            f"SELECT {key} FROM {table} WHERE {key} >= {int(boundary)} ORDER BY {key}"
            f" OFFSET {rows_per_partition} ROWS FETCH FIRST 1 ROW ONLY"
        )
        if boundary_row is None:
            break
        boundary = int(boundary_row[0])
        boundaries.append(boundary)

    lower_bounds = ["1 = 1", *(f"{key} >= {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"{key} < {boundary}" for boundary in boundaries), "1 = 1"]
    predicates = [
        f"{low} AND {high}"
        for low, high in zip(lower_bounds, upper_bounds, strict=True)
    ]
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
