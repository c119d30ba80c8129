"""Upserts whose cost scales with the size of the changes rather than the size of the table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from estate_analytics.entities import FLAG, ID, build_schema
from estate_analytics.operators.joins import join_null_safe
from estate_analytics.operators.picking import latest_per_key
from estate_analytics.operators.ranges import build_range_filter
from estate_analytics.sinks.warehouse import DELETED, VERSION, Table, Version

_CLUSTER_KEY = "_place"


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as appended changes.

    Rows are deduplicated to the latest per key by ``precedence``, with ties broken by version.
    Files are sorted by ``place``, an integer clustering key such as an hour or ID range bucket, so
    a batch reads only the ranges it affects. A key's clustering value must not change, except
    permanently to null: rows with a null clustering value are scanned by every batch.
    """

    table: Table
    columns: Mapping[str, DataType]
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    place: Column | None = None

    def upsert(self, changes_df: DataFrame, version_number: int) -> None:
        """Idempotently write the changes as the given version. Expects at most one row per key."""
        is_deleted = F.col(DELETED) if DELETED in changes_df.columns else F.lit(False)
        versioned_df = changes_df.select(
            *self.columns,
            is_deleted.alias(DELETED),
            F.lit(version_number).cast(ID).alias(VERSION),
            F.lit(self.place).cast(ID).alias(_CLUSTER_KEY),
        )
        self.table.append(self._sorted(versioned_df), version_number, self._merged)

    def read(self) -> DataFrame:
        """Return the current rows. Without ``precedence``, small changes avoid a full-table shuffle."""
        versions = self.table.current_versions()
        if self.precedence or len(versions) < 2:
            return self._current(self._stored(versions), versions)
        base_df = self._stored(versions[:1])
        changes_df = self._stored(versions[1:])
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return _exclude_deleted(
            unchanged_df.unionByName(self._winners(changes_df))
        ).select(*self.columns)

    def read_touched(
        self, batch_df: DataFrame, join_key: str, cluster_expr: Column | None = None
    ) -> DataFrame:
        """Return the current rows that match the batch on ``join_key``, pruned by clustering key.

        Only the batch's clustering ranges and rows with a null clustering value are read. The
        ranges are derived from the batch with ``cluster_expr``, which defaults to ``place``.
        """
        versions = self.table.current_versions()
        stored_df = self._stored(versions)
        if versions:
            cluster_keys_df = batch_df.select(
                self.place if cluster_expr is None else cluster_expr
            )
            stored_df = stored_df.filter(
                build_range_filter(_CLUSTER_KEY, cluster_keys_df)
                | F.col(_CLUSTER_KEY).isNull()
            )
        return self._current(
            stored_df.join(batch_df.select(join_key).distinct(), join_key, "left_semi"),
            versions,
        )

    def _current(self, df: DataFrame, versions: list[Version]) -> DataFrame:
        return _exclude_deleted(self._winners(df) if len(versions) > 1 else df).select(
            *self.columns
        )

    def _stored(self, versions: list[Version]) -> DataFrame:
        schema = build_schema(
            {**self.columns, DELETED: FLAG, VERSION: ID, _CLUSTER_KEY: ID}
        )
        return self.table.read_versions(versions, schema)

    def _merged(self, df: DataFrame, is_full_compaction: bool) -> DataFrame:
        latest_df = self._winners(df)
        return self._sorted(
            _exclude_deleted(latest_df) if is_full_compaction else latest_df
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*self.precedence, VERSION])

    def _sorted(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort by clustering key so that each file covers its own range.

        Also partitioning by the key columns lets a skewed clustering value span several files.
        """
        if self.place is None:
            return df
        return df.repartitionByRange(_CLUSTER_KEY, *self.keys).sortWithinPartitions(
            _CLUSTER_KEY
        )


def id_range_bucket(column: str) -> Column:
    """Return a clustering key for ID lookups, with 1,024 consecutive IDs per bucket."""
    return F.shiftright(column, 10)


def _exclude_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(DELETED).eqNullSafe(True))
