"""Versioned output tables with atomic writes.

Overwriting a folder deletes the old rows before the new ones exist. Instead, each write goes to a
new numbered folder under the table and is committed by adding a success marker. Nothing is
deleted, so concurrent readers are unaffected. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from os import PathLike
from typing import NamedTuple, TypeAlias

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estate_analytics.entities import FLAG, ID, Entity, build_schema
from estate_analytics.operators.picking import latest_per_key
from estate_analytics.session import run_in_parallel
from estate_analytics.sinks.filesystem import (
    list_folders_with_file,
    escape_glob,
    list_subfolders,
    write_text,
)
from estate_analytics.sinks.scratch import new_shared_temp_path

log = logging.getLogger(__name__)

# A job's output folder. Defaults to a new folder under spark.checkpoint.dir.
Output: TypeAlias = str | PathLike | None

# Change log column that identifies the version that wrote each row.
VERSION = "_version"
# Optional tombstone column in a change log: true deletes the row with that key.
DELETED = "_deleted"

_SUCCESS_MARKER = "_SUCCESS"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<number>[0-9]+)-from-(?P<first>[0-9]+)-[0-9a-f]+"
)
_APPENDS_PER_COMPACTION = 8
_EXPORTS_FOLDER = "exports"
# By default Spark omits null fields, even a null _id, and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quarantine_table_name(table: str, channel: str | None = None) -> str:
    """Return the name of the quarantine table for ``table``, optionally for a single channel."""
    return f"{table}_{channel}_quarantine" if channel else f"{table}_quarantine"


class Version(NamedTuple):
    """A table version. Once committed, it supersedes earlier ones numbered ``first`` or higher."""

    number: int
    first: int
    path: str


@dataclass(frozen=True)
class Table:
    """A versioned table, consisting of the committed versions that have not been superseded."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first, deduplicated by version number."""
        versions_by_number = {}
        for name in sorted(
            list_folders_with_file(self.spark, self.path, _SUCCESS_MARKER)
        ):
            if match := _VERSION_FOLDER_PATTERN.fullmatch(name):
                number = int(match["number"])
                first = int(match["first"])
                versions_by_number[number] = Version(
                    number, first, f"{self.path}/{name}"
                )
        return sorted(versions_by_number.values())

    def current_versions(self) -> list[Version]:
        """Return the committed versions that have not been superseded."""
        current: list[Version] = []
        for version in self.versions():
            current = [earlier for earlier in current if earlier.number < version.first]
            current.append(version)
        return current

    def obsolete_folders(self) -> list[str]:
        """List folders of superseded versions and failed writes, excluding in-progress writes."""
        current = self.current_versions()
        current_paths = {version.path for version in current}
        return [
            f"{self.path}/{name}"
            for name in (list_subfolders(self.spark, self.path) if current else [])
            if (match := _VERSION_FOLDER_PATTERN.fullmatch(name))
            and int(match["number"]) <= current[-1].number
            and f"{self.path}/{name}" not in current_paths
        ]

    def next_number(self) -> int:
        """Return the next version number."""
        return max((version.number + 1 for version in self.versions()), default=0)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current rows. If ``schema`` is given, an unwritten table reads as empty."""
        return self.read_versions(self.current_versions(), schema)

    def read_versions(
        self, versions: list[Version], schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows stored in the given versions."""
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"no finished table at {self.path}")
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [escape_glob(version.path) for version in versions]
        return self.spark.read.load(paths, self.file_format, schema, **self.options)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage.

        Filters on the ``partition_by`` columns benefit from partition pruning.
        """
        return self.write(rows, self.next_number(), first=0, partition_by=partition_by)

    def append(
        self,
        rows: DataFrame,
        number: int,
        merge: Callable[[DataFrame, bool], DataFrame] | None = None,
    ) -> None:
        """Idempotently append ``rows`` as the given version.

        To limit the number of folders, every 8th append compacts the previous 7, every 64th the
        previous 63, and so on, so each row is rewritten a logarithmic number of times. ``merge``
        receives the rows being compacted and a flag indicating whether they are the whole table.
        """
        current = self.current_versions()
        if current and number <= current[-1].number:
            return
        span = 1
        while (number + 1) % (span * _APPENDS_PER_COMPACTION) == 0:
            span *= _APPENDS_PER_COMPACTION
        to_compact = [version for version in current if version.first > number - span]
        if to_compact:
            rows = rows.unionByName(self.read_versions(to_compact, rows.schema))
            rows = merge(rows, to_compact == current) if merge else rows
        self.write(rows, number, first=to_compact[0].first if to_compact else number)

    def write(
        self,
        rows: DataFrame,
        number: int,
        *,
        first: int,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write and commit one version, and return its rows as read back from storage."""
        version = self.draft(rows, number, first=first, partition_by=partition_by)
        self.commit(version)
        return self.read_versions([version], rows.schema).select(*rows.columns)

    def draft(
        self,
        rows: DataFrame,
        number: int,
        *,
        first: int = 0,
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Stage a version so it can be validated. It is invisible to readers until ``commit``."""
        version = self.new_version(number, first)
        writer = rows.write.format(self.file_format).options(
            **self.options, **_NO_SUCCESS_MARKER_OPTIONS
        )
        writer.partitionBy(*partition_by).save(version.path)
        return version

    def new_version(self, number: int, first: int = 0) -> Version:
        """Return a version with a unique folder path for one write attempt."""
        name = f"{number:08d}-from-{first}-{uuid.uuid4().hex[:12]}"
        return Version(number, first, f"{self.path}/{name}")

    def commit(self, version: Version) -> None:
        """Commit a staged version by writing its success marker."""
        write_text(self.spark, f"{version.path}/{_SUCCESS_MARKER}", "")
        log.info("wrote %s", version.path)


@dataclass(frozen=True)
class Warehouse:
    """A job's output folder of named tables. It can also be the source of a downstream job."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, output: Output) -> Warehouse:
        """Return the warehouse at ``output``, or at a new temporary path if none is given."""
        return cls(
            spark,
            (
                str(output).rstrip("/")
                if output
                else new_shared_temp_path(spark, "output")
            ),
        )

    def table(self, name: str) -> Table:
        """Return the named Parquet table, which may not have been written yet."""
        return Table(self.spark, f"{self.path}/{name}")

    def export(self, name: str) -> Table:
        """Return the named JSON export, stored separately from the Parquet tables."""
        return Table(
            self.spark,
            f"{self.path}/{_EXPORTS_FOLDER}/{name}",
            "json",
            _LOSSLESS_JSON_OPTIONS,
        )

    def table_names(self) -> list[str]:
        """List the Parquet tables, including those with no committed version."""
        return [
            name
            for name in list_subfolders(self.spark, self.path)
            if name != _EXPORTS_FOLDER
        ]

    def obsolete_folders(self) -> list[str]:
        """List the folders that are safe to delete once readers that started earlier finish."""
        exports = list_subfolders(self.spark, f"{self.path}/{_EXPORTS_FOLDER}")
        tables = [*map(self.table, self.table_names()), *map(self.export, exports)]
        return [folder for table in tables for folder in table.obsolete_folders()]

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table and return it as read back from storage."""
        return self.table(name).replace(rows)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in parallel and return them as read back from storage."""
        writes = [partial(self.replace, name, rows) for name, rows in tables.items()]
        return dict(zip(tables, run_in_parallel(self.spark, writes), strict=True))

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """Read the entity's table, applying any upserts and deletes appended by later runs."""
        table = self.table(entity.name)
        if len(table.current_versions()) <= 1:
            return table.read()
        changes = table.read(
            build_schema({**entity.columns, VERSION: ID, DELETED: FLAG})
        )
        latest = latest_per_key(changes, [entity.key], [VERSION])
        return latest.filter(~F.col(DELETED).eqNullSafe(True)).drop(VERSION, DELETED)
