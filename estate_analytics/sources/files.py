"""Read CSV and JSON files from disk or object storage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from estate_analytics.entities import LANDED_FILES, TEXT, Entity, build_schema
from estate_analytics.functions.calendar import to_utc_timestamp_ntz
from estate_analytics.operators.running_totals import assign_surrogate_keys
from estate_analytics.sinks.filesystem import escape_glob, resolve_hadoop_path
from estate_analytics.sources.json_pages import field_text, build_object_schema
from estate_analytics.sources.tables import conform_to_schema


def read_csv(
    spark: SparkSession, path: str, entity: Entity, *, multiline: bool = True
) -> DataFrame:
    """Read trusted CSV files with a header, without validation. Malformed values become null.

    Pass ``multiline=False`` if no field contains a line break, so that large files can be split.
    """
    string_schema = build_schema(dict.fromkeys(entity.columns, TEXT))
    raw_df = spark.read.csv(
        path, string_schema, header=True, escape='"', multiLine=multiline
    )
    return conform_to_schema(raw_df, entity)


def read_documents(
    spark: SparkSession, path: str, entity: Entity, *, multiline: bool = False
) -> DataFrame:
    """Read JSON documents, one per line or, with ``multiline``, one array per file.

    Missing and malformed fields become null. Invalid JSON fails the read.
    """
    # Read _id as a variant: as text, an object id is indistinguishable from a string of its JSON.
    field_names = build_object_schema(entity.columns).names
    schema = build_schema(
        {name: VariantType() if name == "_id" else TEXT for name in field_names}
    )
    raw_df = spark.read.json(path, schema, multiLine=multiline, mode="FAILFAST")
    if "_id" in field_names:
        raw_df = raw_df.withColumn("_id", F.to_json("_id"))
    text_columns = [field_text(name).alias(name) for name in entity.columns]
    return conform_to_schema(
        raw_df.select(F.struct("*").alias("object")).select(*text_columns), entity
    )


@dataclass(frozen=True)
class LandingFolder:
    """Exposes UTF-8 files under ``<path>/<channel>/<entity>/`` as the ``landed_files`` table.

    File ids are assigned by modification time, then path, so they stay stable as new files arrive.
    """

    path: str

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """Return one row per file, including its full text."""
        if entity is not LANDED_FILES:
            raise LookupError(f"a landing folder does not hold {entity.name}")
        return self.read_files(spark, "*", [])

    def read_files(
        self, spark: SparkSession, channel: str, entity_names: Sequence[str]
    ) -> DataFrame:
        """Read a channel's files for the given entities (all if empty). Others are only listed."""
        root = escape_glob(str(self.path))
        reader = spark.read.format("binaryFile")
        all_files = reader.load(f"{root}/*/*")
        path_glob = f"{root}/{channel}/{{{','.join(entity_names) or '*'}}}"
        filesystem, pattern = resolve_hadoop_path(spark, path_glob)
        files = (
            reader.load(path_glob)
            if filesystem.globStatus(pattern)
            else all_files.limit(0)
        )
        path_parts = F.split("path", "/")
        key_columns = ["modificationTime", "path"]
        file_ids = assign_surrogate_keys(
            all_files.select(*key_columns), key_columns, "file_id"
        )
        return files.join(file_ids, key_columns).select(
            "file_id",
            F.element_at(path_parts, -3).alias("channel"),
            F.element_at(path_parts, -2).alias("entity"),
            to_utc_timestamp_ntz(F.col("modificationTime")).alias("fetched_at"),
            F.col("content").cast("string").alias("body"),
        )
