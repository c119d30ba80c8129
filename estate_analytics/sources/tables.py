"""Read tables from any supported location."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from os import PathLike
from typing import Protocol, TypeAlias, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from estate_analytics.entities import ENTITIES, LANDED_FILES, TEXT, TIME, Entity
from estate_analytics.functions.calendar import format_iso_timestamp
from estate_analytics.functions.parsing import parse


class Store(Protocol):
    """A table provider, such as a database, a gateway or a job's output."""

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame: ...


@runtime_checkable
class LandingStore(Protocol):
    """A store that can read a subset of the landed files without scanning the rest."""

    def read_files(
        self, spark: SparkSession, channel: str, names: Sequence[str]
    ) -> DataFrame: ...


# A path is a directory containing ``<table>.parquet``, which may be a file or a directory.
Location: TypeAlias = str | PathLike | Store | DataFrame
# A single location for all tables, or a mapping from table name to location.
Source: TypeAlias = Location | Mapping[str, Location]


class SchemaMismatchError(ValueError):
    """A declared column is missing from the source or has a different type."""


def resolve_location(source: Source, entity: Entity) -> Location:
    """Return the entity's location in the source."""
    if not isinstance(source, Mapping):
        return source
    if entity.name not in source:
        raise LookupError(f"the source names no location for {entity.name}")
    return source[entity.name]


def override_tables(source: Source, overrides: Mapping[str, Location]) -> Source:
    """Return a source with the given table locations overridden."""
    defaults = (
        source if isinstance(source, Mapping) else dict.fromkeys(ENTITIES, source)
    )
    return {**defaults, **overrides}


def read_table(spark: SparkSession, source: Source, entity: Entity) -> DataFrame:
    """Read the entity's table and conform it to the declared schema."""
    location = resolve_location(source, entity)
    if isinstance(location, str | PathLike):
        reader = spark.read.schema(entity.schema)
        return conform_to_schema(
            reader.parquet(f"{location}/{entity.name}.parquet"), entity
        )
    return conform_to_schema(_read_raw(spark, location, entity), entity)


def conform_to_schema(df: DataFrame, entity: Entity) -> DataFrame:
    """Select the declared columns and cast them to their types. Malformed strings become null."""
    if df.schema == entity.schema:
        return df
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    columns = []
    for field in entity.schema:
        value = F.col(field.name)
        actual_type = actual_types.get(field.name)
        if actual_type == TEXT:
            value = parse(value, field.dataType)
        elif field.dataType == TEXT and actual_type in (TIME, TimestampType()):
            value = format_iso_timestamp(value)
        elif actual_type != field.dataType:
            value = value.cast(field.dataType)
        columns.append(value.alias(field.name))
    return df.select(*columns)


def check_schemas(
    spark: SparkSession, source: Source, entities: Iterable[Entity]
) -> None:
    """Validate the entities' schemas, raising one error listing all missing or mistyped columns."""
    errors = []
    for entity in entities:
        actual_types = dict(
            _read_raw(spark, resolve_location(source, entity), entity).dtypes
        )
        for field in entity.schema:
            name = field.name
            expected_type = field.dataType.simpleString()
            if name not in actual_types:
                errors.append(f"{entity.name}.{name} is missing")
            elif actual_types[name] not in (
                expected_type,
                entity.columns[name].simpleString(),
            ):
                errors.append(
                    f"{entity.name}.{name} is {actual_types[name]}, not {expected_type}"
                )
    if errors:
        raise SchemaMismatchError("; ".join(errors))


def filter_by_channel(
    landed_df: DataFrame, channel: str, *entities: Entity
) -> DataFrame:
    """Filter landed files to one channel and, if any are given, to those entities."""
    files_df = landed_df.filter(F.col("channel") == channel)
    names = [entity.name for entity in entities]
    return files_df.filter(F.col("entity").isin(names)) if names else files_df


def read_landed(
    spark: SparkSession, source: Source, channel: str, *entities: Entity
) -> DataFrame:
    """Read the landed files of one channel, optionally limited to the given entities."""
    location = resolve_location(source, LANDED_FILES)
    if isinstance(location, LandingStore):
        location = location.read_files(
            spark, channel, [entity.name for entity in entities]
        )
    return filter_by_channel(
        read_table(spark, location, LANDED_FILES), channel, *entities
    )


def _read_raw(spark: SparkSession, location: Location, entity: Entity) -> DataFrame:
    if isinstance(location, DataFrame):
        return location
    if isinstance(location, str | PathLike):
        return spark.read.parquet(f"{location}/{entity.name}.parquet")
    return location.read(spark, entity)
