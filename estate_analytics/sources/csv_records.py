"""Parse landed CSV text into records.

Each landed file is a single string value. Spark's ``from_csv`` parses only one record and does not
expose its field count, so two regular expressions extract the records and their fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.entities import Entity
from estate_analytics.functions.parsing import parse

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+{_UNQUOTED_PATTERN}"
_NEXT_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_NEXT_FIELD_PATTERN = rf",({_FIELD_PATTERN})"


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Return one row per record: ``entity``, ``file_id``, 1-based ``position`` and ``fields``.

    Headers and empty lines are skipped. Fields are unquoted but not trimmed, and null if empty.
    """
    lines = F.regexp_extract_all("body", F.lit(_NEXT_RECORD_PATTERN))
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "line"), F.lit(_NEXT_FIELD_PATTERN)
    )
    return (
        files.select("entity", "file_id", F.posexplode(lines).alias("position", "line"))
        .filter(F.col("position") > 0)
        .select(
            "entity",
            "file_id",
            "position",
            F.transform(fields, _unquote_field).alias("fields"),
        )
    )


def parse_distinct_records(files: DataFrame) -> DataFrame:
    """Parse and deduplicate records, keeping the lowest ``file_id`` for each."""
    return (
        parse_csv_records(files)
        .groupBy("entity", "fields")
        .agg(F.min("file_id").alias("file_id"))
    )


def field_text(entity: Entity, column: str) -> Column:
    """Return a record's raw text for the given column."""
    return F.get("fields", list(entity.columns).index(column))


def field_value(entity: Entity, column: str) -> Column:
    """Return a record's typed value for the given column, or null if it is empty or malformed."""
    return parse(field_text(entity, column), entity.columns[column])


def _unquote_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"')
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
