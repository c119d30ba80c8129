"""Read a single large CSV file or JSON array into typed rows, in parallel."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import Entity
from estate_analytics.functions.parsing import parse
from estate_analytics.sources.byte_ranges import CSV, JSON_ARRAY, read_record_chunks
from estate_analytics.sources.json_pages import (
    field_text,
    build_object_schema,
    parse_pages,
)

_NEXT_FIELD_PATTERN = r'\G,("(?:[^"]++|"")*+"|[^",]*+)'
_BOM_PATTERN = r"\A\x{FEFF}?"


@dataclass(frozen=True)
class SingleFile:
    """A table backed by one file: CSV if the path ends in ``.csv``, otherwise a JSON array."""

    path: str

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """Read the records without the ``position`` column."""
        reader = (
            read_single_csv if self.path.lower().endswith(".csv") else read_single_array
        )
        return reader(spark, self.path, entity).drop("position")


def read_single_csv(
    spark: SparkSession, path: str, entity: Entity, **sizes: int
) -> DataFrame:
    """Read a UTF-8 CSV file into typed rows, each with its 1-based ``position`` after the header.

    Quoted fields keep their line breaks. An unquoted empty field is null and a quoted one is an
    empty string. Malformed values become null, empty lines are skipped, and no business rules are
    validated.

    Malformed quoting fails the read, because one misplaced quote shifts every later record. A wrong
    header or field count also fails it. ``sizes`` is passed to ``read_record_chunks``.
    """
    position = F.col("position")
    fields = F.col("fields")
    validated = F.when(
        F.size(fields) == len(entity.columns), F.array(fields)
    ).otherwise(_raise_error("record %d has wrong fields", position))
    records_df = read_csv_records(spark, path, entity, **sizes)
    records_df = records_df.select(position, F.explode(validated).alias("values"))
    return _cast_columns(
        records_df, entity, [F.get("values", i) for i in range(len(entity.columns))]
    )


def read_csv_records(
    spark: SparkSession, path: str, entity: Entity, **sizes: int
) -> DataFrame:
    """Read each record's ``position`` and unquoted ``fields``, without checking the field count.

    A wrong header or malformed quoting fails the read.
    """
    record_index = F.col("number")
    fields = F.col("fields")
    line = F.col("line")
    text = F.rtrim(F.col("piece").cast("string"), F.lit("\r\n"))
    text = F.when(
        record_index == 0, F.regexp_replace(text, _BOM_PATTERN, "")
    ).otherwise(text)
    values = F.transform(fields, _unquote_field)
    # Matching stops at the first malformed field, so the lengths agree only if all fields are valid.
    is_fully_parsed = F.octet_length(F.array_join(fields, ",")) == F.octet_length(line)
    is_header_valid = (record_index > 0) | (values == F.lit(list(entity.columns)))
    validated = (
        F.when(
            ~is_header_valid, _raise_error(f"the header is not that of {entity.name}")
        )
        .when(
            ~is_fully_parsed, _raise_error("record %d has broken quoting", record_index)
        )
        .when(record_index > 0, F.array(values))
    )
    return (
        read_record_chunks(spark, path, CSV, **sizes)
        .select("number", text.alias("line"))
        .withColumn(
            "fields",
            F.regexp_extract_all(
                F.concat(F.lit(","), line), F.lit(_NEXT_FIELD_PATTERN)
            ),
        )
        .select(record_index.alias("position"), F.explode(validated).alias("fields"))
    )


def read_single_array(
    spark: SparkSession, path: str, entity: Entity, **sizes: int
) -> DataFrame:
    """Read a file containing one JSON array into typed rows, each with its 1-based ``position``.

    Whitespace is ignored, so the file may be pretty-printed or on one line. Missing and malformed
    fields become null. Anything other than a complete array of objects fails the read. ``sizes``
    is passed to ``read_record_chunks``.
    """
    chunk_index = F.col("number")
    text = F.col("piece").cast("string")
    is_last = F.col("is_last")
    # Wrap each chunk in its own array. The first already has its "[" and the last its "]".
    with_open_bracket = F.when(
        chunk_index == 0, F.regexp_replace(text, _BOM_PATTERN, "")
    ).otherwise(F.overlay(text, F.lit("["), 1))
    body = F.concat(with_open_bracket, F.when(is_last, "").otherwise("]")).alias("body")
    arrays_df = read_record_chunks(spark, path, JSON_ARRAY, **sizes).select(
        "number", "is_last", body
    )
    is_empty_file = (F.col("status") == "empty") & (chunk_index == 0) & is_last
    validated = F.when(
        (F.col("records") == 1) | is_empty_file, F.col("objects")
    ).otherwise(
        _raise_error(
            "element %d is not a JSON object, or the array around it is broken",
            chunk_index + 1,
        )
    )
    objects_df = parse_pages(arrays_df, build_object_schema(entity.columns)).select(
        (chunk_index + 1).alias("position"), F.inline(validated)
    )
    return _cast_columns(
        objects_df, entity, [field_text(name) for name in entity.columns]
    )


def _cast_columns(
    df: DataFrame, entity: Entity, raw_columns: list[Column]
) -> DataFrame:
    column_pairs = zip(raw_columns, entity.schema, strict=True)
    typed_columns = [
        parse(raw, field.dataType).alias(field.name) for raw, field in column_pairs
    ]
    return df.select("position", *typed_columns)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def _raise_error(message: str, *values: Column) -> Column:
    return F.raise_error(F.format_string(message, *values))
