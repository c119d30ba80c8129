"""Find spellings that differ only in case, whitespace or Unicode form and split report groups."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import (
    CITIES,
    CUSTOMERS,
    MARKET_INSIGHTS,
    PROPERTY_TYPES,
    REQUESTS,
)
from estate_analytics.functions.measures import count_rows
from estate_analytics.operators.joins import lookup, union_all
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.tables import Source, read_table

# The columns to check in each table, mapped to the kind of name they hold.
NAME_COLUMNS = {
    CUSTOMERS: {"city": "city"},
    REQUESTS: {
        "preferred_city": "city",
        "property_type": "property_type",
        "request_status": "request_status",
    },
    CITIES: {"city_name": "city"},
    PROPERTY_TYPES: {"type_name": "property_type"},
    MARKET_INSIGHTS: {"city": "city"},
}
# Exclude the four control characters that Python treats as whitespace but Unicode does not.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def spelling_variants(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write and return city, type and status spelling variants with their canonical spelling.

    The canonical spelling is the most frequent in its group, with ties broken by code point order.
    Spark has no built-in NFC normalization, so a Python UDF processes each distinct spelling once.
    """
    values = union_all(
        read_table(spark, source, entity).select(_explode_by_kind(column_kinds))
        for entity, column_kinds in NAME_COLUMNS.items()
    )
    counts = values.dropna().groupBy("kind", "spelling").agg(count_rows("occurrences"))
    group_keys = ["kind", "normal_form"]
    with ScratchDir(spark) as scratch:
        spellings = scratch.keep(
            counts.withColumn("normal_form", normal_form("spelling"))
        )
        most_frequent = F.min(F.struct(-F.col("occurrences"), "spelling"))["spelling"]
        canonical = (
            spellings.groupBy(*group_keys)
            .agg(most_frequent.alias("usual_spelling"), count_rows("variants"))
            .filter(F.col("variants") > 1)
        )
        variants = lookup(spellings, canonical, group_keys, row_id="spelling").select(
            "kind", "spelling", "normal_form", "occurrences", "usual_spelling"
        )
        return Warehouse.at(spark, output).replace("spelling_variants", variants)


def normal_form(column: str) -> Column:
    """Normalize a non-null string column to lowercase NFC, collapsing and trimming whitespace."""
    return F.arrow_udf(_normalize_spellings, "string")(column)


def _explode_by_kind(column_kinds: dict[str, str]) -> Column:
    by_kind = F.map_from_arrays(
        F.lit(list(column_kinds.values())), F.array(*column_kinds)
    )
    return F.explode(by_kind).alias("kind", "spelling")


def _normalize_spellings(spellings: pa.Array) -> pa.Array:
    trimmed = (
        _WHITE_SPACE.sub(" ", spelling).strip(" ") for spelling in spellings.to_pylist()
    )
    return pa.array(
        [unicodedata.normalize("NFC", text.lower()) for text in trimmed], pa.string()
    )
