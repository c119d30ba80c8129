"""Validate CSV records against the demand store's declared constraints."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.entities import DEMAND_STORE, ID, TEXT, Entity
from estate_analytics.functions.measures import count_rows
from estate_analytics.operators.joins import lookup, union_all
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.csv_records import (
    parse_distinct_records,
    field_text,
    field_value,
)
from estate_analytics.sources.tables import Source, read_landed

# Cross-record validation rules.
FOREIGN_KEY = "foreign_key"
DUPLICATE_KEY = "duplicate_key"


def validate_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Add row-level validation results to the entity's distinct CSV records.

    ``breaches`` lists the violated rules. ``key`` and ``parent_key`` hold the primary and foreign
    key if well-formed. Records with the wrong field count are not validated further.
    """
    has_all_fields = F.size("fields") == len(entity.columns)
    violations = [
        F.when(is_violated, rule) for rule, is_violated in _field_rules(entity).items()
    ]
    foreign_key = entity.foreign_key
    parent_key = (
        field_value(entity, foreign_key.column) if foreign_key else F.lit(None).cast(ID)
    )
    return records.withColumns(
        {
            "breaches": F.when(
                has_all_fields, F.array_compact(F.array(*violations))
            ).otherwise(F.lit(["field_count"])),
            "key": F.when(has_all_fields, field_value(entity, entity.key)),
            "parent_key": F.when(has_all_fields, parent_key),
        }
    )


def _field_rules(entity: Entity) -> dict[str, Column]:
    return {
        "null_key": field_text(entity, entity.key).isNull(),
        "bad_value": _any_of(
            field_text(entity, name).isNotNull() & field_value(entity, name).isNull()
            for name, data_type in entity.columns.items()
            if data_type != TEXT
        ),
        "too_long": _any_of(
            F.length(field_text(entity, name)) > max_length
            for name, max_length in entity.max_lengths.items()
        ),
        **{
            f"{name}_range": ~field_value(entity, name).between(*bounds)
            for name, bounds in entity.ranges.items()
        },
    }


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def constraint_violations(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Report all constraint violations in the landed CSV files without importing them.

    Returns the number of violating records per entity, rule and raw key (the first field). A record
    may violate several rules, and an invalid parent still satisfies its children's foreign keys.
    """
    validated = union_all(
        validate_records(
            parse_distinct_records(read_landed(spark, source, "csv", entity)), entity
        )
        .withColumn("record_key", field_text(entity, entity.key))
        .drop("fields")
        for entity in DEMAND_STORE
    )
    with ScratchDir(spark) as scratch:
        records = scratch.keep(validated)
        violations = [
            _count_violations(records.withColumn("rule", F.explode("breaches"))),
            *[
                _count_orphan_violations(records, entity)
                for entity in DEMAND_STORE
                if entity.foreign_key
            ],
            _count_duplicate_violations(records),
        ]
        return Warehouse.at(spark, output).replace(
            "constraint_violations", union_all(violations)
        )


def _count_violations(violations: DataFrame) -> DataFrame:
    return violations.groupBy("entity", "rule", "record_key").agg(count_rows("records"))


def _count_orphan_violations(records: DataFrame, entity: Entity) -> DataFrame:
    children = records.filter(
        (F.col("entity") == entity.name) & F.col("parent_key").isNotNull()
    )
    parents = records.filter(F.col("entity") == entity.foreign_key.target.name)
    parent_keys = parents.select(F.col("key").alias("parent_key")).distinct()
    orphans = lookup(
        children, parent_keys, ["parent_key"], "left_anti", row_id="file_id"
    )
    return _count_violations(orphans.withColumn("rule", F.lit(FOREIGN_KEY)))


def _count_duplicate_violations(records: DataFrame) -> DataFrame:
    """Count duplicate keys, pre-aggregating so the window holds one row per raw key string."""
    return (
        records.filter(F.col("key").isNotNull())
        .groupBy("entity", "key", "record_key")
        .agg(count_rows("records"))
        .withColumn(
            "claims", F.sum("records").over(Window.partitionBy("entity", "key"))
        )
        .filter(F.col("claims") > 1)
        .select("entity", F.lit(DUPLICATE_KEY).alias("rule"), "record_key", "records")
    )
