"""Data quality audits: constraints, referential integrity, duplicates and price continuity."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.entities import (
    ACTIVITY,
    CITIES,
    CUSTOMERS,
    DEMAND_STORE,
    DOCUMENT_STORE,
    FEEDBACK,
    LISTINGS,
    OWNERS,
    PRICE_HISTORY,
    PROPERTY_TYPES,
    REQUESTS,
    REVIEWS,
    Entity,
    ForeignKey,
)
from estate_analytics.functions.measures import count_rows
from estate_analytics.functions.parsing import parse_date
from estate_analytics.operators.blocks import (
    ROWS_PER_BLOCK,
    assign_blocks_in_large_groups,
)
from estate_analytics.operators.joins import hot_keys, lookup, union_all
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source, read_table

UNENFORCED_LINKS = (
    (PRICE_HISTORY, ForeignKey("oracle_id", LISTINGS)),
    (REVIEWS, ForeignKey("oracle_id", LISTINGS)),
    (ACTIVITY, ForeignKey("oracle_id", CUSTOMERS)),
    (LISTINGS, ForeignKey("city_id", CITIES)),
    (LISTINGS, ForeignKey("property_type_id", PROPERTY_TYPES)),
    (LISTINGS, ForeignKey("owner_id", OWNERS)),
)


def demand_store_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count demand store rows violating each declared rule; gateway merges do not enforce them."""
    return union_all(
        counts.select(F.lit(entity.name).alias("entity"), "rule", "field", "records")
        for entity in DEMAND_STORE
        for counts in _count_rule_violations(spark, source, entity)
    )


def _count_rule_violations(
    spark: SparkSession, source: Source, entity: Entity
) -> Iterator[DataFrame]:
    def build_metric(rule: str, field: str, violation_count: Column) -> Column:
        labels = [F.lit(rule).alias("rule"), F.lit(field).alias("field")]
        return F.struct(*labels, F.coalesce(violation_count, F.lit(0)).alias("records"))

    def aggregate_metrics(rows: DataFrame, *metrics: Column) -> DataFrame:
        return rows.agg(F.array(*metrics).alias("findings")).select(
            F.inline("findings")
        )

    df = read_table(spark, source, entity)
    checks = [("null_key", entity.key, F.col(entity.key).isNull())]
    for field, max_length in entity.max_lengths.items():
        checks.append(("too_long", field, F.length(field) > max_length))
    for field, bounds in entity.ranges.items():
        checks.append((f"{field}_range", field, ~F.col(field).between(*bounds)))
    yield aggregate_metrics(
        df,
        *[build_metric(rule, field, F.count_if(cond)) for rule, field, cond in checks],
    )

    duplicate_keys = (
        df.dropna(subset=entity.key).groupBy(entity.key).count().filter("count > 1")
    )
    yield aggregate_metrics(
        duplicate_keys, build_metric("duplicate_key", entity.key, F.sum("count"))
    )

    if link := entity.foreign_key:
        link_audit = _audit_link(spark, source, entity, link)
        yield aggregate_metrics(
            link_audit, build_metric("foreign_key", link.column, F.sum("orphan_rows"))
        )


def cross_store_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """For each unenforced foreign key, count the null and orphaned rows that inner joins drop."""
    return union_all(
        _audit_link(spark, source, entity, link) for entity, link in UNENFORCED_LINKS
    )


def _audit_link(
    spark: SparkSession, source: Source, entity: Entity, link: ForeignKey
) -> DataFrame:
    key, row_count = F.col("key"), F.col("uses")
    key_counts = (
        read_table(spark, source, entity)
        .groupBy(F.col(link.column).alias("key"))
        .agg(count_rows("uses"))
    )
    target_keys = read_table(spark, source, link.target).select(
        F.col(link.target.key).alias("target")
    )
    is_orphan = key.isNotNull() & F.col("target").isNull()
    return (
        key_counts.join(target_keys, key == F.col("target"), "left")
        .agg(
            F.lit(f"{entity.name}.{link.column}").alias("link"),
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(key.isNull(), row_count)).alias("null_rows"),
            F.sum(F.when(is_orphan, row_count)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
        .fillna(0)
    )


def double_import_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find requests, feedback and documents that match a lower-id record on all non-key columns.

    Comparison is null-safe and strings must match exactly. Redelivered activity log rows count as
    one record.
    """
    entities = (REQUESTS, FEEDBACK, *DOCUMENT_STORE)
    return union_all(
        _find_duplicate_imports(read_table(spark, source, entity), entity)
        for entity in entities
    )


def _find_duplicate_imports(rows: DataFrame, entity: Entity) -> DataFrame:
    _, *value_cols = entity.columns
    records = rows.withColumnRenamed(entity.key, "record_id")
    deduplicate = entity is ACTIVITY
    hot = hot_keys(records, value_cols)
    is_hot = F.xxhash64(*value_cols).isin(hot)
    return (
        _with_duplicate_groups(records.filter(~is_hot), value_cols, deduplicate)
        .unionByName(
            _with_hot_duplicate_groups(
                records.filter(is_hot), value_cols, deduplicate, hot
            )
        )
        .filter(F.col("record_id") != F.col("original_id"))
        .select(
            F.lit(entity.name).alias("entity"),
            F.col("record_id").cast("string").alias("duplicate_id"),
            F.col("original_id").cast("string"),
            "group_size",
        )
    )


def _with_duplicate_groups(
    records: DataFrame, value_cols: list[str], deduplicate: bool
) -> DataFrame:
    """Return each record id with its duplicate group's lowest id and size, in a single shuffle."""
    group_window = Window.partitionBy(*value_cols)
    if deduplicate:
        # Redelivered rows share a rank. Unlike distinct(), this needs no extra shuffle.
        id_window = group_window.orderBy("record_id")
        is_first = F.row_number().over(id_window) == F.rank().over(id_window)
        records = records.withColumn("is_first", is_first).filter("is_first")
    return records.select(
        "record_id",
        F.min("record_id").over(group_window).alias("original_id"),
        F.count("*").over(group_window).alias("group_size"),
    )


def _with_hot_duplicate_groups(
    records: DataFrame, value_cols: list[str], deduplicate: bool, hot: list[int]
) -> DataFrame:
    """Compute duplicate groups for ``hot`` keys, where a window would put a group in one task."""
    records = records.distinct() if deduplicate else records
    group_stats = records.groupBy(*value_cols).agg(
        F.min("record_id").alias("original_id"), count_rows("group_size")
    )
    joined = lookup(
        records, group_stats, value_cols, row_id="record_id", nulls_match=True, hot=hot
    )
    return joined.drop(*value_cols)


def price_history_audit(
    spark: SparkSession, source: Source, *, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Check that each listing's price history is continuous and ends at its current price.

    A chain break is a change whose ``previous_price`` differs from the preceding ``new_price``.
    Changes missing either price or a valid date are ignored. Long histories are checked within
    blocks first, then across block boundaries.
    """
    tables = LinkedTables(spark, source)
    order_by = ["modification_date", "mongo_id"]
    block = assign_blocks_in_large_groups(
        tables.price_changes, "property_id", order_by, rows_per_block
    )
    is_complete = (
        F.col("previous_price").isNotNull()
        & F.col("new_price").isNotNull()
        & parse_date("modification_date").isNotNull()
    )
    single_changes = tables.price_changes.filter(is_complete).select(
        "property_id",
        block.alias("block"),
        *order_by,
        F.lit(1).alias("changes"),
        F.lit(0).alias("chain_breaks"),
        F.col("previous_price").alias("first_price"),
        F.col("new_price").alias("last_price"),
    )
    block_chains = _merge_chains(single_changes, ["property_id", "block"], order_by)
    chains = _merge_chains(block_chains, ["property_id"], ["block"])
    return chains.join(tables.listings, "property_id").select(
        *chains.columns,
        (F.col("last_price") == F.col("price")).alias("matches_current"),
    )


def _merge_chains(chains: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Merge each group's consecutive chains, counting price mismatches at their boundaries."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = chains.withColumns(
        {
            "place": F.row_number().over(window),
            "is_break": F.lag("last_price").over(window) != F.col("first_price"),
        }
    )
    return ranked.groupBy(*keys).agg(
        F.sum("changes").alias("changes"),
        (F.sum("chain_breaks") + F.count_if("is_break")).alias("chain_breaks"),
        F.min_by("first_price", "place").alias("first_price"),
        F.max_by("last_price", "place").alias("last_price"),
    )
