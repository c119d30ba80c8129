"""Build the SCD Type 2 customer dimension, with a validity interval for each version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import CUSTOMERS
from estate_analytics.operators.picking import latest_per_key
from estate_analytics.operators.versions import build_scd2_versions
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse, quarantine_table_name
from estate_analytics.sources.json_pages import parse_deliveries, get_rejected_records
from estate_analytics.sources.tables import Source, read_landed, read_table

_, *_ATTRIBUTES = CUSTOMERS.columns


def dim_customers_history(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Build customer versions from the stored rows and subsequent changes in the gateway pages.

    A version is valid from its fetch time until the next version's, exclusive; a null bound is
    open-ended. Records with the same id and fetch time are deduplicated, keeping the last. The
    dimension is fully rebuilt from all pages, so replayed or late pages add no spurious versions.
    """
    with ScratchDir(spark) as scratch:
        pages = read_landed(spark, source, "gateway", CUSTOMERS)
        parsed = scratch.keep(parse_deliveries(pages, CUSTOMERS))
        valid_records = parsed.filter(F.col("id").isNotNull()).drop("fault", "record")
        deduplicated = latest_per_key(
            valid_records, ["id", "fetched_at"], ["file_id", "position"]
        )
        updates = scratch.keep(deduplicated.select(*CUSTOMERS.columns, "fetched_at"))
        snapshots = read_table(spark, source, CUSTOMERS).unionByName(
            updates, allowMissingColumns=True
        )
        versions = build_scd2_versions(snapshots, "id", "fetched_at", scratch).select(
            F.col("id").alias("customer_id"),
            "version",
            *_ATTRIBUTES,
            F.col("fetched_at").alias("valid_from"),
            "valid_to",
        )
        tables = {
            "dim_customers_history": versions,
            quarantine_table_name(CUSTOMERS.name, "gateway"): get_rejected_records(
                parsed
            ),
        }
        return Warehouse.at(spark, output).replace_all(tables)["dim_customers_history"]
