"""Store requests and feedback as co-bucketed catalog tables so they join without a shuffle."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import FEEDBACK, REQUESTS
from estate_analytics.operators.joins import hot_keys
from estate_analytics.session import run_in_parallel, get_shuffle_partitions
from estate_analytics.sinks.catalog_entries import CatalogDatabase, to_sql_literal
from estate_analytics.sinks.filesystem import escape_glob
from estate_analytics.sinks.warehouse import Output, Table, Warehouse
from estate_analytics.sources.tables import Source, read_table

BUCKETED_REQUESTS = "bucketed_requests"
BUCKETED_FEEDBACK = "bucketed_feedback"
JOINED_VIEW = "requests_with_feedback"
_KEY = REQUESTS.key


def colocated_demand_tables(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    database: str = "default",
    buckets: int | None = None,
) -> DataFrame:
    """Write requests and feedback as co-bucketed tables, and return their join.

    Any session can then join or group the two tables by ``request_id`` without a shuffle.
    ``buckets`` defaults to the number of shuffle partitions. The catalog is updated only after both
    tables are written, and files from earlier versions are retained.

    Each bucket is read by a single task. To avoid skew, the ``requests_with_feedback`` view uses a
    separate broadcast join for the few hot requests that have a large share of all feedback.
    """
    catalog = CatalogDatabase(spark, database)
    warehouse = Warehouse.at(spark, output)
    catalog.create()
    for name in (BUCKETED_REQUESTS, BUCKETED_FEEDBACK, JOINED_VIEW):
        catalog.has_own(name)
    buckets = buckets or get_shuffle_partitions(spark)
    feedback = read_table(spark, source, FEEDBACK)
    hot_hashes = hot_keys(feedback, [_KEY])
    is_hot = F.xxhash64(_KEY).isin(hot_hashes)
    # Repartition to write one file per bucket; hot keys skip this and get separate small files.
    non_hot_feedback = feedback.filter(~is_hot).repartition(buckets, _KEY)
    tables = {
        BUCKETED_REQUESTS: read_table(spark, source, REQUESTS).repartition(
            buckets, _KEY
        ),
        BUCKETED_FEEDBACK: non_hot_feedback.unionByName(feedback.filter(is_hot)),
    }
    write_table = partial(_write_bucketed_table, catalog, buckets)
    write_tasks = [
        partial(write_table, warehouse.table(name), df) for name, df in tables.items()
    ]
    bucket_spec = f"CLUSTERED BY ({_KEY}) SORTED BY ({_KEY}) INTO {buckets} BUCKETS"
    paths = dict(zip(tables, run_in_parallel(spark, write_tasks), strict=True))
    for name, path in paths.items():
        schema_ddl = tables[name].schema.toNullable().toDDL()
        catalog.define_table(
            name,
            f"({schema_ddl}) USING parquet {bucket_spec} LOCATION {to_sql_literal(path)}",
        )
    catalog.define_view(
        JOINED_VIEW, _build_join_sql(catalog, hot_hashes, paths[BUCKETED_FEEDBACK])
    )
    return spark.table(catalog.qualified(JOINED_VIEW))


def _write_bucketed_table(
    catalog: CatalogDatabase, buckets: int, table: Table, rows: DataFrame
) -> str:
    """Write bucketed files through a staging table, since Spark only buckets catalog tables."""
    version = table.new_version(table.next_number())
    staging_table = catalog.qualified(f"draft_{uuid.uuid4().hex}")
    writer = rows.write.bucketBy(buckets, _KEY).sortBy(_KEY)
    writer.saveAsTable(staging_table, format="parquet", path=version.path)
    catalog.spark.sql(f"DROP TABLE {staging_table}")
    table.commit(version)
    return version.path


def _build_join_sql(
    catalog: CatalogDatabase, hot: list[int], feedback_path: str
) -> str:
    requests_table, feedback_table = map(
        catalog.qualified, (BUCKETED_REQUESTS, BUCKETED_FEEDBACK)
    )
    feedback_files = "parquet.`" + escape_glob(feedback_path).replace("`", "``") + "`"

    def join_sql(feedback_relation: str) -> str:
        return f"""request.*, feedback.id AS feedback_id, feedback_date, rating, comments
            FROM {requests_table} request JOIN {feedback_relation} feedback ON request.{_KEY} = feedback.{_KEY}"""

    hot_requests = (
        catalog.spark.table(requests_table)
        .filter(F.xxhash64(_KEY).isin(hot))
        .select(_KEY)
    )
    if not (hot_ids := ", ".join(str(key) for (key,) in hot_requests.collect())):
        return f"SELECT {join_sql(feedback_table)}"
    return f"""
        SELECT {join_sql(feedback_table)} WHERE request.{_KEY} NOT IN ({hot_ids})
        UNION ALL SELECT /*+ BROADCAST(request) */ {join_sql(feedback_files)} WHERE request.{_KEY} IN ({hot_ids})
    """
