"""Upsert streamed request pages into the request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import LANDED_FILES, REQUESTS, TEXT, build_schema
from estate_analytics.operators.ranges import build_range_filter
from estate_analytics.plans.gateway_upserts import (
    UNCHANGED,
    get_merge_target,
    filter_newer_records,
    with_request_outcomes,
)
from estate_analytics.sinks.keyed import DELETED, KeyedTable
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse, quarantine_table_name
from estate_analytics.sources.json_pages import (
    parse_deliveries,
    get_latest_records,
    get_rejected_records,
)
from estate_analytics.sources.tables import Source, filter_by_channel, read_table
from estate_analytics.streaming.runner import (
    FILES_PER_BATCH,
    Flow,
    read_stream,
    run_flows,
)

_CHANGE_LOG = "live_request_changes"


def change_log_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of requests that are new or differ from the source table."""
    columns = {**REQUESTS.columns, "outcome": TEXT, "previous_status": TEXT}
    return KeyedTable(warehouse.table(_CHANGE_LOG), columns, [REQUESTS.key])


def stream_requests_upsert(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a copy of the request table and its change log as pages arrive.

    The last delivered version wins, regardless of arrival order. The log is derived from the copy,
    so replaying a batch is idempotent, and a request that reverts is removed from the log.
    """
    warehouse = Warehouse.at(spark, output)
    baseline_df = read_table(spark, source, REQUESTS)
    requests = get_merge_target(warehouse, REQUESTS)
    change_log = change_log_table(warehouse)
    quarantine = warehouse.table(quarantine_table_name(_CHANGE_LOG))
    requests.upsert(baseline_df.to(build_schema(requests.columns)), 0)

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        with ScratchDir(spark) as scratch:
            parsed_df = scratch.keep(parse_deliveries(pages, REQUESTS))
            quarantine.append(get_rejected_records(parsed_df), batch_id)
            incoming_df = get_latest_records(parsed_df, REQUESTS)
            requests.upsert(
                filter_newer_records(incoming_df, requests),
                requests.table.next_number(),
            )

            pruned_baseline_df = baseline_df.filter(
                build_range_filter(REQUESTS.key, parsed_df.select(REQUESTS.key))
            )
            outcomes_df = with_request_outcomes(
                requests.read_touched(parsed_df, REQUESTS.key), pruned_baseline_df
            )
            change_log.upsert(
                outcomes_df.withColumn(DELETED, F.col("outcome") == UNCHANGED), batch_id
            )

    landed_files = read_stream(spark, source, LANDED_FILES, files_per_batch)
    flow = Flow(
        filter_by_channel(landed_files, "gateway", REQUESTS),
        change_log.table,
        process_batch,
    )
    run_flows(spark, [flow], interval)
    return change_log.read()
