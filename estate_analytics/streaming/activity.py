"""Streaming jobs for site events, hourly activity counts and user sessions."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.entities import (
    ACTIVITY,
    ENQUIRY_ACTION,
    ID,
    LANDED_FILES,
    TEXT,
    TIME,
)
from estate_analytics.functions.calendar import to_epoch_seconds, truncate_to_hour
from estate_analytics.functions.measures import count_rows
from estate_analytics.functions.parsing import parse_timestamp
from estate_analytics.operators.joins import join_null_safe
from estate_analytics.session import run_in_parallel
from estate_analytics.sinks.keyed import DELETED, KeyedTable
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import (
    Output,
    Table,
    Warehouse,
    quarantine_table_name,
)
from estate_analytics.sources.json_pages import (
    DELIVERY_ORDER,
    parse_deliveries,
    get_latest_records,
    get_rejected_records,
)
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source, filter_by_channel
from estate_analytics.streaming.runner import (
    FILES_PER_BATCH,
    Flow,
    read_stream,
    run_flows,
)

# A session ends when the user has been inactive for longer than this.
SESSION_GAP_SECONDS = 1800
# Sessions are partitioned by start hour unless they last longer than this.
_ORDINARY_VISIT_SECONDS = 4 * 3600


def event_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the latest version of each site event."""
    columns = {**ACTIVITY.columns, **DELIVERY_ORDER}
    return KeyedTable(
        warehouse.table("site_events"), columns, ["mongo_id"], list(DELIVERY_ORDER)
    )


def hourly_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of event counts by hour, action and home city."""
    keys = {"hour_start": TIME, "action": TEXT, "city": TEXT}
    columns = {**keys, "total_actions": ID}
    partition_expr = _hour_number("hour_start")
    return KeyedTable(
        warehouse.table("hourly_activity"), columns, list(keys), place=partition_expr
    )


def untimed_event_table(warehouse: Warehouse) -> KeyedTable:
    """Return the quarantine table for events that lack a valid timestamp for the hourly counts."""
    table = warehouse.table(quarantine_table_name("hourly_activity"))
    return KeyedTable(table, {**ACTIVITY.columns, "timestamp": TEXT}, ["mongo_id"])


def session_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of user sessions, including those still open."""
    keys = {"user_id": TEXT, "session_start": TIME}
    columns = {**keys, "session_end": TIME, "actions": ID, "enquiries": ID}
    duration = to_epoch_seconds(F.col("session_end")) - to_epoch_seconds(
        F.col("session_start")
    )
    partition_expr = F.when(
        duration <= _ORDINARY_VISIT_SECONDS, _hour_number("session_start")
    )
    return KeyedTable(
        warehouse.table("user_sessions"), columns, list(keys), place=partition_expr
    )


def stream_gateway_activity_ingest(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Ingest incoming activity pages into a typed, deduplicated event table.

    The upsert resolves conflicting versions, so the stream is stateless.
    """
    warehouse = Warehouse.at(spark, output)
    events = event_table(warehouse)
    quarantine = warehouse.table(quarantine_table_name("site_events"))

    def process_batch(pages_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(spark) as scratch:
            parsed_df = scratch.keep(parse_deliveries(pages_df, ACTIVITY))
            quarantine.append(get_rejected_records(parsed_df), batch_id)
            events.upsert(get_latest_records(parsed_df, ACTIVITY), batch_id)

    landed_df = read_stream(spark, source, LANDED_FILES, files_per_batch)
    run_flows(
        spark,
        [
            Flow(
                filter_by_channel(landed_df, "gateway", ACTIVITY),
                events.table,
                process_batch,
            )
        ],
        interval,
    )
    return events.read().select(*ACTIVITY.columns)


def stream_hourly_activity_by_city(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of site actions per home city. Guests are counted under a null city.

    Each batch is pre-aggregated by customer to avoid skew: even the busiest account has only a few
    rows when the counts are joined to the customers and added to the table.
    """
    warehouse = Warehouse.at(spark, output)
    hourly = hourly_table(warehouse)
    quarantine = untimed_event_table(warehouse)
    customers_df = LinkedTables(spark, source).customers

    def count_by_customer(new_events_df: DataFrame) -> DataFrame:
        hour = truncate_to_hour(F.col("time")).alias("hour_start")
        return new_events_df.groupBy(hour, "action", "customer_id").count()

    def compute_updated_totals(counts_df: DataFrame) -> DataFrame:
        active_customers_df = customers_df.join(counts_df, "customer_id", "left_semi")
        increments_df = (
            counts_df.join(active_customers_df, "customer_id", "left")
            .groupBy(*hourly.keys)
            .agg(F.sum("count").alias("added"))
        )
        existing_df = hourly.read_touched(counts_df, "hour_start")
        total = F.col("added") + F.coalesce("total_actions", F.lit(0))
        return join_null_safe(
            increments_df, existing_df, hourly.keys, "left"
        ).withColumn("total_actions", total)

    def quarantine_batch(invalid_df: DataFrame, batch_id: int) -> None:
        quarantine.upsert(invalid_df.distinct(), batch_id)

    activity_df = read_stream(spark, source, ACTIVITY, files_per_batch)
    event_time = parse_timestamp("timestamp")
    events = activity_df.filter(event_time.isNotNull()).select(
        "mongo_id",
        event_time.alias("time"),
        "action",
        F.col("oracle_id").alias("customer_id"),
    )
    flows = [
        _build_deduplicated_flow(
            events, hourly, count_by_customer, compute_updated_totals
        ),
        Flow(
            activity_df.filter(event_time.isNull()), quarantine.table, quarantine_batch
        ),
    ]
    run_flows(spark, flows, interval)
    return hourly.read()


def stream_user_sessions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of user sessions: sequences of events at most 30 minutes apart.

    Events in the same 30-minute tumbling window always share a session, so they are pre-aggregated
    into a span. Even the busiest user then has at most 48 spans and 48 stored sessions a day to sort.
    """
    sessions = session_table(Warehouse.at(spark, output))

    def merge_spans(spans_df: DataFrame) -> DataFrame:
        candidate_hours = F.sequence(
            _hour_number(
                "session_start", -SESSION_GAP_SECONDS - _ORDINARY_VISIT_SECONDS
            ),
            _hour_number("session_end", SESSION_GAP_SECONDS),
        )
        return compute_session_changes(
            sessions.read_touched(spans_df, "user_id", F.explode(candidate_hours)),
            spans_df,
        )

    events = (
        read_stream(spark, source, ACTIVITY, files_per_batch)
        .select(
            "mongo_id",
            "user_id",
            parse_timestamp("timestamp").alias("time"),
            (F.col("action") == ENQUIRY_ACTION).alias("is_enquiry"),
        )
        .dropna(subset=["user_id", "time"])
    )
    run_flows(
        spark,
        [
            _build_deduplicated_flow(
                events, sessions, _aggregate_half_hour_spans, merge_spans
            )
        ],
        interval,
    )
    return sessions.read()


def _hour_number(time_column: str, offset_seconds: int = 0) -> Column:
    return F.floor((to_epoch_seconds(F.col(time_column)) + offset_seconds) / 3600)


def _build_deduplicated_flow(
    events: DataFrame,
    target: KeyedTable,
    aggregate: Callable[[DataFrame], DataFrame],
    compute_changes: Callable[[DataFrame], DataFrame],
) -> Flow:
    """Build a flow that deduplicates events across batches, aggregates them and upserts the changes.

    Seen IDs are stored in a table next to the target, with the batch each first appeared in.
    Duplicates share a timestamp, so a batch only looks up the IDs for the hours it covers.
    """
    spark = target.table.spark
    columns = {"mongo_id": TEXT, "hour": ID, "batch": ID}
    table = Table(spark, f"{target.table.path}_seen")
    seen_ids = KeyedTable(table, columns, ["mongo_id"], place=F.col("hour"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumns(
            {"hour": _hour_number("time"), "batch": F.lit(batch_id).cast(ID)}
        )
        seen_df = seen_ids.read_touched(batch_df, "mongo_id").filter(
            F.col("batch") < batch_id
        )
        seen_flags_df = seen_df.select("mongo_id", F.lit(True).alias("is_old"))
        # Use a left outer join because Spark would push an anti join below the distinct().
        flagged_df = batch_df.distinct().join(seen_flags_df, "mongo_id", "left")
        with ScratchDir(spark) as scratch:
            new_events_df = scratch.keep(flagged_df.filter(F.col("is_old").isNull()))
            materialize_aggregates = partial(scratch.keep, aggregate(new_events_df))
            upsert_seen_ids = partial(seen_ids.upsert, new_events_df, batch_id)
            aggregated_df, _ = run_in_parallel(
                spark, [materialize_aggregates, upsert_seen_ids]
            )
            target.upsert(compute_changes(aggregated_df), batch_id)

    return Flow(events, target.table, process_batch)


def _aggregate_half_hour_spans(events: DataFrame) -> DataFrame:
    time_bucket = F.floor(to_epoch_seconds(F.col("time")) / SESSION_GAP_SECONDS)
    return (
        events.groupBy("user_id", time_bucket.alias("slot"))
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            count_rows("actions"),
            F.count_if("is_enquiry").alias("enquiries"),
        )
        .drop("slot")
    )


def compute_session_changes(existing_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return upserts for new or extended sessions, and deletes for the stored ones they replace."""
    start = F.col("session_start")
    is_new = F.col("is_new")
    user_window = Window.partitionBy("user_id").orderBy(start)
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        to_epoch_seconds(start) - to_epoch_seconds(previous_end) <= SESSION_GAP_SECONDS
    )
    sessions_df = (
        existing_df.withColumn("is_new", F.lit(False))
        .unionByName(spans_df.withColumn("is_new", F.lit(True)))
        .withColumn("opening", F.when(is_same_session, None).otherwise(start))
        .withColumn("visit_start", F.max("opening").over(user_window))
        .groupBy("user_id", "visit_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("actions").alias("actions"),
            F.sum("enquiries").alias("enquiries"),
            F.bool_or(is_new).alias("has_changed"),
            F.collect_list(F.when(~is_new, start)).alias("stored_starts"),
        )
    )
    affected_starts = F.array_union("stored_starts", F.array("visit_start"))
    return (
        sessions_df.filter("has_changed")
        .withColumn("session_start", F.explode(affected_starts))
        .withColumn(DELETED, start != F.col("visit_start"))
    )
