"""Streaming detection of event bursts per IP address in the activity log.

Recent events are counted in sliding windows, whose state Spark evicts as the watermark advances.
That bounds the state, but Spark also drops late events. The same stream therefore stores every
event in a table, from which windows with late events are recounted. A batch without late events
never reads that table.

Neither path can overcount, and one of them has the full count once a window's last event arrives.
The higher count is therefore correct, regardless of write order.

An event with a bad timestamp years in the future would advance the watermark and make all later
events late. It is therefore excluded from the state and handled like a late event. Its IP address
and hour are recorded, so that events that later share its windows are also counted from the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import ACTIVITY, ID, TEXT, TIME, build_schema
from estate_analytics.functions.calendar import to_epoch_seconds, to_utc_timestamp_ntz
from estate_analytics.functions.parsing import parse_timestamp
from estate_analytics.operators.joins import lookup
from estate_analytics.sinks.keyed import KeyedTable
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.tables import Source
from estate_analytics.streaming.runner import (
    FILES_PER_BATCH,
    Flow,
    read_stream,
    run_flows,
)

WINDOW_SECONDS, SLIDE_SECONDS = 600, 60
_HOUR = 3600
# Timestamps have no time zone, and this is the largest UTC offset of any zone.
_MOST_SECONDS_AHEAD = 14 * _HOUR
_BURSTS = "address_bursts"
_ADDRESS_HOUR = {"ip_address": TEXT, "hour": ID}
_EVENT_COLUMNS = {"mongo_id": TEXT, "ip_address": TEXT, "second": ID}
_CLOCK = build_schema({"batch": ID, "second": ID, "delay": ID})


def burst_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of bursts, keyed by IP address and window, including open windows."""
    keys = {"ip_address": TEXT, "window_start": TIME}
    columns = {**keys, "window_end": TIME, "total_actions": ID}
    return KeyedTable(warehouse.table(_BURSTS), columns, list(keys), ["total_actions"])


def stream_address_bursts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    min_actions: int = 10,
    delay_minutes: int = 60,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of ten-minute windows with at least ``min_actions`` events from one IP.

    Windows slide by one minute. Duplicate events count once, however far apart they arrive.
    ``delay_minutes`` is the watermark delay. It controls state retention, never the result.
    """
    warehouse = Warehouse.at(spark, output)
    event_time = F.col("second")
    delay = F.lit(60 * delay_minutes).cast(ID)
    bursts = burst_table(warehouse)
    watermark_log = warehouse.table(f"{_BURSTS}_clock")
    events_table = warehouse.table(f"{_BURSTS}_events")
    event_store = KeyedTable(
        events_table, _EVENT_COLUMNS, ["mongo_id"], place=F.floor(event_time / _HOUR)
    )
    early_hours_table = warehouse.table(f"{_BURSTS}_early_hours")
    early_hours = KeyedTable(
        early_hours_table, _ADDRESS_HOUR, list(_ADDRESS_HOUR), place=F.col("hour")
    )
    is_early = F.col("is_early")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_batches = watermark_log.read(_CLOCK).filter(F.col("batch") < batch_id)
        # Like Spark's watermark, this one never decreases, even if a later run has a longer delay.
        watermark = max(
            0,
            prior_batches.agg(F.max(event_time - F.least("delay", delay))).first()[0]
            or 0,
        )
        with ScratchDir(spark) as scratch:
            batch_df = scratch.keep(batch_df)
            new_events = batch_df.filter(event_time.isNotNull())
            event_store.upsert(new_events.select(*_EVENT_COLUMNS).distinct(), batch_id)
            log_entry = new_events.filter(~is_early).agg(
                F.lit(batch_id).cast(ID), F.max(event_time), delay
            )
            watermark_log.append(log_entry.toDF(*_CLOCK.names), batch_id)
            counts = batch_df.filter(event_time.isNull()).select(*bursts.columns)
            # An event just after the watermark may share a window with one that Spark has dropped.
            to_recount = new_events.filter(event_time <= watermark + WINDOW_SECONDS)
            if not (early_events := new_events.filter(is_early)).isEmpty():
                early_hours.upsert(
                    _get_affected_hours(early_events), early_hours_table.next_number()
                )
            if early_hours_table.versions():
                to_recount = to_recount.unionByName(
                    scratch.keep(_filter_to_hours(new_events, early_hours))
                )
            if not to_recount.isEmpty():
                counts = counts.unionByName(
                    _recounted(to_recount, event_store, min_actions)
                )
            max_count = F.max("total_actions").alias("total_actions")
            bursts.upsert(
                counts.groupBy(*bursts.keys, "window_end").agg(max_count), batch_id
            )

    # In a streaming query this is the batch timestamp, which is stable when a batch is replayed.
    now = F.unix_seconds(F.current_timestamp())
    events = (
        read_stream(spark, source, ACTIVITY, files_per_batch)
        .select(
            "mongo_id",
            "ip_address",
            to_epoch_seconds(parse_timestamp("timestamp")).alias("second"),
        )
        .filter((F.col("ip_address") != "") & event_time.isNotNull())
        .withColumn("is_early", event_time > now + _MOST_SECONDS_AHEAD)
    )
    recent_events = (
        events.filter(~is_early)
        .drop("is_early")
        .withColumn("time", F.timestamp_seconds(event_time))
        .withWatermark("time", f"{delay_minutes} minutes")
        .dropDuplicates(["mongo_id", "time"])
        # Deduplication scatters a visit's events. Co-locate them for partial aggregation before
        # shuffling ten windows per event. Including the hour spreads a hot IP over many tasks.
        .repartition("ip_address", F.floor(F.unix_seconds("time") / _HOUR))
    )
    stream_df = _detect_bursts(recent_events, F.lit(1), min_actions).unionByName(
        events, allowMissingColumns=True
    )
    run_flows(spark, [Flow(stream_df, bursts.table, process_batch)], interval)
    return bursts.read()


def _detect_bursts(events: DataFrame, actions: Column, min_actions: int) -> DataFrame:
    window = F.window("time", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds")
    return (
        events.groupBy("ip_address", window)
        .agg(F.sum(actions).alias("total_actions"))
        .filter(F.col("total_actions") >= min_actions)
        .withColumns(
            {
                f"window_{bound}": to_utc_timestamp_ntz(F.col("window")[bound])
                for bound in ("start", "end")
            }
        )
        .drop("window")
    )


def _get_affected_hours(events: DataFrame) -> DataFrame:
    """Return the (IP address, hour) pairs whose events could share a window with these events."""
    event_time = F.col("second")
    hour_bounds = (
        F.floor((event_time + offset) / _HOUR)
        for offset in (-WINDOW_SECONDS, WINDOW_SECONDS)
    )
    return events.select(
        "ip_address", F.explode(F.sequence(*hour_bounds)).alias("hour")
    ).distinct()


def _filter_to_hours(events: DataFrame, hours: KeyedTable) -> DataFrame:
    events_with_hour = events.withColumn("hour", F.floor(F.col("second") / _HOUR))
    stored_hours = hours.read_touched(events_with_hour, "ip_address")
    return lookup(events_with_hour, stored_hours, hours.keys, row_id="mongo_id").drop(
        "hour"
    )


def _recounted(
    events: DataFrame, event_store: KeyedTable, min_actions: int
) -> DataFrame:
    """Recompute bursts for the events' IP addresses from stored events in the affected hours."""
    event_time = F.col("second")
    affected_hours = _get_affected_hours(events)
    minute = F.timestamp_seconds(event_time - F.pmod(event_time, SLIDE_SECONDS))
    minute_counts = (
        event_store.read_touched(affected_hours, "ip_address", F.col("hour"))
        .groupBy("ip_address", event_store.place.alias("hour"), minute.alias("time"))
        .count()
        .join(affected_hours, ["ip_address", "hour"])
    )
    return _detect_bursts(minute_counts, F.col("count"), min_actions)
