"""Conversion funnel for site visits, from search to agent enquiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.entities import ACTIVITY, ENQUIRY_ACTION
from estate_analytics.functions.calendar import to_epoch_seconds
from estate_analytics.functions.parsing import parse_timestamp
from estate_analytics.operators.joins import hot_keys, lookup, union_all
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.tables import Source, read_table
from estate_analytics.streaming.activity import SESSION_GAP_SECONDS

# Funnel stages in order, mapped to the action that completes each one.
STAGES = {
    "searched": "search",
    "opened": "open_listing",
    "saved": "save_listing",
    "asked": ENQUIRY_ACTION,
}
_SLOT = ["user_id", "slot"]
_VISIT = ["user_id", "visit_start"]


def site_visit_funnel(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Count daily visits and how many reach each ordered stage: search, open, save and enquire.

    A visit is attributed to the date of its first event. It reaches a stage at the earliest
    matching event after the one that completed the previous stage, ordered by time and then id.
    This is a min aggregation, so a visit's events are never sorted or collected, however long
    the visit is.
    """
    event_time = parse_timestamp("timestamp")
    events = read_table(spark, source, ACTIVITY).select(
        "user_id",
        "action",
        F.floor(to_epoch_seconds(event_time) / SESSION_GAP_SECONDS).alias("slot"),
        F.struct(event_time.alias("time"), "mongo_id").alias("event"),
    )
    events = events.dropna(subset=_SLOT)
    hot_key_hashes = hot_keys(events, _SLOT)
    with ScratchDir(spark) as scratch:
        slots = scratch.keep(_sessionize_time_slots(events))
        visits_by_stage = {"visits": slots.select(*_VISIT).distinct()}
        eligible_slots, is_after_previous_stage = slots, F.lit(True)
        for stage, action in STAGES.items():
            stage_events = events.filter(F.col("action") == action)
            visits_by_stage[stage] = scratch.keep(
                lookup(
                    stage_events,
                    eligible_slots,
                    _SLOT,
                    row_id="event",
                    hot=hot_key_hashes,
                )
                .filter(is_after_previous_stage)
                .groupBy(*_VISIT)
                .agg(F.min("event").alias("last_step"))
            )
            eligible_slots = slots.join(visits_by_stage[stage], _VISIT)
            is_after_previous_stage = F.col("event") > F.col("last_step")
        visit_day = F.col("visit_start").cast("date").alias("visit_day")
        visit_stages = union_all(
            visits.select(visit_day, F.lit(stage).alias("stage"))
            for stage, visits in visits_by_stage.items()
        )
        stage_counts = [
            F.count_if(F.col("stage") == stage).alias(stage)
            for stage in visits_by_stage
        ]
        funnel = visit_stages.groupBy("visit_day").agg(*stage_counts)
        return Warehouse.at(spark, output).replace("site_visit_funnel", funnel)


def _sessionize_time_slots(events: DataFrame) -> DataFrame:
    """Map each user's half-hour time slots to the start time of their visit.

    Events in the same slot always share a visit, so the window sees at most 48 rows per user
    per day.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_seconds = to_epoch_seconds(F.col("first")) - to_epoch_seconds(
        F.lag("last").over(user_window)
    )
    new_visit_start = F.when(gap_seconds <= SESSION_GAP_SECONDS, None).otherwise(
        F.col("first")
    )
    return (
        events.groupBy(*_SLOT)
        .agg(F.min("event.time").alias("first"), F.max("event.time").alias("last"))
        .withColumn("opening", new_visit_start)
        .select(*_SLOT, F.max("opening").over(user_window).alias("visit_start"))
    )
