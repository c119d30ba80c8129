"""Match the feedback stream to the request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.entities import DATE, FEEDBACK, FLAG, ID, INTEGER, REQUESTS
from estate_analytics.operators.picking import latest_per_key
from estate_analytics.sinks.keyed import KeyedTable, id_range_bucket
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.tables import Source
from estate_analytics.streaming.runner import (
    FILES_PER_BATCH,
    Flow,
    read_stream,
    run_flows,
)

# Feedback is timely from the request date through this many days later.
TIMELY_DAYS = 30


def match_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of dated requests with their earliest timely feedback, if any."""
    columns = {
        "request_id": ID,
        "request_date": DATE,
        "feedback_id": ID,
        "rating": INTEGER,
        "days_to_feedback": INTEGER,
    }
    return KeyedTable(
        warehouse.table("request_feedback_matches"), columns, ["request_id"]
    )


def _get_arrivals_table(warehouse: Warehouse) -> KeyedTable:
    """Return the join state table: each request, and its lowest-id feedback per day."""
    keys = {"request_id": ID, "is_request": FLAG, "day": DATE}
    columns = {**keys, "priority": ID, "feedback_id": ID, "rating": INTEGER}
    table = warehouse.table("request_feedback_arrivals")
    return KeyedTable(
        table, columns, list(keys), ["priority"], place=id_range_bucket("request_id")
    )


def stream_request_feedback_match(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one row per dated request with its earliest feedback within 30 days.

    Either side may arrive arbitrarily late. A stream-stream outer join requires a watermark, so
    both sides are upserted into one table instead, and each batch rematches the affected requests.
    """
    warehouse = Warehouse.at(spark, output)
    matches = match_table(warehouse)
    arrivals = _get_arrivals_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals.upsert(
            latest_per_key(batch_df, arrivals.keys, arrivals.precedence), batch_id
        )
        affected_df = arrivals.read_touched(batch_df, "request_id")
        matches.upsert(_match_requests_to_feedback(affected_df), batch_id)

    requests = read_stream(spark, source, REQUESTS, files_per_batch).select(
        "request_id",
        F.lit(True).alias("is_request"),
        F.col("request_date").alias("day"),
    )
    feedback = read_stream(spark, source, FEEDBACK, files_per_batch).select(
        "request_id",
        F.lit(False).alias("is_request"),
        F.col("feedback_date").alias("day"),
        F.bitwise_not("id").alias("priority"),
        F.col("id").alias("feedback_id"),
        "rating",
    )
    combined_df = requests.unionByName(feedback, allowMissingColumns=True)
    flow = Flow(
        combined_df.dropna(subset=["request_id", "day"]), matches.table, process_batch
    )
    run_flows(spark, [flow], interval)
    return matches.read()


def _match_requests_to_feedback(arrivals: DataFrame) -> DataFrame:
    """Match each request to its earliest timely feedback.

    The input has at most one feedback row per request and day, which bounds each window partition.
    """
    is_request = F.col("is_request")
    day = F.col("day")
    request_date = F.max(F.when(is_request, day)).over(Window.partitionBy("request_id"))
    delay = F.datediff(day, "request_date")
    timely_delay = F.when(~is_request & delay.between(0, TIMELY_DAYS), delay)
    return (
        arrivals.withColumn("request_date", request_date)
        .filter(F.col("request_date").isNotNull())
        .groupBy("request_id", "request_date")
        .agg(
            F.min_by("feedback_id", timely_delay).alias("feedback_id"),
            F.min_by("rating", timely_delay).alias("rating"),
            F.min(timely_delay).alias("days_to_feedback"),
        )
    )
