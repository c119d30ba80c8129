"""Tests that streaming jobs match their batch results regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from estate_analytics.entities import ACTIVITY, REQUESTS
from estate_analytics.functions.calendar import (
    format_iso_timestamp,
    to_utc_timestamp_ntz,
)
from estate_analytics.reports.source_views import site_events_on_pages
from estate_analytics.sinks.keyed import KeyedTable
from estate_analytics.sinks.warehouse import Warehouse
from estate_analytics.sources.tables import read_table
from estate_analytics.streaming import (
    activity,
    activity_sql,
    feedback,
    feedback_sql,
    prices,
    prices_sql,
    requests,
    requests_sql,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_landed_file,
    collect_rows,
    count_scanned_rows,
    fail_after_write,
    fail_before_write,
    write_parquet_file,
    write_tables,
)
from tests.odd_data import generate_edge_case_tables

# Maps each output table to its streaming job, reference SQL and streaming input tables.
STREAMS = {
    "site_events": (
        activity.stream_gateway_activity_ingest,
        activity_sql.STREAM_GATEWAY_ACTIVITY_INGEST,
        ["landed_files"],
    ),
    "hourly_activity": (
        activity.stream_hourly_activity_by_city,
        activity_sql.STREAM_HOURLY_ACTIVITY_BY_CITY,
        ["site_activity_logs"],
    ),
    "user_sessions": (
        activity.stream_user_sessions,
        activity_sql.STREAM_USER_SESSIONS,
        ["site_activity_logs"],
    ),
    "latest_prices": (
        prices.stream_latest_listing_price,
        prices_sql.STREAM_LATEST_LISTING_PRICE,
        ["property_history"],
    ),
    "price_drop_alerts": (
        prices.stream_price_drop_alerts,
        prices_sql.STREAM_PRICE_DROP_ALERTS,
        ["property_history"],
    ),
    "request_feedback_matches": (
        feedback.stream_request_feedback_match,
        feedback_sql.STREAM_REQUEST_FEEDBACK_MATCH,
        ["property_requests", "request_feedback"],
    ),
    "live_request_changes": (
        requests.stream_requests_upsert,
        requests_sql.STREAM_REQUESTS_UPSERT,
        ["landed_files"],
    ),
}


@pytest.mark.parametrize("table", STREAMS)
def test_stream_matches_batch_after_late_data_and_restarts(spark, tmp_path, table):
    job, expected_sql, input_names = STREAMS[table]
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    tables = generate_edge_case_tables()
    streaming_tables = {name: tables.pop(name) for name in input_names}
    source = write_tables(source_dir, **tables)
    for rows in streaming_tables.values():
        random.Random(5).shuffle(rows)

    def write_batch(index):
        for name, rows in streaming_tables.items():
            write_parquet_file(
                source_dir / f"{name}.parquet" / f"{index}.parquet",
                name,
                rows[index::3],
            )

    write_batch(0)
    with fail_after_write(table), pytest.raises(StreamingQueryException):
        job(spark, source, output_dir)
    write_batch(1)
    with fail_before_write(table), pytest.raises(StreamingQueryException):
        job(spark, source, output_dir)
    write_batch(2)
    assert_matches_sql(
        job(spark, source, output_dir, files_per_batch=1), source, expected_sql
    )
    assert len(Warehouse.at(spark, output_dir).table(table).versions()) == 3


def test_reads_partitioned_landing_table_in_batch_and_streaming(
    spark, odd_folder, tmp_path
):
    files_df = spark.read.parquet(f"{odd_folder}/landed_files.parquet")
    files_df.write.partitionBy("channel", "entity").parquet(
        f"{tmp_path}/landed_files.parquet"
    )
    expected_sql = activity_sql.STREAM_GATEWAY_ACTIVITY_INGEST
    for job in (site_events_on_pages, activity.stream_gateway_activity_ingest):
        assert_matches_sql(job(spark, tmp_path), odd_folder, expected_sql)


def test_late_event_merges_two_sessions(spark, tmp_path):
    def sessionize(*times):
        events = [
            {"mongo_id": t, "user_id": "u", "timestamp": f"2025-03-09T{t}"}
            for t in times
        ]
        path = tmp_path / "site_activity_logs.parquet" / f"{len(times)}.parquet"
        write_parquet_file(path, "site_activity_logs", events)
        sessions_df = activity.stream_user_sessions(
            spark, tmp_path, tmp_path / "output"
        )
        return sorted(
            collect_rows(sessions_df, "session_start", "session_end", "actions")
        )

    def ts(*time_parts):
        return datetime(2025, 3, 9, *time_parts)

    assert sessionize("01:30:00", "02:00:00", "02:30:01") == [
        (ts(1, 30), ts(2), 2),
        (ts(2, 30, 1), ts(2, 30, 1), 1),
    ]
    assert sessionize("02:00:00", "02:00:01") == [(ts(1, 30), ts(2, 30, 1), 4)]
    assert sessionize("01:00:00") == [(ts(1), ts(2, 30, 1), 5)]


def test_invalid_rows_are_quarantined_once(spark, make_source, tmp_path):
    # The malformed rows and pages are synthetic test data.
    change = {"oracle_id": 1, "new_price": 0, "modification_date": "2025-01-01"}
    source = make_source(
        customers=[],
        site_activity_logs=[{"mongo_id": "a", "timestamp": "soon"}] * 2,
        property_history=[change, *({**change, column: None} for column in change)],
        landed_files=[
            make_landed_file("gateway", "site_activity_logs", body)
            for body in ([{}], "[")
        ],
    )
    for _ in range(2):
        activity.stream_hourly_activity_by_city(spark, source, tmp_path)
        activity.stream_gateway_activity_ingest(spark, source, tmp_path)
        prices.stream_latest_listing_price(spark, source, tmp_path)

    warehouse = Warehouse.at(spark, tmp_path)
    assert collect_rows(
        activity.untimed_event_table(warehouse).read(), "timestamp"
    ) == [("soon",)]
    assert_same_rows(
        collect_rows(
            warehouse.table("site_events_quarantine").read(), "file_id", "reason"
        ),
        [(1, "no_key"), (2, "invalid_body")],
    )
    assert_same_rows(
        collect_rows(warehouse.table("latest_prices_quarantine").read(), "fault"),
        [("no_listing",), ("no_price",), ("no_date",)],
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    latest_prices = prices.latest_price_table(Warehouse.at(spark, tmp_path / "output"))
    (tmp_path / "property_history.parquet").mkdir()

    def write_change_and_wait(day):
        change = {
            "oracle_id": 1,
            "new_price": day,
            "modification_date": f"2025-01-0{day}",
        }
        staging_path = tmp_path / "draft.parquet"
        write_parquet_file(
            staging_path, "property_history", [{**change, "mongo_id": str(day)}]
        )
        staging_path.rename(tmp_path / "property_history.parquet" / f"{day}.parquet")
        deadline = time.monotonic() + 120
        while len(latest_prices.table.versions()) < day and time.monotonic() < deadline:
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        job = prices.stream_latest_listing_price
        future = pool.submit(
            job, spark, tmp_path, tmp_path / "output", interval="1 second"
        )
        try:
            write_change_and_wait(1)
            write_change_and_wait(2)
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_rows(future.result(), "latest_price", "changes") == [(2, 2)]


def test_stream_rejects_output_table_it_does_not_own(spark, odd_folder, tmp_path):
    Warehouse.at(spark, tmp_path).replace("user_sessions", spark.range(1))
    with pytest.raises(FileExistsError):
        activity.stream_user_sessions(spark, odd_folder, tmp_path)


def test_late_event_merges_into_long_running_session(spark, tmp_path):
    def sessionize(filename, minutes):
        timestamps = [
            (datetime(2025, 1, 1) + timedelta(minutes=m)).isoformat() for m in minutes
        ]
        events = [
            {"mongo_id": ts, "user_id": "desk", "timestamp": ts} for ts in timestamps
        ]
        write_parquet_file(
            tmp_path / "site_activity_logs.parquet" / filename,
            "site_activity_logs",
            events,
        )
        return collect_rows(
            activity.stream_user_sessions(spark, tmp_path, tmp_path / "out"), "actions"
        )

    assert sessionize("1.parquet", range(0, 60, 20)) == [(3,)]
    assert sessionize("2.parquet", range(0, 6000, 20)) == [(300,)]
    assert sessionize("3.parquet", [3000, 3001]) == [(301,)]


def test_very_late_event_does_not_rescan_stored_sessions(spark, tmp_path, monkeypatch):
    def ingest_and_count_sessions(hours_df):
        event_time = format_iso_timestamp(
            to_utc_timestamp_ntz(F.timestamp_seconds(F.col("id") * 3600))
        ).alias("timestamp")
        events_df = hours_df.select(
            F.hex("id").alias("mongo_id"), F.lit("u").alias("user_id"), event_time
        )
        log_path = f"{tmp_path}/site_activity_logs.parquet"
        events_df.to(ACTIVITY.schema).write.mode("append").parquet(log_path)
        return activity.stream_user_sessions(
            session, tmp_path, tmp_path / "out"
        ).count()

    def spy_read_touched(*args):
        touched_df = original_read(*args)
        touched_df.collect()
        scanned_row_counts.append(count_scanned_rows(touched_df))
        return touched_df

    session = spark.newSession()
    scanned_row_counts = []
    original_read = KeyedTable.read_touched
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert ingest_and_count_sessions(session.range(50_000)) == 50_000
    monkeypatch.setattr(KeyedTable, "read_touched", spy_read_touched)
    assert (
        ingest_and_count_sessions(
            session.range(49_995, 50_010).union(session.range(-1, 1))
        )
        == 50_011
    )
    assert len(scanned_row_counts) == 2 and max(scanned_row_counts) <= 5_000


def test_reverted_request_is_removed_from_change_log(spark, tmp_path):
    def upsert_statuses(hour, *statuses):
        page = [
            {"request_id": n, "request_status": status}
            for n, status in enumerate(statuses, 1)
        ]
        file = make_landed_file(
            "gateway", "property_requests", page, hour, file_id=hour
        )
        write_parquet_file(
            tmp_path / "landed_files.parquet" / f"{hour}.parquet",
            "landed_files",
            [file],
        )
        changes_df = requests.stream_requests_upsert(spark, tmp_path, tmp_path / "out")
        return sorted(
            collect_rows(
                changes_df, "request_id", "request_status", "outcome", "previous_status"
            )
        )

    write_tables(
        tmp_path, property_requests=[{"request_status": "Active"}, {"request_id": 7}]
    )
    inserted = (2, "Waiting", "inserted", None)
    assert upsert_statuses(2, "Closed", "Waiting") == [
        (1, "Closed", "updated", "Active"),
        inserted,
    ]
    assert upsert_statuses(3, "Active") == [inserted]
    assert upsert_statuses(1, "Withdrawn", "Withdrawn") == [inserted]
    stored_df = read_table(
        spark, Warehouse.at(spark, tmp_path / "out"), REQUESTS
    ).orderBy("request_id")
    assert collect_rows(stored_df, "request_status") == [
        ("Active",),
        ("Waiting",),
        (None,),
    ]
