"""Tests for per-IP burst detection with out-of-order events. All IP addresses are synthetic."""

import re
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from estate_analytics.sinks.keyed import KeyedTable
from estate_analytics.streaming import bursts as burst_stream
from estate_analytics.streaming.bursts import stream_address_bursts
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    fail_before_write,
    write_parquet_file,
)

# The test session's time zone has a DST gap a few hours after this timestamp.
START = datetime(2025, 3, 9)


def make_events(address, *offsets):
    timestamps = ((START + timedelta(seconds=offset)).isoformat() for offset in offsets)
    return [
        {"mongo_id": f"{address}/{t}", "ip_address": address, "timestamp": t}
        for t in timestamps
    ]


def reference_bursts(rows, min_actions):
    counts = Counter(
        (
            address,
            datetime.fromisoformat(timestamp).replace(second=0)
            - timedelta(minutes=offset),
        )
        for address, timestamp in {
            (row["ip_address"], row["timestamp"]) for row in rows
        }
        for offset in range(10 if address else 0)
    )
    return [
        (a, t, t + timedelta(minutes=10), n)
        for (a, t), n in counts.items()
        if n >= min_actions
    ]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends a log file, resumes the stream and verifies its output."""
    all_rows = []

    def ingest_and_verify(rows):
        log_dir = tmp_path / "site_activity_logs.parquet"
        write_parquet_file(
            log_dir / f"{len(all_rows)}.parquet", "site_activity_logs", rows
        )
        all_rows.extend(rows)
        bursts_df = stream_address_bursts(
            spark, tmp_path, tmp_path / "out", min_actions=3
        )
        assert_same_rows(collect_rows(bursts_df), reference_bursts(all_rows, 3))

    return ingest_and_verify


def test_window_counts_are_correct_after_late_events_and_late_duplicates(deliver):
    rng = Random(6)
    watermark = 20_000 - 3_600
    before_1970 = -2_000_000_000
    noise = make_events("192.0.2.9", *rng.sample(range(20_000), 150))
    old_events = (
        make_events("192.0.2.1", 3_599, 3_600)
        + make_events("", 1, 2, 3)
        + make_events(None, 1, 2, 3)
    )
    pre_epoch_events = make_events(
        "192.0.2.3", before_1970, before_1970 + 1, before_1970 + 2
    )
    deliver(
        [
            *old_events,
            *old_events,
            *pre_epoch_events,
            *noise[:90],
            *make_events("192.0.2.2", watermark + 30, 20_000),
        ]
    )
    with fail_before_write("address_bursts"), pytest.raises(Exception, match="Stopped"):
        deliver(
            [
                *old_events,
                *make_events("192.0.2.1", 4_139),
                *make_events("192.0.2.2", watermark - 1),
            ]
        )
    # This event is on time, but shares windows with the late one that Spark has dropped.
    deliver([*make_events("192.0.2.2", watermark + 300), *noise[60:]])


def test_state_is_evicted_and_on_time_batches_do_not_read_stored_events(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.delattr(KeyedTable, "read_touched")
    for day in range(2):
        deliver(make_events("192.0.2.1", *range(day * 86_400, (day + 1) * 86_400, 120)))
    checkpoint = str(tmp_path / "out" / "address_bursts" / "_checkpoint")
    for operator_id in (0, 1):
        state_df = spark.read.load(checkpoint, "statestore", operatorId=operator_id)
        assert 30 <= state_df.agg(F.count("key")).first()[0] <= 80


def test_future_events_are_counted_without_advancing_watermark(deliver, monkeypatch):
    century = 100 * 365 * 86_400
    future_events = make_events("192.0.2.4", century - 2, century - 1)
    deliver(
        [
            *make_events("192.0.2.1", 0),
            *future_events,
            *make_events("192.0.2.5", *range(century, century + 3)),
        ]
    )
    with monkeypatch.context() as patch:
        patch.delattr(burst_stream, "_recounted")
        deliver(
            [
                *make_events("192.0.2.1", 60, 120),
                *make_events("192.0.2.4", 60, 120, 180),
            ]
        )
    # Simulate a century passing: an on-time event in the next hour forms a burst with future_events.
    monkeypatch.setattr(burst_stream, "_MOST_SECONDS_AHEAD", 2 * century)
    deliver([*make_events("192.0.2.4", century + 30), future_events[0]])


def test_repartitions_by_address_and_hour_before_window_aggregation(
    spark, sample_folder, tmp_path, monkeypatch
):
    captured_flows = []
    monkeypatch.setattr(
        burst_stream,
        "run_flows",
        lambda _, flows, interval: captured_flows.extend(flows),
    )
    stream_address_bursts(spark, sample_folder, tmp_path)
    plan = captured_flows[0].rows._jdf.queryExecution().analyzed().toString()
    operators = re.findall("Aggregate|Expand|Repartition|Deduplicate", plan)
    assert operators == ["Aggregate", "Expand", "Repartition", "Deduplicate"]
    assert re.search(
        r"RepartitionByExpression \[ip_address.*time.*3600.*\]$", plan, re.MULTILINE
    )


def test_burst_across_hour_boundary_counts_each_valid_event_once(deliver):
    first, *others = make_events("192.0.2.1", 3_598, 3_599, 3_600, 3_601)
    without_id = {**first, "mongo_id": None}
    without_address = make_events(None, 3_599, 3_600, 3_601) + make_events(
        "", 3_599, 3_600, 3_601
    )
    deliver([without_id, without_id, *others, *others, *without_address])
