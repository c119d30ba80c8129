"""Tests for SCD Type 2 versioning against a pure-Python reference, with and without hot keys."""

from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest

from estate_analytics.operators import joins
from estate_analytics.operators.versions import build_scd2_versions
from estate_analytics.sinks.scratch import ScratchDir
from tests.helpers import (
    simulate_large_data,
    assert_same_rows,
    make_df,
    largest_partition_share,
    collect_rows,
)

COLUMNS = "id long, seen timestamp_ntz, city string"
START = datetime(2025, 7, 1)


def make_observations(key, cities):
    """Build one row per city. The first has a null timestamp; the rest are under 1 ms apart."""
    timestamps = [
        None,
        *(START + timedelta(microseconds=700 * n) for n in range(1, len(cities))),
    ]
    return [(key, ts, city) for ts, city in zip(timestamps, cities, strict=True)]


def reference_versions(rows):
    for _, observations in groupby(rows, lambda row: row[0]):
        changes = [next(run) for _, run in groupby(observations, lambda row: row[2])]
        end_times = [*(ts for _, ts, _ in changes[1:]), None]
        for version, (change, valid_to) in enumerate(
            zip(changes, end_times, strict=True), 1
        ):
            yield (*change, version, valid_to)


@pytest.mark.parametrize("is_large", [False, True])
def test_versions_match_reference_across_block_boundaries(spark, monkeypatch, is_large):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    session = simulate_large_data(spark, 4) if is_large else spark
    rng = Random(3)
    runs = (
        [rng.choice(["a", "", None])] * rng.choice([1, 1, 2, 45]) for _ in range(50)
    )
    rows = [
        *make_observations(1, [city for run in runs for city in run]),
        *make_observations(2, ["never moves"] * 300),
        *make_observations(None, rng.choices(["a", None], k=300)),
        *(
            row
            for key in range(3, 60)
            for row in make_observations(key, rng.choices("ab", k=3))
        ),
    ]
    with ScratchDir(session) as scratch:
        observations_df = session.createDataFrame(rng.sample(rows, len(rows)), COLUMNS)
        versions_df = build_scd2_versions(
            observations_df, "id", "seen", scratch, rows_per_block=10
        )
        assert_same_rows(collect_rows(versions_df), list(reference_versions(rows)))


def test_hot_key_is_spread_across_partitions(spark, monkeypatch):
    session = simulate_large_data(spark)
    original_keep = ScratchDir.keep
    partition_shares = []

    def spy_keep(scratch, df):
        partition_shares.append(largest_partition_share(df))
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchDir, "keep", spy_keep)
    base_df = session.range(30_000, numPartitions=12)
    observations_df = base_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "id AS seen", "id AS city"
    )
    with ScratchDir(session) as scratch:
        versions_df = scratch.keep(
            build_scd2_versions(
                observations_df, "id", "seen", scratch, rows_per_block=100
            )
        )
        assert versions_df.filter("id = 0 AND version = seen / 3 + 1").count() == 10_000
    assert max(partition_shares) < 0.2


def test_empty_input_produces_no_versions(spark):
    session = simulate_large_data(spark, 2)
    with ScratchDir(session) as scratch:
        assert build_scd2_versions(
            make_df(session, [], COLUMNS), "id", "seen", scratch
        ).isEmpty()
