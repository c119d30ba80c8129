"""Tests that compare sketch-based approximations with exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from estate_analytics.entities import ACTIVITY, REQUESTS
from estate_analytics.functions.expressions_sql import parse_timestamp_sql
from estate_analytics.reports import estimates
from tests.helpers import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def crowded_folder(spark, tmp_path_factory):
    """Write a dataset with more distinct values than a sketch retains.

    It includes IP addresses on both sides of the heavy-hitter threshold.
    """
    folder = tmp_path_factory.mktemp("crowded")
    df = spark.range(200_000, numPartitions=5)
    row_id = F.col("id")
    ip_address = (
        F.when(row_id % 200 == 0, "exactly-enough")
        .when((row_id % 200 == 1) & (row_id > 1), "one-short")
        .when(row_id % 3 == 0, "hot")
        .otherwise(row_id.cast("string"))
    )
    df.select(
        row_id.cast("string").alias("mongo_id"),
        (row_id % 150_001).cast("string").alias("user_id"),
        F.format_string("2025-0%d-1%dT10:00:00", row_id % 2 + 1, row_id % 3).alias(
            "timestamp"
        ),
        ip_address.alias("ip_address"),
    ).to(ACTIVITY.schema).write.parquet(f"{folder}/{ACTIVITY.name}.parquet")
    df.select(
        row_id.alias("request_id"),
        (F.pmod(F.xxhash64(row_id), F.lit(10**11)) / 100)
        .cast("decimal(12,2)")
        .alias("max_budget"),
    ).to(REQUESTS.schema).write.parquet(f"{folder}/{REQUESTS.name}.parquet")
    return str(folder)


@pytest.fixture(params=["sample", "odd", "empty", "crowded"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def test_active_users_are_within_five_percent(spark, folder):
    day_sql = f"strftime({parse_timestamp_sql('log.timestamp')}, '%Y-%m-%d')"
    users_by_period = defaultdict(set)
    for user_id, day in run_sql(
        folder, f"select user_id, {day_sql} from site_activity_logs log"
    )[1]:
        if user_id is not None and day:
            for period in (("day", day), ("month", day[:7]), ("all", "all")):
                users_by_period[period].add(user_id)

    actual = {
        (g, p): n
        for g, p, n in collect_rows(estimates.approx_active_users(spark, folder))
    }
    assert actual == {
        period: pytest.approx(len(ids), rel=0.05)
        for period, ids in users_by_period.items()
    }


def test_active_users_ignore_row_order_and_duplicates(spark, crowded_folder):
    activity_df = spark.read.parquet(f"{crowded_folder}/{ACTIVITY.name}.parquet")
    assert_same_rows(
        collect_rows(estimates.approx_active_users(spark, activity_df.coalesce(1))),
        collect_rows(
            estimates.approx_active_users(
                spark, activity_df.union(activity_df).repartition(7)
            )
        ),
    )


def test_budget_quantiles_are_input_values_within_rank_error(spark, folder):
    budgets = defaultdict(list)
    query = "select preferred_city, property_type, max_budget from property_requests"
    for *group, budget in run_sql(folder, f"{query} where max_budget > 0")[1]:
        budgets[tuple(group)].append(budget)

    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_budget_quantiles(spark, folder))
    }
    assert actual.keys() == budgets.keys()
    for group, (total, *quantiles) in actual.items():
        assert total == len(budgets[group])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert value in budgets[group]
            assert (
                sum(budget < value for budget in budgets[group]) / total
                <= probability + 0.01
            )
            assert (
                sum(budget <= value for budget in budgets[group]) / total
                >= probability - 0.01
            )


def test_heavy_hitters_are_exactly_the_ips_at_or_above_threshold(spark, folder):
    _, ip_rows = run_sql(
        folder, "select ip_address from site_activity_logs where ip_address <> ''"
    )
    hit_counts = Counter(address for (address,) in ip_rows)
    assert_same_rows(
        collect_rows(estimates.approx_heavy_addresses(spark, folder)),
        [
            (address, count)
            for address, count in hit_counts.items()
            if count * 200 >= len(ip_rows)
        ],
    )
