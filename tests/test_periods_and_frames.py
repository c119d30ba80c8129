"""Test interval overlaps and moving medians against brute-force and hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from estate_analytics.operators import intervals
from estate_analytics.operators.intervals import (
    count_overlaps_with_min_amount,
    with_overlap_count,
)
from estate_analytics.operators.moving_medians import moving_median
from estate_analytics.plans.budget_trend import moving_median_budget
from estate_analytics.plans.price_periods import price_period_demand
from estate_analytics.sinks.scratch import ScratchDir
from tests.helpers import (
    simulate_large_data,
    assert_same_rows,
    make_df,
    plan_of,
    records,
    collect_rows,
)

MARKETS = ["Arn", "Arn", "Arn", "Bex", None]


def day(days_since_epoch):
    return date(1970, 1, 1) + timedelta(days_since_epoch)


@pytest.mark.parametrize(("days", "rows_per_block"), [(1, 10**6), (30, 25)])
def test_overlap_counts_match_brute_force(spark, days, rows_per_block):
    rng = Random(days)
    amounts = [None, -5, 0, 1, 1, 2, 900]
    periods = [
        (rng.choice(MARKETS), rng.choice(amounts), day(rng.randint(-400, 400)))
        for _ in range(600)
    ]
    query_periods = [
        (
            *period,
            period[2] + timedelta(rng.choice([0, 1, 3, 15, 16, 63, 64, 700])),
            row_id,
        )
        for row_id, period in enumerate(rng.choices(periods, k=300))
    ]
    overlapping_amounts = {
        row_id: [
            right_amount
            for right_market, right_amount, right_start in periods
            if market
            and right_market == market
            and first_day - timedelta(days) < right_start <= last_day
        ]
        for market, _, first_day, last_day, row_id in query_periods
    }
    schema = "market string, amount int, first_day date"
    options = {"days": days, "row_id": "id"}
    left_df = make_df(spark, query_periods, f"{schema}, last_day date, id int")
    right_df = make_df(spark, [*periods, ("Arn", 1, None)], schema)
    counts_df = with_overlap_count(left_df, "open", right_df, ["market"], **options)
    assert dict(collect_rows(counts_df, "id", "open")) == {
        k: len(v) for k, v in overlapping_amounts.items()
    }
    options["rows_per_block"] = rows_per_block
    min_amount_counts_df = count_overlaps_with_min_amount(
        left_df, right_df, ["market"], **options
    )
    assert dict(collect_rows(min_amount_counts_df)) == {
        row_id: sum(
            other is not None and other >= amount
            for other in overlapping_amounts[row_id]
        )
        for market, amount, _, _, row_id in query_periods
        if market and amount is not None
    }


def test_skewed_market_avoids_join_and_single_partition_sort(spark, monkeypatch):
    def record_max_block_size(df, name, amount, *, keys, order_by, block):
        max_block_sizes.append(
            df.groupBy(*keys, block).count().agg(F.max("count")).first()[0]
        )
        return with_total_before(
            df, name, amount, keys=keys, order_by=order_by, block=block
        )

    max_block_sizes = []
    with_total_before = intervals.with_total_before
    monkeypatch.setattr(intervals, "with_total_before", record_max_block_size)
    constant_cols = {
        "market": F.lit("Arn"),
        "first_day": F.lit(day(5)),
        "last_day": F.lit(day(9)),
    }
    skewed_df = (
        simulate_large_data(spark, 4)
        .range(30_000)
        .withColumns({**constant_cols, "amount": F.col("id")})
    )
    options = {"days": 3, "row_id": "id", "rows_per_block": 2_000}
    counts_df = count_overlaps_with_min_amount(
        skewed_df, skewed_df, ["market"], **options
    )
    assert counts_df.agg(F.sum("count")).first()[0] == 30_000 * 30_001 // 2
    assert max_block_sizes[0] < 6_000 and "Join" not in plan_of(counts_df)


def test_price_period_demand_at_open_request_boundaries(spark, make_source):
    base_request = {"preferred_city": "Arn", "property_type": "Flat"}
    source = make_source(
        cities=[{"city_name": "Arn"}],
        property_types=[{"type_name": "Flat"}],
        real_estate=records("city_id property_type_id", (1, 1), (9, 1)),
        property_history=records(
            "oracle_id modification_date new_price",
            (1, "2025-05-01", 500),
            (1, "2025-05-01", 100),
            (1, "2025-05-20", None),
            (1, "2025-06-01", 100),
            (1, "2025-07-01", 80),
            (2, "2025-06-30", 1),
            (3, "2025-06-01", 1),
        ),
        property_requests=[
            {
                **base_request,
                "request_date": date(2025, *month_day),
                "max_budget": budget,
            }
            for *month_day, budget in [
                (4, 1, 100),
                (4, 2, 100),
                (5, 31, 99),
                (6, 1, None),
                (7, 1, 100),
            ]
        ],
    )
    assert sorted(collect_rows(price_period_demand(spark, source))) == [
        (1, date(2025, 5, 1), date(2025, 5, 31), 100, 2, 1),
        (1, date(2025, 6, 1), date(2025, 6, 30), 100, 2, 0),
        (2, date(2025, 6, 30), date(2025, 6, 30), 1, 0, 0),
    ]


@pytest.mark.parametrize(("days", "rows_per_block"), [(1, 10**6), (7, 9), (90, 40)])
def test_moving_medians_match_brute_force(spark, days, rows_per_block):
    rng = Random(days)
    rows = [
        (rng.choice(MARKETS), day(rng.randint(-150, 150)), rng.choice([5, 5, n, -n]))
        for n in range(900)
    ]
    window_frames = {
        (key, end_date): [
            v for k, d, v in rows if k == key and 0 <= (end_date - d).days < days
        ]
        for key, end_date, _ in rows
    }
    rows_with_nulls = [("Arn", None, 1), ("Cy", day(0), None)]
    input_df = make_df(spark, rows + rows_with_nulls, "k string, d date, v int")
    with ScratchDir(spark) as scratch:
        options = {"days": days, "scratch": scratch, "rows_per_block": rows_per_block}
        assert_same_rows(
            collect_rows(moving_median(input_df, ["k"], "d", "v", **options)),
            [
                (*frame_key, len(values), float(median(values)))
                for frame_key, values in window_frames.items()
            ],
        )


def test_moving_median_includes_ninetieth_day_and_preserves_half_cents(
    spark, make_source
):
    budgets = [(0, "0.01"), (89, "0.02"), (90, "9999999999.99"), (90, "0"), (91, "-1")]
    requests = [
        {"request_date": day(n), "max_budget": Decimal(budget)} for n, budget in budgets
    ]
    assert_same_rows(
        collect_rows(
            moving_median_budget(spark, make_source(property_requests=requests))
        ),
        [
            (None, day(0), 1, Decimal("0.010")),
            (None, day(89), 2, Decimal("0.015")),
            (None, day(90), 2, Decimal("5000000000.005")),
        ],
    )
