"""Test report edge cases against hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from estate_analytics.reports import (
    audits,
    audits_sql,
    consolidation,
    demand,
    documents,
    market,
    olap,
    people,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    document_id,
    collect_rows,
)


def test_medium_surface_group_includes_both_bounds(spark, make_source):
    source = make_source(
        property_requests=[{"min_surface": s} for s in (49, 50, 80, 81, None)]
    )
    report_df = demand.v_surface_by_type(spark, source)
    assert_same_rows(
        collect_rows(report_df, "surface_group", "total_requests", "avg_surface"),
        [("Mică", 1, 49), ("Medie", 2, 65), ("Mare", 2, 81)],
    )


def test_rating_threshold_applies_before_rounding(spark, make_source):
    ratings = {1: [4] * 249 + [5], 2: [4, 4, None], 3: [None]}
    source = make_source(
        customers=[{"city": city} for city in ("just above", "exactly", "unrated")],
        property_requests=[{"customer_id": customer_id} for customer_id in ratings],
        request_feedback=[
            {"request_id": key, "rating": rating}
            for key in ratings
            for rating in ratings[key]
        ],
    )
    assert collect_rows(demand.high_rating_cities(spark, source)) == [
        ("just above", Decimal("4.00"))
    ]


def test_tied_budgets_share_rank_and_nulls_rank_first(spark, make_source):
    budgets = [None, None, 9000, 9000, -1]
    source = make_source(
        property_requests=[{"max_budget": budget} for budget in budgets]
    )
    ranked_df = demand.budget_rank_per_city(spark, source).orderBy("request_id")
    assert collect_rows(ranked_df, "budget_rank") == [(1,), (1,), (3,), (3,), (5,)]


def test_city_stats_count_request_once_per_feedback_row(spark, make_source):
    source = make_source(
        property_requests=[{"max_budget": 100}, {"max_budget": 400}, {}],
        request_feedback=[
            {"request_id": 1, "rating": 5},
            {"request_id": 1},
            {"request_id": 9},
        ],
    )
    assert collect_rows(demand.v_city_stats(spark, source)) == [(None, 4, 200, 2, 5)]


def test_lookback_window_has_inclusive_start_and_no_upper_bound(spark, make_source):
    today = date(2030, 1, 31)
    dates = [today - timedelta(8), today - timedelta(7), today + timedelta(400), None]
    source = make_source(customers=[{"registration_date": day} for day in dates])
    recent_df = demand.v_recent_customers(spark, source, today=today, days=7)
    assert_same_rows(collect_rows(recent_df, "id"), [(2,), (3,)])


def test_missing_reporting_date_falls_back_to_current_date(spark, make_source):
    dates = [date.today() - timedelta(40), date.today() - timedelta(20)]
    source = make_source(customers=[{"registration_date": day} for day in dates])
    assert collect_rows(demand.v_recent_customers(spark, source, today=None), "id") == [
        (2,)
    ]


def test_customer_summary_groups_by_name_and_sorts_cities_by_code_point(
    spark, make_source
):
    requests = [
        (1, "b"),
        (2, "b"),
        (1, "🏠"),
        (2, "Ａ"),
        (2, "B"),
        (1, ""),
        (1, None),
        (3, ""),
    ]
    source = make_source(
        customers=[{"full_name": name} for name in ("Ana", "Ana", None)],
        property_requests=[
            {"customer_id": key, "preferred_city": city} for key, city in requests
        ],
    )
    assert_same_rows(
        collect_rows(consolidation.customer_request_summary_view(spark, source)),
        [("Ana", 7, "B, b, Ａ, 🏠"), (None, 1, None)],
    )


def test_latest_requests_keep_ties_and_exclude_null_dates(spark, make_source):
    old_date = date(2025, 1, 1)
    new_date = date(2025, 1, 2)
    requests = [(1, old_date), (1, new_date), (1, new_date), (1, None), (2, None)]
    source = make_source(
        customers=[{"full_name": "Ana"}, {"full_name": "Bo"}],
        property_requests=[
            {"customer_id": key, "request_date": day} for key, day in requests
        ],
    )
    latest_df = consolidation.latest_requests_by_customer_view(spark, source)
    assert collect_rows(latest_df, "full_name", "request_date") == [
        ("Ana", new_date),
        ("Ana", new_date),
    ]


def test_grouping_id_distinguishes_totals_from_null_keys(spark, make_source):
    source = make_source(property_requests=[{}, {"request_status": "Active"}])
    assert_same_rows(
        collect_rows(
            olap.request_status_grouping_sets(spark, source, mark_totals=True)
        ),
        [
            (None, None, 1, 0),
            (None, "Active", 1, 0),
            (None, None, 2, 1),
            (None, None, 2, 3),
        ],
    )


def test_each_cube_grouping_set_sums_to_grand_total(spark, odd_folder):
    cube_df = olap.view_cube_city_rating(spark, odd_folder, mark_totals=True)
    totals = dict(collect_rows(cube_df.groupBy("grouping_id").sum("total_feedback")))
    assert totals == dict.fromkeys(range(4), totals[3])


def test_price_ranges_include_lower_bound(spark, make_source):
    prices = [Decimal("199999.99"), 200_000, 400_000, None]
    source = make_source(market_insights=[{"average_price": price} for price in prices])
    assert_same_rows(
        collect_rows(documents.price_range_classification(spark, source)),
        [("Low", 199_999.99), ("Medium", 200_000.0), ("High", 400_000.0), (None, None)],
    )


@pytest.mark.parametrize("k", [1, 2, 3, 9])
def test_last_actions_deduplicates_events_and_ranks_invalid_timestamps_last(
    spark, make_source, k
):
    timestamps = [
        None,
        "2099-13-01T00:00:00",
        "2025-01-01T09:00:00",
        *["2025-01-01T10:00:00"] * 2,
    ]
    events = [
        {"mongo_id": document_id(n), "timestamp": ts}
        for n, ts in enumerate(timestamps, 1)
    ]
    latest_df = documents.last_actions(
        spark, make_source(site_activity_logs=events * 3), k=k
    )
    assert collect_rows(latest_df, "mongo_id") == [
        (document_id(n),) for n in [4, 5, 3, 1, 2][:k]
    ]


def test_null_house_size_matches_only_requests_without_min_surface(spark, make_source):
    prices_and_sizes = [
        (10, None),
        (20, Decimal("49.99")),
        (30, 50),
        (30, 70),
        (40, 90),
        (0, 90),
    ]
    base_listing = {"is_available": True, "city_id": 1, "property_type_id": 1}
    base_request = {
        "request_status": "Active",
        "preferred_city": "Arn",
        "property_type": "Flat",
    }
    criteria = [(99, None), (30, 50), (None, 50)]
    source = make_source(
        cities=[{"city_name": "Arn"}],
        property_types=[{"type_name": "Flat"}],
        real_estate=[
            {**base_listing, "price": price, "house_size": size}
            for price, size in prices_and_sizes
        ],
        property_requests=[
            {**base_request, "max_budget": b, "min_surface": s} for b, s in criteria
        ],
    )
    matches_df = market.request_listing_matches(spark, source)
    assert_same_rows(
        collect_rows(matches_df, "request_id", "match_rank", "property_id"),
        [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 3), (2, 2, 4)],
    )


def test_enquiry_conversion_window_includes_day_zero_through_day_seven(
    spark, make_source
):
    enquiry = {"oracle_id": 1, "action": "ask_agent"}
    source = make_source(
        customers=[{"city": "Arn"}],
        property_requests=[{"customer_id": 1, "request_date": date(2025, 1, 20)}] * 2,
        site_activity_logs=[
            {**enquiry, "timestamp": f"2025-01-{day}T23:59:59"}
            for day in (12, 13, 20, 21)
        ],
    )
    conversion_df = people.enquiry_to_request_conversion(spark, source)
    assert collect_rows(conversion_df) == [("2025-01", "Arn", 4, 2, 0.5)]


def test_demand_store_audit_detects_constraint_violations(spark, make_source):
    source = make_source(
        customers=[
            {"id": 1},
            {"id": 1, "city": "x" * 51},
            {"id": None, "city": "🏠" * 50},
        ],
        property_requests=[{"customer_id": key} for key in (1, 9, None)],
        request_feedback=[
            {"request_id": 2, "rating": rating} for rating in (5, 6, None)
        ],
    )
    assert_same_rows(
        collect_rows(audits.demand_store_audit(spark, source).filter("records > 0")),
        [
            ("customers", "duplicate_key", "id", 2),
            ("customers", "too_long", "city", 1),
            ("customers", "null_key", "id", 1),
            ("property_requests", "foreign_key", "customer_id", 1),
            ("request_feedback", "rating_range", "rating", 1),
        ],
    )


@pytest.mark.parametrize("rows_per_block", [1, 9])
def test_price_history_audit_is_independent_of_block_size(
    spark, odd_folder, rows_per_block
):
    audit_df = audits.price_history_audit(
        spark, odd_folder, rows_per_block=rows_per_block
    )
    assert_matches_sql(audit_df, odd_folder, audits_sql.PRICE_HISTORY_AUDIT)
