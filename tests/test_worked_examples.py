"""Tests for cross-store reports and rollups using small inputs and hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from estate_analytics.reports import audits, documents, market, olap, people
from estate_analytics.streaming import feedback, prices
from tests.helpers import assert_same_rows, document_id, records, collect_rows

CITIES = [{"city_name": "Arn"}, {"city_name": "Arn"}, {"city_name": "Bex"}, {}]
TYPES = [{"type_name": "Flat"}, {"type_name": "Villa"}]


def test_listing_joins_latest_market_snapshot_as_of_listed_date(spark, make_source):
    listed_date = date(2025, 3, 9)
    source = make_source(
        cities=CITIES,
        real_estate=records(
            "city_id price listed_date",
            (1, 100, listed_date),
            (2, None, date(2030, 1, 1)),
            (1, 100, date(2025, 3, 8)),
            (1, 100, None),
            (4, 100, listed_date),
            (9, 100, listed_date),
        ),
        market_insights=records(
            "city average_price timestamp",
            ("Arn", 200, "2025-03-09T23:59:59"),
            ("Arn", 400, "2025-03-09T23:59:59"),
            ("Arn", 0, "2025-03-09T23:59:59"),
            ("Arn", 800, "2025-03-10T00:00:00"),
            ("Arn", 50, "2025-03-01 00:00:00"),
            ("arn", 50, "2025-03-01T00:00:00"),
            (None, 50, "2025-03-01T00:00:00"),
        ),
    )
    assert sorted(collect_rows(market.listing_vs_market_price(spark, source))) == [
        (1, "Arn", 100, document_id(2), 400, 0.25),
        (2, "Arn", None, document_id(4), 800, None),
        (3, "Arn", 100, None, None, None),
        (4, "Arn", 100, None, None, None),
        (5, None, 100, None, None, None),
        (6, None, 100, None, None, None),
    ]


def test_supply_and_demand_join_on_city_and_type_names(spark, make_source):
    source = make_source(
        cities=CITIES,
        property_types=TYPES,
        real_estate=records(
            "city_id property_type_id price is_available",
            (1, 1, 10, True),
            (2, 1, 0, True),
            (1, 1, 99, False),
            (3, 2, None, True),
            (4, 1, 99, True),
        ),
        property_requests=records(
            "preferred_city property_type max_budget request_status",
            ("Arn", "Flat", Decimal("0.01"), "Active"),
            ("Arn", "Flat", Decimal("0.02"), "Active"),
            ("Arn", "Flat", -1, "Active"),
            ("Arn", "Flat", 99, "active"),
            ("Arn ", "Flat", 7, "Active"),
            ("Arn", None, 99, "Active"),
        ),
    )
    assert sorted(collect_rows(market.city_supply_demand(spark, source))) == [
        ("Arn", "Flat", 3, 2, Decimal("0.02"), 10, 1.5),
        ("Arn ", "Flat", 1, 0, 7, None, None),
        ("Bex", "Villa", 0, 1, None, None, 0.0),
    ]


def test_customer_overview_does_not_double_count(spark, make_source):
    event = ("a", 1, "2025-03-09T02:30:00")
    source = make_source(
        customers=[{"full_name": "Ana"}, {}],
        property_requests=records(
            "customer_id request_date", (1, date(2030, 1, 1)), (1, None), (9, None)
        ),
        request_feedback=records(
            "request_id rating", (1, 4), (1, 5), (1, 5), (2, None), (3, 1)
        ),
        site_activity_logs=records(
            "mongo_id oracle_id timestamp", event, event, ("b", 1, "2026-01-01")
        ),
    )
    assert sorted(collect_rows(people.customer_overview(spark, source))) == [
        (
            1,
            "Ana",
            2,
            date(2030, 1, 1),
            4,
            Decimal("4.67"),
            2,
            datetime(2025, 3, 9, 2, 30),
        ),
        (2, None, 0, None, 0, None, 0, None),
    ]


def test_owner_portfolio_weights_reviews_equally(spark, make_source):
    source = make_source(
        owners=[{"full_name": "Bo"}, {}],
        real_estate=records(
            "owner_id price is_available",
            (1, 100, True),
            (1, 50, False),
            (1, None, True),
            (9, 7, True),
        ),
        property_history=records(
            "oracle_id previous_price new_price",
            (1, 9, 8),
            (2, 9, 0),
            (1, 8, 8),
            (1, None, 1),
            (4, 9, 1),
        ),
        property_reviews=records(
            "oracle_id rating", (1, 10), (1, 10), (2, 1), (2, None), (4, 1)
        ),
    )
    assert sorted(collect_rows(people.owner_portfolio(spark, source))) == [
        (1, "Bo", 3, 100, 2, 4, 7),
        (2, None, 0, 0, 0, 0, None),
    ]


def test_link_audit_counts_null_and_orphaned_keys_without_deduplicating(
    spark, make_source
):
    source = make_source(
        customers=[{}],
        cities=[{}],
        owners=[],
        property_types=[{}],
        real_estate=records(
            "city_id property_type_id owner_id", (1, None, 7), (5, 1, 8)
        ),
        property_history=records("oracle_id", (1,), (9,), (9,), (None,)),
        property_reviews=[],
        site_activity_logs=records("mongo_id oracle_id", ("a", 2), ("a", 2), ("b", 1)),
    )
    assert sorted(collect_rows(audits.cross_store_link_audit(spark, source))) == [
        ("property_history.oracle_id", 4, 1, 2, 1),
        ("property_reviews.oracle_id", 0, 0, 0, 0),
        ("real_estate.city_id", 2, 0, 1, 1),
        ("real_estate.owner_id", 2, 0, 2, 2),
        ("real_estate.property_type_id", 2, 1, 0, 0),
        ("site_activity_logs.oracle_id", 3, 0, 2, 1),
    ]


def test_price_history_audit_orders_changes_by_date_then_id(spark, make_source):
    source = make_source(
        real_estate=[{"price": 70}, {"price": None}, {"price": 1}, {"price": 1}],
        property_history=records(
            "oracle_id previous_price new_price modification_date",
            (1, 90, 80, "2025-01-02"),
            (1, 80, 70, "2025-01-02"),
            (1, 80, 70, "2025-01-02"),
            (1, 100, 90, "2025-01-01"),
            (1, 5, 5, "2025-02-30"),
            (2, 3, 4, "2025-01-01"),
            (3, 3, 4, "2025-01-01"),
            (4, None, 1, "2025-01-01"),
            (9, 3, 4, "2025-01-01"),
        ),
    )
    assert sorted(collect_rows(audits.price_history_audit(spark, source))) == [
        (1, 4, 1, 100, 70, True),
        (2, 1, 0, 3, 4, None),
        (3, 1, 0, 3, 4, False),
    ]


def test_markets_are_ranked_by_listings_and_by_growth(spark, make_source):
    earlier_ts = "2025-01-01T00:00:00"
    later_ts = "2025-02-01T00:00:00"
    source = make_source(
        cities=CITIES,
        real_estate=records(
            "city_id is_available", (1, True), (2, False), (3, True), (4, True)
        ),
        market_insights=records(
            "city average_price timestamp",
            ("Bex", 100, earlier_ts),
            ("Bex", 150, earlier_ts),
            ("Bex", 0, later_ts),
            ("Arn", 50, later_ts),
            ("Arn", 200, earlier_ts),
            ("Arn", 900, "soon"),
            (None, 1, later_ts),
            *[(city, 10, later_ts) for city in "ZYXWV"],
        ),
    )
    by_listings_df = documents.sort_by_listings(spark, source)
    assert collect_rows(by_listings_df, "city", "average_price", "listings") == [
        ("Arn", 50, 2),
        ("Bex", 0, 1),
        *[(city, 10, 0) for city in "ZYXW"],
    ]
    by_growth_df = documents.top_markets_by_growth(spark, source, k=7)
    assert collect_rows(by_growth_df, "city", "average_price", "growth") == [
        ("Bex", 150, 0.5),
        *[(city, 10, 0) for city in "ZYXWV"],
        ("Arn", 50, -0.75),
    ]


def test_price_drop_matches_budgets_at_least_new_price_and_below_previous(
    spark, make_source
):
    budgets = [500, Decimal("999.99"), 1000, 1000, 5500, 9000, None]
    source = make_source(
        cities=CITIES,
        property_types=TYPES,
        real_estate=records(
            "city_id property_type_id is_available",
            (2, 1, True),
            (1, 1, False),
            (3, 1, True),
        ),
        property_requests=records(
            "preferred_city property_type max_budget request_status",
            *[("Arn", "Flat", budget, "Active") for budget in budgets],
            ("Arn", "Flat", 2000, "Closed"),
            ("Arn", "Villa", 2000, "Active"),
        ),
        property_history=records(
            "oracle_id previous_price new_price",
            (1, 9000, 1000),
            (1, 1000, 1),
            (1, 99_000, 5200),
            (1, 5200, 1001),
            (1, 9000, 0),
            (1, 1000, 9000),
            (2, 9000, 1000),
            (3, 9000, 1000),
        ),
    )
    assert sorted(collect_rows(prices.stream_price_drop_alerts(spark, source))) == [
        (document_id(1), 1, 9000, 1000, 3),
        (document_id(2), 1, 1000, 1, 2),
        (document_id(3), 1, 99_000, 5200, 2),
    ]


def test_feedback_matches_request_within_thirty_days_inclusive(spark, make_source):
    request_date = date(2025, 1, 1)
    source = make_source(
        property_requests=records(
            "request_date", (request_date,), (request_date,), (request_date,), (None,)
        ),
        request_feedback=records(
            "request_id feedback_date rating",
            (1, date(2025, 1, 2), 1),
            (1, request_date, None),
            (1, request_date, 3),
            (2, date(2025, 1, 31), 4),
            (3, date(2025, 2, 1), 5),
            (3, date(2024, 12, 31), 5),
            (3, None, 5),
            (4, request_date, 5),
        ),
    )
    assert sorted(
        collect_rows(feedback.stream_request_feedback_match(spark, source))
    ) == [
        (1, request_date, 2, None, 0),
        (2, request_date, 4, 4, 30),
        (3, request_date, None, None, None),
    ]


def test_demand_rollups_average_detail_rows_and_separate_null_groups_from_totals(
    spark, make_source
):
    source = make_source(
        customers=records("country city", ("Nord", "Arn"), ("Nord", None)),
        property_requests=records(
            "customer_id property_type max_budget preferred_city",
            (1, "Flat", 0, "Bex"),
            (1, "Flat", 10, "Bex"),
            (2, "Villa", 50, None),
            (1, "Flat", -1, "Cy"),
            (1, "Flat", None, "Cy"),
            (9, "Flat", 99, "Cy"),
        ),
        request_feedback=records(
            "request_id rating", (1, 1), (1, 2), (2, None), (3, 3), (99, 5)
        ),
        site_activity_logs=records(
            "oracle_id action", (1, "login"), (2, "login"), (None, "login")
        ),
    )
    assert_same_rows(
        collect_rows(olap.olap_request_summary_view(spark, source)),
        [
            ("Nord", "Arn", 2, 5),
            ("Nord", None, 1, 50),
            ("Nord", None, 3, 20),
            (None, None, 3, 20),
        ],
    )
    assert_same_rows(
        collect_rows(olap.olap_property_type_city_cube_view(spark, source)),
        [
            ("Flat", "Arn", 2, 5),
            ("Flat", None, 2, 5),
            (None, "Arn", 2, 5),
            (None, None, 3, 20),
        ]
        + [("Villa", None, 1, 50), ("Villa", None, 1, 50), (None, None, 1, 50)],
    )
    assert_same_rows(
        collect_rows(olap.olap_feedback_by_city_view(spark, source)),
        [("Bex", Decimal("1.5"), 3), (None, 3, 1), (None, 2, 4)],
    )
    assert_same_rows(
        collect_rows(olap.olap_user_activity_summary_view(spark, source)),
        [("login", "Arn", 1), ("login", None, 1), ("login", None, 2), (None, None, 2)],
    )


def test_review_rollup_totals_follow_detail_rows(spark, make_source):
    source = make_source(
        cities=CITIES,
        real_estate=records("city_id", (1,), (2,), (9,)),
        property_reviews=records(
            "oracle_id rating review_date",
            (1, 1, "2025-02-01"),
            (2, 3, "2025-02-28"),
            (1, 5, "2025-01-31"),
            (1, None, "2025-02-30"),
            (3, 7, "2025-01-01"),
        ),
    )
    assert collect_rows(olap.olap_monthly_city_reviews_view(spark, source)) == [
        ("Arn", "2025-01", 5, 1),
        ("Arn", "2025-02", 2, 2),
        ("Arn", None, None, 1),
        ("Arn", None, 3, 4),
        (None, None, 3, 4),
    ]
    assert_same_rows(
        collect_rows(olap.olap_review_summary_rollup_view(spark, source)),
        [(1, 1, 3, 3), (2, 2, 3, 1), (9, 3, 7, 1)]
        + [(1, None, 3, 3), (2, None, 3, 1), (9, None, 7, 1), (None, None, 4, 5)],
    )
