"""Test the basic reports on a small synthetic agency dataset against hand-computed results.

In the expected results, spaces separate values, semicolons separate rows, and a dash means null.
"""

from datetime import date
from decimal import Decimal

import pytest

from estate_analytics import catalog
from tests.helpers import make_landed_file, records, collect_rows, write_tables

DAY = date(2025, 6, 1)
DOCUMENT = {"_id": {"$oid": "m"}, "oracle_id": "7"}
TABLES = {
    "customers": records(
        "full_name email country city",
        ("Ana", "ana@", "N", "Arn"),
        ("Bo", None, None, None),
        ("Cy", "cy@", "S", "Bex"),
    ),
    # Boundary case: Arn's mean budget is a third of a cent above 80,000; Bex's is exactly 80,000.
    "property_requests": records(
        "customer_id request_date property_type max_budget preferred_city request_status",
        (1, DAY, "Flat", 90_000, "Arn", "Closed"),
        (1, None, "Flat", Decimal("90000.01"), "Arn", "Active"),
        (2, None, None, None, None, "Closed"),
        (9, None, "Villa", 80_000, "Bex", "Closed"),
        (1, None, "Villa", 60_000, "Arn", "closed"),
        (2, None, None, -1, None, None),
    ),
    "request_feedback": records(
        "request_id feedback_date rating comments",
        (1, date(2025, 6, 10), 5, "top"),
        (1, date(2025, 6, 9), 2, "slow"),
        (2, None, 4, None),
        (2, date(2030, 1, 1), None, None),
        (4, None, 1, "lost"),
        (99, None, 1, "stray"),
        (2, None, 3, None),
    ),
    "cities": records("city_name state", ("Arn", "Up"), (None, None)),
    "property_types": [{"type_name": "Flat"}],
    "owners": records("full_name created_at", ("Di", DAY), (None, None)),
    "real_estate": records(
        "price city_id property_type_id", (5, 1, 1), (None, 2, 1), (0, 9, 1)
    ),
    "property_history": records(
        "mongo_id oracle_id new_price modification_date reason",
        ("d", 1, 4, "2025-06-01", "renovation"),
        ("c", 1, 3, "2025-06-01", "Renovation"),
        ("b", 1, 2, None, None),
        ("a", 2, 1, "2025-13-01", None),
        ("e", None, 9, "2024-02-29", "renovation"),
    ),
    "property_reviews": records(
        "mongo_id oracle_id rating",
        ("c", 1, 5),
        ("b", 1, None),
        ("a", 9, 5),
        ("d", 1, 10),
    ),
    "site_activity_logs": records(
        "mongo_id oracle_id action",
        ("a", 1, "login"),
        ("a", 1, "login"),
        ("b", None, "search"),
    ),
    "landed_files": [
        make_landed_file(
            "gateway",
            "customers",
            [{"id": 1, "city": "New"}, {"city": "Keyless"}],
            hour=2,
        ),
        make_landed_file(
            "gateway", "customers", [{"id": 1, "city": "Old", "country": "N"}], hour=1
        ),
        make_landed_file(
            "gateway", "property_requests", [{"request_id": "1", "max_budget": "1.005"}]
        ),
        make_landed_file(
            "gateway",
            "request_feedback",
            [{"id": 1, "rating": 5}, {"id": 1, "rating": 4.5}],
        ),
        make_landed_file(
            "gateway",
            "property_history",
            [{**DOCUMENT, "modification_date": "2025-02-30"}],
        ),
        make_landed_file(
            "gateway",
            "market_insights",
            [{**DOCUMENT, "timestamp": "2025-03-09T02:30:00"}],
        ),
        make_landed_file(
            "gateway",
            "property_reviews",
            [{**DOCUMENT, "comment": "fine"}, {"_id": "m"}],
        ),
    ],
}

EXPECTED_UNORDERED = {
    "owners_view": "1 Di - - 2025-06-01; 2 - - - -",
    "real_estate_view": "1 5.00 - - - - - 1 1 -; 2 - - - - - - 2 1 -; 3 0.00 - - - - - 9 1 -",
    "customers_on_pages": "1 - - - - - - New",
    "requests_on_pages": "1 - - - 1.01 - - -",
    "feedback_on_pages": "1 - - - -",
    "price_changes_on_pages": "m - 7 - - - -",
    "market_snapshots_on_pages": "m 7 - - - 2025-03-09 02:30:00 -",
    "reviews_on_pages": "m - 7 - - - fine",
    "dim_customers_enriched": "1 - Ana ana@ - - N Arn; 2 - Bo - - - - -; 3 - Cy cy@ - - S Bex",
    "v_recent_feedback": "1 Ana Flat 5 2025-06-10; 4 Ana Flat - 2030-01-01",
    "low_rating_feedback": "Ana 2 slow",
    "v_negative_feedback_clients": "Ana ana@ 2 slow",
    "v_high_budget_positive_feedback": "2 Ana 90000.01 4",
    "view_consolidare_customers_requests": """Ana ana@ Arn Flat 2025-06-01 Closed;
        Ana ana@ Arn Flat - Active; Ana ana@ Arn Villa - closed; Bo - - - - Closed; Bo - - - - -""",
    "view_consolidare_requests_feedback": """1 Flat 2025-06-01 5 top; 1 Flat 2025-06-01 2 slow;
        2 Flat - 4 -; 2 Flat - - -; 2 Flat - 3 -; 4 Villa - 1 lost""",
    "view_consolidare_requests_cities": """Arn Flat 2025-06-01 Closed; Arn Flat - Active;
        Arn Villa - closed; - - - Closed; - - - -""",
    "v_request_feedback_summary": """Ana Arn 1 Flat 90000.00 2025-06-01 2025-06-10 5 top;
        Ana Arn 1 Flat 90000.00 2025-06-01 2025-06-09 2 slow; Ana Arn 2 Flat 90000.01 - - 4 -;
        Ana Arn 2 Flat 90000.01 - - 3 -; Ana Arn 2 Flat 90000.01 - 2030-01-01 - -;
        Bo - 3 - - - - - -; Ana Arn 5 Villa 60000.00 - - - -; Bo - 6 - -1.00 - - - -""",
    "requests_without_feedback": "3 Bo -; 5 Ana Villa; 6 Bo -",
    "customers_without_requests": "Cy cy@",
    "v_closed_requests_no_feedback": "3 - Bo Closed",
    "property_price_changes_view": """1 5.00 - 4.00 2025-06-01 renovation;
        1 5.00 - 3.00 2025-06-01 Renovation; 1 5.00 - 2.00 - -; 2 - - 1.00 2025-13-01 -""",
    "property_price_fact": """1 5.00 - 4.00 2025-06-01 1; 1 5.00 - 3.00 2025-06-01 1;
        1 5.00 - 2.00 - 1; 2 - - 1.00 - 2""",
    "property_review_analysis_view": "1 5.00 1 5 - - -; 1 5.00 1 - - - -; 1 5.00 1 10 - - -",
    "site_activity_monitoring_view": "Ana login - -; Ana login - -",
    "property_requests_fact": """1 1 90000.00 - 5; 1 1 90000.00 - 2; 2 1 90000.01 - 4;
        2 1 90000.01 - -; 2 1 90000.01 - 3; 3 2 - - -; 4 9 80000.00 - 1; 5 1 60000.00 - -;
        6 2 -1.00 - -""",
    "dim_properties_extended": "1 5.00 - - - - - Arn Up Flat; 2 - - - - - - - - Flat",
    "requests_per_property_type": "Flat 2; Villa 2; - 2",
    "avg_rating_per_city": "Arn 3.50",
    "avg_budget_per_city": "Arn 80000.00; Bex 80000.00; - -1.00",
    "high_budget_cities": "Arn 80000.00",
    "view_fact_requests_feedback": """1 Flat 2025-06-01 2 3.50; 2 Flat - 3 3.50; 3 - - 0 -;
        4 Villa - 1 1.00; 5 Villa - 0 -; 6 - - 0 -""",
    "view_fact_budget_requests": """1 Flat Arn 1 90000.00; 2 Flat Arn 1 90000.01; 3 - - 1 -;
        4 Villa Bex 1 80000.00; 5 Villa Arn 1 60000.00; 6 - - 1 -1.00""",
    "view_dim_city": "Arn 3 80000.00; - 2 -1.00",
    "view_dim_property_type": "Flat 2 90000.01; Villa 2 70000.00; - 2 -1.00",
    "view_analitic_olap_budget_per_city": "Arn 3 80000.00; Bex 1 80000.00; - 2 -1.00",
    "view_analitic_olap_rating_per_property_type": "Flat 5 3.50; Villa 1 1.00",
    "request_budget_summary_view": "N Arn 3 80000.00",
    "olap_review_summary_view": "1 5.00 1 7.50 3",
    "feedback_grouping_sets": """Arn Flat 5 3.50; Arn Villa 0 -; Arn - 5 3.50; Bex Villa 1 1.00;
        Bex - 1 1.00; - - 0 -; - - 0 -; - - 6 3.00""",
    "view_rollup_city_property_type": """Arn Flat 2 90000.01; Arn Villa 1 60000.00;
        Arn - 3 80000.00; Bex Villa 1 80000.00; Bex - 1 80000.00; - - 2 -1.00; - - 2 -1.00;
        - - 6 63999.80""",
    "view_status_rating_per_city": """Arn Closed 2 3.50; Arn Active 3 3.50; Arn closed 0 -;
        Bex Closed 1 1.00; - Closed 0 -; - - 0 -; Arn - 5 3.50; Bex - 1 1.00; - - 0 -;
        - Closed 3 2.67; - Active 3 3.50; - closed 0 -; - - 0 -; - - 6 3.00""",
    "busy_city_type_rollup": "- - 6",
    "high_budget_status_cube": """Arn Closed 1 90000.00; Arn Active 1 90000.01;
        Bex Closed 1 80000.00; Arn - 2 90000.01; Bex - 1 80000.00; - Closed 2 85000.00;
        - Active 1 90000.01; - - 3 86666.67""",
    "filter_by_specific_reason": """d - 1 - 4.00 2025-06-01 renovation;
        e - - - 9.00 2024-02-29 renovation""",
}
EXPECTED_ORDERED = {
    "property_price_evolution_view": """1 5.00 1 - 3.00 2025-06-01 Renovation;
        1 5.00 1 - 4.00 2025-06-01 renovation; 1 5.00 1 - 2.00 - -; 2 - 2 - 1.00 2025-13-01 -""",
    "popular_types_per_city": "Arn Flat 2; Arn Villa 1; Bex Villa 1; - - 2",
    "v_top_cities_by_requests": "Arn 3; - 2; Bex 1",
}
EXPECTED_FIRST_THREE = {
    "request_feedback_preview": """Ana Arn 1 Flat 90000.00 2025-06-01 2025-06-09 2 slow;
        Ana Arn 1 Flat 90000.00 2025-06-01 2025-06-10 5 top; Ana Arn 2 Flat 90000.01 - - 3 -""",
    "recent_price_changes": """c - 1 - 3.00 2025-06-01 Renovation;
        d - 1 - 4.00 2025-06-01 renovation; e - - - 9.00 2024-02-29 renovation""",
    "top_rated_properties": "d - 1 - 10 - -; a - 9 - 5 - -; c - 1 - 5 - -",
}
EXPECTED = {**EXPECTED_UNORDERED, **EXPECTED_ORDERED, **EXPECTED_FIRST_THREE}


@pytest.fixture(scope="module")
def agency(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("agency"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, agency, name):
    report_df = catalog.get_all_reports()[name](
        spark, agency, **({"k": 3} if name in EXPECTED_FIRST_THREE else {})
    )
    actual = [
        " ".join("-" if v is None else str(v) for v in row)
        for row in collect_rows(report_df)
    ]
    expected = [row.strip() for row in EXPECTED[name].split(";")]
    normalize_order = sorted if name in EXPECTED_UNORDERED else list
    assert normalize_order(actual) == normalize_order(expected)
