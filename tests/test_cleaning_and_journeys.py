"""Tests for field inventory, city resolution, deduplication, point-in-time joins and funnels.

Expected results are computed by hand from synthetic rows.
"""

from datetime import date, datetime
from itertools import product
from random import Random

import pytest

from estate_analytics.entities import DOCUMENT_STORE, FEEDBACK, REQUESTS
from estate_analytics.operators.edit_distance import join_by_edit_distance
from estate_analytics.plans.city_resolution import preferred_city_resolution
from estate_analytics.plans.double_imports import double_import_removal
from estate_analytics.plans.field_inventory import landed_field_inventory
from estate_analytics.plans.home_city_facts import facts_by_home_city_at_the_time
from estate_analytics.plans.visit_funnel import site_visit_funnel
from estate_analytics.sinks.warehouse import Warehouse
from estate_analytics.sources.tables import read_table
from tests.helpers import (
    Stopped,
    simulate_large_data,
    assert_same_rows,
    make_df,
    make_landed_file,
    plan_of,
    records,
    collect_rows,
    fail_before_write,
)


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_field_inventory_counts_each_json_path_once_per_record(spark, make_source):
    mixed_json = r"""[{"a": {"b": 1}, "a.b": 1e999, "tags": [1, 2.5, null, [true], {"x y": "{"}]},
                 {"\u0061": "1", "": {}}, {}]"""
    nested_json = '[{"a": {"b": 12345678901234567890123456789012345678901234567890}, "d": [[[[]]]]}]'
    files = [
        make_landed_file("gateway", "customers", mixed_json, hour=2),
        make_landed_file("gateway", "customers", nested_json, hour=1),
        make_landed_file("gateway", "customers", nested_json, hour=1),
        make_landed_file("gateway", "customers", '[{"lost": 1}] x'),
        make_landed_file("gateway", "customers", '[{"lost": 1}, 2]'),
        make_landed_file("csv", "customers", '[{"lost": 1}]'),
        make_landed_file("dump", "customers", '[{"twice": 1, "twice": "x"}]'),
    ]
    inventory_df = landed_field_inventory(spark, make_source(landed_files=files))
    assert sorted(
        collect_rows(inventory_df, "path", "json_type", "records", "first_file_id")
    ) == [
        ("$.", "object", 1, 1),
        ("$.a", "object", 3, 2),
        ("$.a", "string", 1, 1),
        ("$.a.b", "number", 3, 2),
        *(("$.d" + "[*]" * depth, "array", 2, 2) for depth in range(4)),
        ("$.tags", "array", 1, 1),
        *(
            ("$.tags[*]", json_type, 1, 1)
            for json_type in ("array", "null", "number", "object")
        ),
        ("$.tags[*].x y", "string", 1, 1),
        ("$.tags[*][*]", "boolean", 1, 1),
        ("$.twice", "string", 1, 7),
    ]
    seen_range = collect_rows(
        inventory_df.filter("path = '$.a.b'"), "first_seen", "last_seen"
    )
    assert seen_range == [(datetime(2025, 7, 1, 1), datetime(2025, 7, 1, 2))]


def test_edit_distance_join_matches_brute_force(spark):
    rng = Random(8)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "🏠"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    names = ["".join(rng.choices("abé🏠", k=size)) for size in [*range(30), 200] * 2]
    texts = {apply_random_edits(name) for name in names * 4}
    session = simulate_large_data(spark, 3)
    joined_df = join_by_edit_distance(
        make_df(session, [(text,) for text in [*texts, None]], "text string"),
        make_df(session, [(name,) for name in [*names, None]], "name string"),
        2,
    )
    pairs = [(t, n) for t, n in product(texts, set(names)) if abs(len(t) - len(n)) <= 2]
    assert_same_rows(
        collect_rows(joined_df),
        [(t, n, d) for t, n in pairs if (d := edit_distance(t, n)) <= 2],
    )
    assert "NestedLoop" not in plan_of(joined_df) and "Cartesian" not in plan_of(
        joined_df
    )


def test_city_resolution_ranks_fuzzy_matches(spark, make_source, tmp_path):
    raw_cities = [" ARN", " ARN", "Ke\u0301lsa", "Kelas", " ", None]
    source = make_source(
        cities=[
            {"city_name": name}
            for name in ["arn", "Arn", "Arn", "Ran", "Kélsa", "", None]
        ],
        property_requests=[{"preferred_city": city} for city in raw_cities],
    )
    assert_same_rows(
        collect_rows(preferred_city_resolution(spark, source, tmp_path)),
        [
            (" ARN", "Arn", 0, 1, 2),
            (" ARN", "arn", 0, 2, 2),
            (" ARN", "Ran", 2, 3, 2),
            ("Ke\u0301lsa", "Kélsa", 0, 1, 1),
            ("Kelas", None, None, None, 1),
            (" ", None, None, None, 1),
        ],
    )
    resolved_df = Warehouse.at(spark, tmp_path).table("requests_with_known_city").read()
    names = [row.city_name for row in resolved_df.orderBy("request_id").collect()]
    assert names == ["Arn", "Arn", "Kélsa", None, None, None]


def test_feedback_is_remapped_to_surviving_request_then_deduplicated(
    spark, make_source, tmp_path
):
    source = make_source(
        **{entity.name: [] for entity in DOCUMENT_STORE[:-1]},
        site_activity_logs=records("mongo_id", ("b",), ("a",), ("b",)),
        property_requests=records(
            "request_id preferred_city", (10, "Arn"), (9, "Arn"), (8, "arn")
        ),
        request_feedback=records(
            "request_id rating", (10, 5), (9, 5), (10, 4), (77, 5), (None, 5)
        ),
    )
    warehouse = Warehouse.at(spark, tmp_path)
    with fail_before_write(FEEDBACK.name), pytest.raises(Stopped):
        double_import_removal(spark, source, tmp_path)
    assert not warehouse.table(REQUESTS.name).versions()

    expected = [
        ("property_requests", "8", 0, None),
        ("property_requests", "9", 1, None),
        ("request_feedback", "1", 1, 9),
        ("request_feedback", "3", 0, 9),
        ("request_feedback", "4", 0, 77),
        ("request_feedback", "5", 0, None),
        ("site_activity_logs", "a", 1, None),
    ]
    assert_same_rows(
        collect_rows(double_import_removal(spark, source, tmp_path)), expected
    )
    assert (
        warehouse.read(spark, FEEDBACK).dtypes
        == read_table(spark, source, FEEDBACK).dtypes
    )
    rerun_df = double_import_removal(spark, warehouse)
    assert_same_rows(
        collect_rows(rerun_df),
        [(entity, key, 0, request_id) for entity, key, _, request_id in expected],
    )


def test_point_in_time_home_city_uses_moves_then_customer_versions(
    spark, make_source, tmp_path
):
    def make_page(day_and_time, **customer):
        return make_landed_file(
            "gateway",
            "customers",
            [customer],
            fetched_at=datetime(2025, 7, *day_and_time),
        )

    customer_dates = [
        (1, 5, 9),
        (1, 5, 10),
        (1, 6, 1),
        (1, 7, 1),
        (1, 7, 2),
        (2, 7, 1),
        (2, 7, 2),
        (3, 7, 2),
    ]
    requests = [
        {"customer_id": n, "request_date": date(2025, *month_day)}
        for n, *month_day in customer_dates
    ]
    source = make_source(
        customers=[{"city": "Stored"}],
        customer_moves=records(
            "customer_id move_date previous_city",
            (1, date(2025, 6, 1), None),
            (1, date(2025, 5, 10), "First"),
            (1, date(2025, 5, 10), "Second"),
            (1, None, "Undated"),
        ),
        landed_files=[
            make_page((1, 23, 59, 59), id=1, city="Late"),
            make_page((1, 23, 59, 59, 1), id=1, city="Now"),
            make_page((2,), id=2, city="Now"),
        ],
        property_requests=[*requests, {"customer_id": 1}],
    )
    report_df = facts_by_home_city_at_the_time(spark, source, tmp_path)
    facts_df = Warehouse.at(spark, tmp_path).table("requests_by_home_city").read()
    cities = [row.city for row in facts_df.orderBy("request_id").collect()]
    assert cities == ["First", None, "Stored", "Late", "Now", None, "Now", None]
    assert_same_rows(
        collect_rows(report_df.drop("avg_budget")),
        [
            ("First", 1, 1),
            ("Stored", 1, 1),
            ("Late", 1, 1),
            ("Now", 2, 0),
            (None, 3, 0),
        ],
    )


def test_funnel_counts_stages_in_order_within_a_session(spark, make_source):
    events = records(
        "user_id timestamp action",
        ("all", "2025-01-01T23:50:00", "search"),
        ("all", "2025-01-02T00:20:00", "open_listing"),
        ("all", "2025-01-02T00:50:00", "login"),
        ("all", "2025-01-02T01:00:00", "save_listing"),
        ("all", "2025-01-02T01:00:00", "ask_agent"),
        ("wrong order", "2025-01-02T10:00:00", "open_listing"),
        ("wrong order", "2025-01-02T10:00:00", "search"),
        ("wrong order", "2025-01-02T10:01:00", "save_listing"),
        ("pause", "2025-01-03T10:00:00", "search"),
        ("pause", "2025-01-03T10:30:01", "open_listing"),
        ("pause", "2025-01-03 10:15:00", "open_listing"),
        (None, "2025-01-04T10:00:00", "search"),
    )
    assert sorted(
        collect_rows(site_visit_funnel(spark, make_source(site_activity_logs=events)))
    ) == [
        (date(2025, 1, 1), 1, 1, 1, 1, 1),
        (date(2025, 1, 2), 1, 1, 0, 0, 0),
        (date(2025, 1, 3), 2, 1, 0, 0, 0),
    ]
