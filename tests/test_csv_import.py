"""Tests for CSV import and validation, using synthetic invalid records."""

import pytest

from estate_analytics.entities import DEMAND_STORE
from estate_analytics.plans.csv_import import demand_store_rebuild
from estate_analytics.plans.rules import constraint_violations
from estate_analytics.sinks.warehouse import Warehouse
from estate_analytics.sources.csv_records_sql import RECORDS
from tests.helpers import (
    Stopped,
    assert_same_rows,
    make_landed_file,
    collect_rows,
    run_sql,
    fail_before_write,
)

CUSTOMER_FILE = """header
1,🏠🏠🏠🏠🏠🏠🏠🏠🏠🏠,,,,2025-01-01,,Arn
2,,twin,,,,,
02,,other twin,,,,,
3,12345678901,,,,2025-02-30,,
3,,sound,,,,,Bex
4,12345678901,,,,,,
,,keyless,,,,,
5,short
"""
REQUEST_FILE = """header
10,1,,,-5,,,
11,2,,,,,,
12,,,,,,,
13,5,,,,,,
14,1,,,1e5,,,
"""
FEEDBACK_FILE = """header
20,10,,5,"two\r\nlines, ""quoted"" \\"
"20","10","","5","two\r\nlines, ""quoted"" \\"
21,10,,6,
22,11,,,
"""


@pytest.fixture
def source(make_source):
    return make_source(
        landed_files=[
            make_landed_file("csv", "customers", CUSTOMER_FILE),
            make_landed_file("csv", "property_requests", REQUEST_FILE),
            make_landed_file("csv", "request_feedback", FEEDBACK_FILE),
            make_landed_file("csv", "customers", CUSTOMER_FILE.replace("\n", "\r\n")),
        ]
    )


def assert_rebuilt(warehouse):
    def read_loaded(table_name, *columns):
        return sorted(collect_rows(warehouse.table(table_name).read(), *columns))

    def read_quarantined(table_name):
        rows = warehouse.table(f"{table_name}_csv_quarantine").read().collect()
        return sorted((row.file_id, row.fields[0] or "", row.reason) for row in rows)

    assert read_loaded("customers", "id") == [(1,), (3,)]
    assert read_loaded("property_requests", "request_id", "max_budget") == [
        (10, -5),
        (12, None),
    ]
    assert read_loaded("request_feedback", "id", "comments") == [
        (20, 'two\r\nlines, "quoted" \\')
    ]
    assert read_quarantined("customers") == [
        (1, "", "null_key"),
        (1, "02", "duplicate_key"),
        (1, "2", "duplicate_key"),
        (1, "3", "bad_value"),
        (1, "4", "too_long"),
        (1, "5", "field_count"),
    ]
    assert read_quarantined("property_requests") == [
        (2, "11", "foreign_key"),
        (2, "13", "foreign_key"),
        (2, "14", "bad_value"),
    ]
    assert read_quarantined("request_feedback") == [
        (3, "21", "rating_range"),
        (3, "22", "foreign_key"),
    ]
    assert read_loaded("import_report") == [
        ("customers", 2, 6),
        ("property_requests", 2, 3),
        ("request_feedback", 1, 2),
    ]


def test_rebuild_loads_valid_records_and_quarantines_invalid_ones(
    spark, source, tmp_path
):
    cube_df = demand_store_rebuild(spark, source, tmp_path)
    assert_rebuilt(Warehouse.at(spark, tmp_path))
    expected = [(city, rating, 1, 5) for city in ("Arn", None) for rating in (5, None)]
    assert_same_rows(collect_rows(cube_df), expected)
    assert_same_rows(
        collect_rows(spark.sql("SELECT * FROM view_cube_city_rating")), expected
    )


def test_rebuild_produces_same_tables_after_restart(spark, source, tmp_path):
    with fail_before_write("property_requests"), pytest.raises(Stopped):
        demand_store_rebuild(spark, source, tmp_path)
    demand_store_rebuild(spark, source, tmp_path)
    assert_rebuilt(Warehouse.at(spark, tmp_path))


def test_every_distinct_record_is_loaded_or_rejected(spark, odd_folder, tmp_path):
    demand_store_rebuild(spark, odd_folder, tmp_path)
    report_df = Warehouse.at(spark, tmp_path).table("import_report").read()
    _, distinct_counts = run_sql(
        odd_folder, f"select entity, count() from {RECORDS} group by all"
    )
    assert len(distinct_counts) == len(DEMAND_STORE)
    assert_same_rows(
        collect_rows(report_df.selectExpr("table_name", "loaded + rejected")),
        distinct_counts,
    )


def test_constraint_check_reports_all_violations_and_allows_references_to_invalid_parents(
    spark, source
):
    assert_same_rows(
        collect_rows(constraint_violations(spark, source)),
        [
            ("customers", "null_key", None, 1),
            ("customers", "duplicate_key", "2", 1),
            ("customers", "duplicate_key", "02", 1),
            ("customers", "duplicate_key", "3", 2),
            ("customers", "bad_value", "3", 1),
            ("customers", "too_long", "3", 1),
            ("customers", "too_long", "4", 1),
            ("customers", "field_count", "5", 1),
            ("property_requests", "foreign_key", "13", 1),
            ("property_requests", "bad_value", "14", 1),
            ("request_feedback", "rating_range", "21", 1),
        ],
    )
