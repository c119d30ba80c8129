"""Tests for jobs that ingest gateway pages and JSON dumps, using synthetic malformed pages."""

import re
from datetime import date
from decimal import Decimal

import pytest

from estate_analytics.catalog import read_output
from estate_analytics.plans import dumps, federated, gateway_ingest, gateway_upserts
from estate_analytics.sinks.warehouse import Warehouse
from tests.helpers import (
    Stopped,
    assert_same_rows,
    read_exported_documents,
    make_landed_file,
    collect_rows,
    fail_before_write,
)


def read_stored_rows(spark, output_path, table_name, *columns):
    return collect_rows(
        Warehouse.at(spark, output_path).table(table_name).read(), *columns
    )


def test_ingest_keeps_latest_record_and_quarantines_invalid_input(
    spark, make_source, tmp_path
):
    pages = [
        ([{"id": 1, "rating": 1}, {"id": "01", "comments": "latest"}], 5),
        ([{"id": 1, "rating": 2}, {"id": 2, "rating": 2}, {"id": "x", "ratng": 3}], 4),
        ([{"id": 2, "rating": 9}], 4),
        ('[{"id": 3}, {"id"', 9),
        (None, 9),
        ([], 9),
    ]
    source = make_source(
        landed_files=[
            make_landed_file("gateway", "request_feedback", *p) for p in pages
        ]
    )
    for _ in range(2):
        gateway_ingest.gateway_feedback_ingest(spark, source, tmp_path)
    assert_same_rows(
        read_stored_rows(
            spark, tmp_path, "request_feedback", "id", "rating", "comments"
        ),
        [(1, None, "latest"), (2, 9, None)],
    )
    assert_same_rows(
        read_stored_rows(spark, tmp_path, "request_feedback_gateway_quarantine"),
        [
            (2, 3, "no_key", '{"id":"x","ratng":3}'),
            (4, None, "invalid_body", None),
            (5, None, "missing_body", None),
        ],
    )


def test_upserts_accumulate_and_ignore_replayed_pages(spark, make_source, tmp_path):
    def upsert(page, hour):
        source = make_source(
            customers=[{"city": "Arn"}, {"city": "Bex"}, {}, {}],
            landed_files=[make_landed_file("gateway", "customers", page, hour)],
        )
        merged_df = gateway_upserts.gateway_customers_upsert(spark, source, tmp_path)
        return collect_rows(merged_df.orderBy("id"), "city", "outcome")

    unchanged = (None, "unchanged")
    first_page = [
        {"id": 1, "city": "arn"},
        {"id": 2},
        {"id": 3},
        {"id": 5, "city": "Cy"},
    ]
    updates = [("arn", "updated"), (None, "updated")]
    assert upsert(first_page, 1) == [*updates, unchanged, unchanged, ("Cy", "inserted")]
    after_first_run = read_stored_rows(spark, tmp_path, "customers")
    assert upsert(first_page, 1) == [*updates, unchanged, unchanged, ("Cy", "inserted")]
    assert read_stored_rows(spark, tmp_path, "customers") == after_first_run

    expected_after_revert = [
        ("Arn", "unchanged"),
        updates[1],
        unchanged,
        unchanged,
        (None, "inserted"),
    ]
    assert upsert([{"id": 5}, {"id": 1, "city": "Arn"}], 2) == expected_after_revert
    assert upsert(first_page, 1) == expected_after_revert
    warehouse = Warehouse.at(spark, tmp_path)
    table = warehouse.table("customers")
    assert [table.read_versions([version]).count() for version in table.versions()] == [
        5,
        2,
    ]
    current_df = read_output(warehouse, "customers").orderBy("id")
    assert collect_rows(current_df, "city") == [
        (city,) for city, _ in expected_after_revert
    ]


@pytest.mark.parametrize("stopped_at", ["property_requests", "request_changes"])
def test_restart_logs_each_request_change_exactly_once(
    spark, make_source, tmp_path, stopped_at
):
    page = [{"request_id": key, "request_status": "Closed"} for key in (1, 2, 3)]
    source = make_source(
        property_requests=[{"request_status": "Active"}, {"request_status": "Closed"}],
        landed_files=[make_landed_file("gateway", "property_requests", page)],
    )
    with fail_before_write(stopped_at), pytest.raises(Stopped):
        gateway_upserts.gateway_requests_upsert(spark, source, tmp_path)
    change_log_df = gateway_upserts.gateway_requests_upsert(spark, source, tmp_path)
    assert_same_rows(
        collect_rows(change_log_df, "request_id", "outcome", "previous_status"),
        [(1, "updated", "Active"), (3, "inserted", None)],
    )
    assert (
        read_stored_rows(spark, tmp_path, "property_requests", "request_status")
        == [("Closed",)] * 3
    )


def test_rollup_filters_on_raw_format_of_latest_budget(spark, make_source):
    budgets = ["100", '"50.005"', "-0", "-0.001", "1e2", '" 7"', "null", "10000000000"]
    requests = [
        f'{{"request_id": {key}, "customer_id": 1, "max_budget": {budget}}}'
        for key, budget in [(2, "900"), *enumerate(budgets)]
    ]
    source = make_source(
        landed_files=[
            make_landed_file(
                "gateway", "customers", [{"id": 1, "country": "Nord", "city": "Arn"}]
            ),
            make_landed_file("gateway", "property_requests", f"[{','.join(requests)}]"),
        ]
    )
    groups = [("Nord", "Arn"), ("Nord", None), (None, None)]
    assert_same_rows(
        collect_rows(federated.federated_request_rollup(spark, source)),
        [(*group, 2, Decimal("75.01")) for group in groups],
    )


@pytest.fixture
def dump_source(make_source):
    price_increase = {
        "previous_price": 1,
        "new_price": "3.50",
        "modification_date": "2025-01-02",
    }
    price_drop = {"previous_price": 5, "new_price": 4, "property_id": "u-1"}
    return make_source(
        landed_files=[
            make_landed_file(
                "dump",
                "property_history",
                [price_increase, price_increase],
                file_id=2**40,
            ),
            make_landed_file(
                "dump", "property_history", '[{"new_price": 1},', file_id=7
            ),
            make_landed_file("dump", "market_insights", [{"city": "Arn"}], file_id=8),
            make_landed_file(
                "dump",
                "property_history",
                [{"new_price": "ask"}, price_drop],
                file_id=-3,
            ),
        ]
    )


def test_dump_load_assigns_consecutive_row_numbers_and_deterministic_ids(
    spark, dump_source, tmp_path
):
    first_run_rows = collect_rows(
        dumps.collection_dump_load(spark, dump_source, tmp_path)
    )
    assert_same_rows(
        collect_rows(dumps.collection_dump_load(spark, dump_source, tmp_path)),
        first_run_rows,
    )
    assert (
        len(
            {row[-1] for row in first_run_rows if re.fullmatch("[0-9a-f]{24}", row[-1])}
        )
        == 5
    )
    price_increase = (Decimal("3.50"), date(2025, 1, 2))
    assert_same_rows(
        read_stored_rows(
            spark,
            tmp_path,
            "property_history",
            "oracle_id",
            "new_price",
            "modification_date",
        ),
        [(1, None, None), (2, 4, None), (3, *price_increase), (4, *price_increase)],
    )
    assert read_stored_rows(
        spark, tmp_path, "market_insights", "oracle_id", "city"
    ) == [(1, "Arn")]
    assert read_stored_rows(spark, tmp_path, "dumps_quarantine") == [
        ("property_history", 7, "invalid_body")
    ]


def test_top_increases_are_exported_in_descending_order(spark, dump_source, tmp_path):
    dumps.price_dump_top_increases(spark, dump_source, tmp_path)
    exported = read_exported_documents(tmp_path, "top_price_increases")
    assert [(doc["oracle_id"], doc["diff"]) for doc in exported] == [
        (3, 2.5),
        (4, 2.5),
        (2, -1),
    ]
    assert len({doc["_id"]["$oid"] for doc in exported}) == 3
