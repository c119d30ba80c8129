"""Tests that incrementally refreshing the request summary matches a full rebuild."""

from datetime import datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from estate_analytics.entities import CUSTOMERS, REQUESTS
from estate_analytics.plans.gateway_upserts import gateway_customers_upsert
from estate_analytics.plans.summary_refresh import (
    request_summary_incremental_refresh as refresh,
)
from estate_analytics.plans.summary_refresh_sql import (
    REQUEST_SUMMARY_INCREMENTAL_REFRESH,
)
from estate_analytics.reports.olap import olap_request_summary_view
from estate_analytics.sinks.keyed import KeyedTable
from estate_analytics.sinks.warehouse import Warehouse
from estate_analytics.sources.tables import override_tables
from tests.helpers import (
    Stopped,
    simulate_large_data,
    assert_matches_sql,
    assert_same_rows,
    make_landed_file,
    records,
    collect_rows,
    count_scanned_rows,
    fail_after_write,
    fail_before_write,
)

HOMES = "id country city"
BUDGETS = "request_id customer_id max_budget"


def page(entity, day, body):
    return make_landed_file(
        "gateway", entity.name, body, fetched_at=datetime(2025, 7, day)
    )


def test_refresh_handles_relocations_late_customers_and_empty_groups(
    spark, make_source, tmp_path
):
    tables = {
        "customers": records(HOMES, (1, "N", "Arn")),
        "property_requests": records(
            BUDGETS, (1, 1, 10), (2, 1, 20), (3, 2, 50), (4, 1, -1)
        ),
    }
    pages = [
        page(
            CUSTOMERS,
            2,
            records(HOMES, (1, "S", "Bex"), (2, None, None), (None, "X", "X")),
        ),
        page(REQUESTS, 2, records(BUDGETS, (2, 2, "0.01"))),
        page(REQUESTS, 3, "cut off"),
    ]
    source = make_source(**tables, landed_files=pages)
    updated_rows = [
        ("city", "S", "Bex", 1, 10),
        ("country", "S", None, 1, 10),
        ("city", None, None, 2, Decimal("25.01")),
        ("country", None, None, 2, Decimal("25.01")),
        ("all", None, None, 3, 20),
    ]
    expected = [
        (0, "city", "N", "Arn", 2, 15),
        (0, "country", "N", None, 2, 15),
        (0, "all", None, None, 2, 15),
        *((delivery, *row) for delivery in (1, 2) for row in updated_rows),
    ]
    for _ in range(2):
        assert_same_rows(collect_rows(refresh(spark, source, tmp_path)), expected)
    quarantine_df = (
        Warehouse.at(spark, tmp_path).table("request_summary_quarantine").read()
    )
    assert sorted(collect_rows(quarantine_df, "reason")) == [
        ("invalid_body",),
        ("no_key",),
    ]

    stale_source = make_source(
        landed_files=[page(CUSTOMERS, 1, records(HOMES, (1, "N", "Arn")))]
    )
    result_df = refresh(spark, stale_source, tmp_path)
    assert_same_rows(
        collect_rows(result_df), [*expected, *((3, *row) for row in updated_rows)]
    )


def test_delivery_is_applied_exactly_once_after_failures_between_writes(
    spark, make_source, tmp_path
):
    rng = Random(4)

    def random_customers():
        locations = [("N", "Arn"), ("N", "Bex"), ("S", None), (None, None)]
        return records(
            HOMES, *((n, *rng.choice(locations)) for n in rng.sample(range(20), 12))
        )

    def random_requests():
        request_ids = rng.sample(range(90), 50)
        budgets = [None, -1, 0, 7, 100]
        return records(
            BUDGETS, *((n, rng.randrange(22), rng.choice(budgets)) for n in request_ids)
        )

    pages = [
        page(CUSTOMERS, 1, random_customers()),
        page(REQUESTS, 1, random_requests()),
    ]
    source = make_source(
        customers=random_customers(),
        property_requests=random_requests(),
        landed_files=pages,
    )
    refresh(
        spark,
        override_tables(source, {"landed_files": make_source(landed_files=[])}),
        tmp_path,
    )
    for injected_failure in (
        fail_after_write("request_summary"),
        fail_after_write("request_summary_by_customer"),
        fail_before_write("customers"),
    ):
        with injected_failure, pytest.raises(Stopped):
            refresh(spark, source, tmp_path)
    with pytest.raises(LookupError, match="unfinished delivery 1"):
        refresh(spark, make_source(landed_files=pages[:1]), tmp_path)
    result_df = refresh(spark, source, tmp_path)
    assert_matches_sql(result_df, source, REQUEST_SUMMARY_INCREMENTAL_REFRESH)

    next_pages = [
        page(CUSTOMERS, 2, random_customers()),
        page(REQUESTS, 2, random_requests()),
    ]
    result_df = refresh(spark, make_source(landed_files=next_pages), tmp_path).filter(
        "delivery = 2"
    )
    rebuilt_df = olap_request_summary_view(spark, Warehouse.at(spark, tmp_path))
    assert_same_rows(
        collect_rows(result_df.drop("delivery", "level")), collect_rows(rebuilt_df)
    )


def test_relocating_hot_key_customer_does_not_scan_their_requests(
    spark, make_source, tmp_path, monkeypatch
):
    def spy_read_touched(*args):
        touched_df = original_read(*args)
        touched_df.collect()
        scanned_row_counts.append(count_scanned_rows(touched_df))
        return touched_df

    session = simulate_large_data(spark)
    scanned_row_counts = []
    original_read = KeyedTable.read_touched
    base_df = session.range(60_000).withColumns(
        {"city": F.lit("Arn"), "max_budget": F.lit(1)}
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    requests_df = base_df.withColumns(
        {"request_id": F.col("id"), "customer_id": skewed_key}
    )
    source = {
        "customers": base_df.to(CUSTOMERS.schema),
        "property_requests": requests_df.to(REQUESTS.schema),
        "landed_files": make_source(
            landed_files=[page(CUSTOMERS, 1, [{"id": 0, "city": "Bex"}])]
        ),
    }
    monkeypatch.setattr(KeyedTable, "read_touched", spy_read_touched)
    cities_df = refresh(session, source, tmp_path).filter(
        "delivery = 1 AND level = 'city'"
    )
    assert dict(collect_rows(cities_df, "city", "total_requests")) == {
        "Arn": 40_000,
        "Bex": 20_000,
    }
    assert max(scanned_row_counts) < 6_000


def test_refresh_rejects_tables_owned_by_another_job(spark, empty_folder, tmp_path):
    gateway_customers_upsert(spark, empty_folder, tmp_path)
    with pytest.raises(FileExistsError):
        refresh(spark, empty_folder, tmp_path)
