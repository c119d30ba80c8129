"""Tests that syncing the request summary from full table snapshots matches a full rebuild."""

from datetime import datetime
from random import Random

import pytest

from estate_analytics.catalog import read_output
from estate_analytics.entities import CUSTOMERS, REQUESTS
from estate_analytics.plans.summary_refresh import UnsafeSyncError
from estate_analytics.plans.summary_refresh import (
    request_summary_incremental_refresh as refresh,
)
from estate_analytics.plans.summary_refresh import request_summary_sync as sync
from estate_analytics.plans.summary_refresh_sql import request_summary_sql
from estate_analytics.sinks.warehouse import Warehouse
from tests.helpers import (
    Stopped,
    simulate_large_data,
    assert_matches_sql,
    assert_same_rows,
    make_landed_file,
    records,
    collect_rows,
    fail_after_write,
    fail_before_write,
)

HOMES = "id country city"
BUDGETS = "request_id customer_id max_budget"


def make_request_page(day, *requests):
    body = records(BUDGETS, *requests)
    fetched_at = datetime(2025, 7, day)
    return make_landed_file("gateway", REQUESTS.name, body, fetched_at=fetched_at)


def cities(history_df, delivery):
    cities_df = history_df.filter(f"delivery = {delivery} AND level = 'city'")
    return sorted(collect_rows(cities_df, "city", "total_requests", "avg_max_budget"))


@pytest.fixture
def store(make_source):
    return lambda customers, requests: make_source(
        customers=records(HOMES, *customers),
        property_requests=records(BUDGETS, *requests),
    )


def test_sync_retracts_deleted_rows_and_restores_reinserted_customer(
    spark, store, tmp_path
):
    customers = [(1, "N", "Arn"), (2, "S", "Bex")]
    requests = [(1, 1, 30), (3, 2, 50), (4, 1, 60)]
    sync(spark, store(customers, [(1, 1, 10), (2, 1, 20), (3, 2, 50)]), tmp_path)
    sync(spark, store(customers[:1], requests), tmp_path)

    warehouse = Warehouse.at(spark, tmp_path)
    corrections_df = read_output(
        warehouse, "request_summary_property_requests_corrections"
    )
    assert_same_rows(
        collect_rows(corrections_df, "request_id", "max_budget", "outcome"),
        [(1, 30, "changed"), (2, 20, "removed"), (4, 60, "added")],
    )
    assert collect_rows(read_output(warehouse, CUSTOMERS.name), "id") == [(1,)]
    assert_same_rows(
        collect_rows(read_output(warehouse, REQUESTS.name), *BUDGETS.split()), requests
    )

    history_df = sync(spark, store([customers[0], (2, "S", "Cor")], requests), tmp_path)
    assert cities(history_df, 0) == [("Arn", 2, 15), ("Bex", 1, 50)]
    assert cities(history_df, 1) == [("Arn", 2, 45)]
    assert cities(history_df, 2) == [("Arn", 2, 45), ("Cor", 1, 50)]


def test_only_pages_newer_than_snapshot_are_applied(
    spark, store, make_source, tmp_path
):
    customers = [(1, "N", "Arn")]
    sync(spark, store(customers, [(1, 1, 10), (2, 1, 20)]), tmp_path)
    refresh(
        spark,
        make_source(landed_files=[make_request_page(5, (1, 1, 40), (3, 1, 60))]),
        tmp_path,
    )
    sync(spark, store(customers, [(1, 1, 15)]), tmp_path, as_of="2025-07-03")
    history_df = refresh(
        spark, make_source(landed_files=[make_request_page(3, (2, 1, 25))]), tmp_path
    )
    assert cities(history_df, 1) == [("Arn", 3, 40)]
    assert cities(history_df, 2) == cities(history_df, 3) == [("Arn", 2, 50)]


def test_unsafe_sync_is_rejected_without_writing(spark, store, make_source, tmp_path):
    customers = [(1, "N", "Arn")]
    snapshot = store(customers, [(1, 1, 10), (2, 1, 20)])
    sync(spark, snapshot, tmp_path, as_of=datetime(2025, 7, 2))
    with pytest.raises(
        UnsafeSyncError, match="property_requests would lose 2 of 2 rows"
    ):
        sync(spark, store([(1, "S", "Bex")], []), tmp_path)
    with pytest.raises(UnsafeSyncError, match="older than"):
        sync(spark, snapshot, tmp_path, as_of="2025-07-01T23:59:59")
    with fail_after_write("request_summary_files"), pytest.raises(Stopped):
        refresh(
            spark,
            make_source(landed_files=[make_request_page(3, (3, 1, 30))]),
            tmp_path,
        )
    with pytest.raises(UnsafeSyncError, match="delivery 1 is unfinished"):
        sync(spark, snapshot, tmp_path)

    warehouse = Warehouse.at(spark, tmp_path)
    assert {
        warehouse.table(name).next_number() for name in warehouse.table_names()
    } == {1}
    assert not any(name.endswith("_corrections") for name in warehouse.table_names())


def test_interrupted_sync_completes_exactly_once_without_source(
    spark, store, make_source, tmp_path
):
    session = simulate_large_data(spark, partitions=2)
    rng = Random(6)

    def random_snapshot():
        locations = [("N", "Arn"), ("N", "Bex"), ("S", None), (None, None)]
        customer_ids = [None, *range(22), *[3] * 11]
        budgets = [None, -1, 0, 7, 100]
        customers = [(n, *rng.choice(locations)) for n in rng.sample(range(20), 16)]
        request_ids = rng.sample(range(90), 70)
        return store(
            customers,
            [(n, rng.choice(customer_ids), rng.choice(budgets)) for n in request_ids],
        )

    new_snapshot = random_snapshot()
    empty_source = make_source(landed_files=[])
    sync(session, random_snapshot(), tmp_path)
    with fail_after_write("request_summary"), pytest.raises(Stopped):
        sync(session, new_snapshot, tmp_path)
    with fail_before_write("customers"), pytest.raises(Stopped):
        refresh(session, empty_source, tmp_path)
    history_df = refresh(session, empty_source, tmp_path).filter("delivery > 0")
    assert_matches_sql(
        history_df, new_snapshot, request_summary_sql(1, CUSTOMERS.name, REQUESTS.name)
    )
    for entity in (CUSTOMERS, REQUESTS):
        stored_df = read_output(Warehouse.at(session, tmp_path), entity.name)
        assert_matches_sql(stored_df, new_snapshot, f"from {entity.name}")
