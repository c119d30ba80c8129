"""Tests for customer history, month-end prices, link backfill, duplicate imports and spelling variants."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estate_analytics.entities import ACTIVITY, FEEDBACK, PRICE_HISTORY, REVIEWS
from estate_analytics.plans.asking_prices import month_end_asking_prices
from estate_analytics.plans.customer_history import dim_customers_history
from estate_analytics.plans.link_backfill import document_link_backfill
from estate_analytics.plans.spellings import spelling_variants
from estate_analytics.reports import audits
from estate_analytics.reports.audits import double_import_audit
from estate_analytics.sinks.warehouse import Warehouse
from estate_analytics.sources.tables import read_table, override_tables
from tests.helpers import (
    simulate_large_data,
    assert_same_rows,
    make_landed_file,
    largest_partition_share,
    plan_of,
    records,
    collect_rows,
)


def test_customer_history_drops_only_consecutive_duplicates(
    spark, make_source, tmp_path
):
    pages = [
        ([{"id": 1, "city": "Arn"}], 1),
        ([{"id": 1, "city": "Arn"}, {"id": 3}], 4),
        ([{"id": 1, "city": "Cy"}], 2),
        ([{"id": 1, "city": "Dor"}, {"id": 1, "city": "Bex"}, {"city": "keyless"}], 2),
        ([{"id": 1, "city": "Bex"}], 3),
    ]
    source = make_source(
        customers=[{"city": "Arn"}, {}],
        landed_files=[make_landed_file("gateway", "customers", *p) for p in pages],
    )
    two_am = datetime(2025, 7, 1, 2)
    four_am = datetime(2025, 7, 1, 4)
    for _ in range(2):
        history_df = dim_customers_history(spark, source, tmp_path)
        assert sorted(
            collect_rows(
                history_df, "customer_id", "version", "city", "valid_from", "valid_to"
            )
        ) == [
            (1, 1, "Arn", None, two_am),
            (1, 2, "Bex", two_am, four_am),
            (1, 3, "Arn", four_am, None),
            (2, 1, None, None, None),
            (3, 1, None, four_am, None),
        ]
    quarantine_df = (
        Warehouse.at(spark, tmp_path).table("customers_gateway_quarantine").read()
    )
    assert collect_rows(quarantine_df, "file_id", "position") == [(4, 3)]


def test_month_end_prices_forward_fill_and_backfill_before_first_change(
    spark, make_source, tmp_path
):
    source = make_source(
        real_estate=records(
            "city_id price listed_date",
            (1, 999, date(2025, 4, 30)),
            (1, Decimal("0.01"), date(2025, 5, 1)),
            (None, 999, date(2025, 6, 30)),
            (1, 999, date(2025, 7, 1)),
            (1, 999, None),
        ),
        property_history=records(
            "oracle_id previous_price new_price modification_date",
            (1, 100, 90, "2025-05-31"),
            (1, 90, 80, "2025-05-31"),
            (1, 80, 70, "2025-07-01"),
            (2, None, 5, "2025-05-02"),
            (3, 7, 0, "2024-01-01"),
        ),
    )
    assert_same_rows(
        collect_rows(month_end_asking_prices(spark, source, tmp_path)),
        [
            (1, date(2025, 4, 30), 1, 100, 0),
            (1, date(2025, 5, 31), 2, Decimal("40.01"), 1),
            (1, date(2025, 6, 30), 2, Decimal("40.01"), 0),
            (None, date(2025, 6, 30), 1, None, 0),
        ],
    )
    assert (
        Warehouse.at(spark, tmp_path).table("listing_month_prices").read().count() == 6
    )


def test_link_backfill_is_idempotent_and_fills_only_unambiguous_matches(
    spark, make_source, tmp_path
):
    event = ("e", "u", None)
    source = make_source(
        real_estate=[{}, {}],
        customers=[{"id": 5}],
        property_history=records(
            "mongo_id property_id oracle_id",
            *[
                ("a", "u", 1),
                ("b", "u", 99),
                ("c", "v", 1),
                ("d", "v", None),
                ("e", "", 1),
            ],
        ),
        property_reviews=records(
            "mongo_id property_id oracle_id",
            ("a", "u", None),
            ("b", "v", 2),
            ("c", "", None),
        ),
        site_activity_logs=records(
            "mongo_id user_id oracle_id", event, event, ("f", "u", 5), ("g", None, None)
        ),
    )
    unresolved = [
        ("property_history", "d", "ambiguous", None),
        ("property_reviews", "c", "unmatched", None),
        ("site_activity_logs", "g", "unmatched", None),
    ]
    assert_same_rows(
        collect_rows(document_link_backfill(spark, source, tmp_path)),
        [
            ("property_reviews", "a", "linked", 1),
            ("site_activity_logs", "e", "linked", 5),
            *unresolved,
        ],
    )
    warehouse = Warehouse.at(spark, tmp_path)
    assert_same_rows(
        collect_rows(read_table(spark, warehouse, ACTIVITY), "oracle_id"),
        [(5,)] * 3 + [(None,)],
    )
    assert (
        read_table(spark, warehouse, PRICE_HISTORY).filter("oracle_id = 99").count()
        == 1
    )
    backfilled_source = override_tables(
        source, {e.name: warehouse for e in (PRICE_HISTORY, REVIEWS, ACTIVITY)}
    )
    assert_same_rows(
        collect_rows(document_link_backfill(spark, backfilled_source)), unresolved
    )


def test_duplicate_imports_reference_lowest_id(spark, make_source, empty_folder):
    tables = {
        "request_feedback": records(
            "id comments", (10, None), (9, None), (100, None), (1, "")
        ),
        "site_activity_logs": records(
            "mongo_id action",
            *[("9", "login")] * 2,
            ("10", "login"),
            *[("x", "Login")] * 2,
        ),
    }
    source = override_tables(empty_folder, dict.fromkeys(tables, make_source(**tables)))
    assert sorted(collect_rows(double_import_audit(spark, source))) == [
        ("request_feedback", "10", "9", 3),
        ("request_feedback", "100", "9", 3),
        ("site_activity_logs", "9", "10", 2),
    ]


def test_duplicate_import_audit_scans_and_shuffles_each_table_once(
    spark, sample_folder
):
    plan = plan_of(double_import_audit(simulate_large_data(spark), sample_folder))
    assert plan.count("FileScan") == plan.count("Exchange") == 6


@pytest.mark.parametrize("all_hot", [False, True])
def test_duplicate_import_audit_handles_null_and_duplicate_ids(
    spark, make_source, empty_folder, monkeypatch, all_hot
):
    def collect_all_key_hashes(df, keys):
        return [key_hash for (key_hash,) in collect_rows(df, F.xxhash64(*keys))]

    if all_hot:
        monkeypatch.setattr(audits, "hot_keys", collect_all_key_hashes)
    feedback_rows = [
        (1, None),
        (1, None),
        (2, None),
        (2, None),
        (None, None),
        (3, ""),
        (3, ""),
    ]
    activity_rows = [(key, None, "x") for key in ("a", "a", "b", "b", None, None)] + [
        ("a", "x", None)
    ]
    tables = {
        FEEDBACK.name: records("id comments", *feedback_rows),
        ACTIVITY.name: records("mongo_id user_id action", *activity_rows),
    }
    source = override_tables(empty_folder, dict.fromkeys(tables, make_source(**tables)))
    assert sorted(collect_rows(double_import_audit(spark, source))) == [
        *[(FEEDBACK.name, "2", "1", 5)] * 2,
        (ACTIVITY.name, "b", "a", 3),
    ]


@pytest.mark.parametrize("entity", [REVIEWS, ACTIVITY], ids=lambda entity: entity.name)
def test_skewed_duplicate_group_is_spread_across_partitions(
    spark, empty_folder, entity
):
    session = simulate_large_data(spark)
    row_id = F.col("id")
    columns = {"mongo_id": row_id, "oracle_id": F.when(row_id % 3 > 0, row_id)}
    skewed_df = (
        session.range(12_000, numPartitions=3).withColumns(columns).to(entity.schema)
    )
    duplicates_df = double_import_audit(
        session, override_tables(empty_folder, {entity.name: skewed_df})
    )
    assert collect_rows(duplicates_df.groupBy("original_id", "group_size").count()) == [
        ("0", 4_000, 3_999)
    ]
    assert largest_partition_share(duplicates_df) < 0.2


def test_spelling_variants_normalize_case_whitespace_and_unicode(spark, make_source):
    composed = "Ké Sur"
    decomposed = "KÉ SUR"
    padded = " ké\t sur\n"
    source = make_source(
        customers=[
            {"city": city} for city in (composed, padded, "Ke Sur", "", "\x1f", None)
        ],
        cities=[{"city_name": decomposed}, {"city_name": " "}],
        market_insights=[{"city": composed}],
        property_types=[{"type_name": "active"}],
        property_requests=[{"request_status": "Active"}],
    )
    assert_same_rows(
        collect_rows(spelling_variants(spark, source)),
        [
            ("city", composed, "ké sur", 2, composed),
            ("city", decomposed, "ké sur", 1, composed),
            ("city", padded, "ké sur", 1, composed),
            ("city", "", "", 1, ""),
            ("city", " ", "", 1, ""),
        ],
    )
