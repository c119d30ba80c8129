"""Test the physical plan properties that affect performance on large tables."""

import re

import pytest

from estate_analytics import catalog
from estate_analytics.entities import CUSTOMERS, DEMAND_STORE
from estate_analytics.operators import joins
from estate_analytics.plans.gateway_upserts import gateway_customers_upsert
from estate_analytics.reports import (
    consolidation,
    demand,
    documents,
    estimates,
    market,
    olap,
    source_views,
)
from estate_analytics.sinks.warehouse import Table
from estate_analytics.sources.tables import read_table, override_tables
from tests.helpers import plan_of


@pytest.fixture(scope="module")
def large_session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize("name", catalog.get_all_reports())
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    large_session, sample_folder, name
):
    plan = plan_of(catalog.get_all_reports()[name](large_session, sample_folder))
    assert not re.findall("Broadcast|CartesianProduct|Python|Pandas|ExistingRDD", plan)


def test_filters_and_projections_are_pushed_down(large_session, sample_folder):
    plan = plan_of(olap.olap_request_summary_view(large_session, sample_folder))
    assert "GreaterThanOrEqual(max_budget,0.00)" in plan
    assert "ReadSchema: struct<customer_id:bigint,max_budget:decimal(12,2)>" in plan
    assert "ReadSchema: struct<id:bigint,country:string,city:string>" in plan

    plan = plan_of(demand.v_recent_feedback(large_session, sample_folder))
    assert "GreaterThanOrEqual(feedback_date,2025-06-10)" in plan


def test_top_n_avoids_global_sort(large_session, sample_folder):
    plan = plan_of(documents.recent_price_changes(large_session, sample_folder))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_pages_are_parsed_once(large_session, sample_folder):
    plan = plan_of(source_views.customers_on_pages(large_session, sample_folder))
    assert plan.count("from_json(") == 1
    assert "EqualTo(entity,customers)" in plan


def test_last_actions_pushes_down_timestamp_filter(large_session, sample_folder):
    plan = plan_of(documents.last_actions(large_session, sample_folder))
    assert "GreaterThanOrEqual(timestamp," in plan


def test_listing_matches_apply_window_group_limit_before_shuffle(
    large_session, sample_folder
):
    plan = plan_of(market.request_listing_matches(large_session, sample_folder))
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan)


def test_heavy_hitter_addresses_and_total_reuse_exchange(large_session, sample_folder):
    heavy_hitters_df = estimates.approx_heavy_addresses(large_session, sample_folder)
    heavy_hitters_df.collect()
    assert "ReusedExchange" in plan_of(heavy_hitters_df)


def test_small_upsert_does_not_shuffle_large_table(spark, sample_folder, monkeypatch):
    plans = []
    monkeypatch.setattr(
        Table, "append", lambda table, df, *_: plans.append(plan_of(df))
    )
    large_df = spark.range(10**12).to(CUSTOMERS.schema)
    gateway_customers_upsert(
        spark, override_tables(sample_folder, {CUSTOMERS.name: large_df})
    )
    assert re.findall(r"(\w+Join) .*?(Left\w+)", *plans) == [
        ("BroadcastHashJoin", "LeftAnti")
    ]


def test_reviews_are_aggregated_by_city_before_join(large_session, sample_folder):
    plan = plan_of(olap.olap_monthly_city_reviews_view(large_session, sample_folder))
    _, join_subtree = re.split(r"Join \[city_id", plan)
    assert re.search(
        r"HashAggregate\(keys=\[city_id\S+ review_month.*partial_sum", join_subtree
    )


def test_hot_keys_are_sampled_after_filter_and_only_once(
    large_session, sample_folder, monkeypatch
):
    samples = []
    monkeypatch.setattr(joins, "_hot_keys_by_sample", {})
    monkeypatch.setattr(
        joins, "_above_share", lambda sample, _: samples.append(sample) or []
    )
    demand.recent_requests(large_session, sample_folder)
    assert "GreaterThanOrEqual(request_date,2025-06-15)" in plan_of(samples.pop())

    tables = {e.name: read_table(large_session, sample_folder, e) for e in DEMAND_STORE}
    demand.requests_without_feedback(large_session, tables)
    consolidation.view_consolidare_requests_cities(large_session, tables)
    assert len(samples) == 1
