"""Tests for catalog views, including access from a session other than the one that created them."""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from estate_analytics import catalog
from estate_analytics.entities import CUSTOMERS, ENTITIES
from estate_analytics.functions.calendar import REPORTING_DATE
from estate_analytics.plans.view_catalog import ViewCatalog
from estate_analytics.plans.view_definitions import DEFINITIONS, LINKS
from estate_analytics.session import run_in_parallel
from estate_analytics.sources.tables import read_table
from tests.helpers import (
    simulate_large_data,
    assert_same_rows,
    largest_partition_share,
    collect_rows,
)


def test_each_view_matches_report_schema_and_rows(spark, odd_folder):
    view_catalog = ViewCatalog(spark.newSession(), "compared")
    reader_session = spark.newSession()
    view_catalog.load(odd_folder)
    view_catalog.define_views(REPORTING_DATE)
    assert reader_session.sql("SHOW VIEWS IN compared").count() == 11 + 41

    def assert_matches_report(name):
        view_df = reader_session.table(f"compared.{name}")
        report_df = catalog.get_all_reports()[name](spark, odd_folder)
        assert view_df.dtypes == report_df.dtypes, name
        assert_same_rows(collect_rows(view_df), collect_rows(report_df))

    run_in_parallel(
        spark, [partial(assert_matches_report, name) for name in DEFINITIONS]
    )


def test_views_reflect_appends_and_reloads(spark, empty_folder, make_source, tmp_path):
    writer = ViewCatalog(spark, "following")
    reader = ViewCatalog(spark.newSession(), "following")

    def get_recent_customer_ids():
        reader.refresh()
        return collect_rows(
            reader.spark.sql("SELECT id FROM following.v_recent_customers")
        )

    writer.load(empty_folder, tmp_path / "it's here")
    writer.define_views()
    assert get_recent_customer_ids() == []
    customers = [
        {"registration_date": date.today() - timedelta(days_ago)}
        for days_ago in (40, 5)
    ]
    writer.append(
        {CUSTOMERS.name: read_table(spark, make_source(customers=customers), CUSTOMERS)}
    )
    assert get_recent_customer_ids() == [(2,)]
    writer.load(empty_folder, tmp_path / "it's here")
    assert get_recent_customer_ids() == []


def test_does_not_overwrite_or_drop_table_it_does_not_own(spark, empty_folder):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.owners")
    with pytest.raises(FileExistsError, match="owners"):
        ViewCatalog(spark, "taken").load(empty_folder)
    assert spark.table("taken.owners").count() == 3
    with pytest.raises(ValueError, match="files"):
        ViewCatalog(spark, "taken").drop("owners")


def test_does_not_replace_view_it_does_not_own(spark, empty_folder):
    view_catalog = ViewCatalog(spark, "shared")
    view_catalog.load(empty_folder)
    spark.sql("CREATE VIEW shared.v_city_stats AS SELECT 1 AS own")
    with pytest.raises(FileExistsError, match="v_city_stats"):
        view_catalog.define_views()
    assert spark.table("shared.v_city_stats").columns == ["own"]
    assert not spark.catalog.tableExists("shared.customers_view")


def test_views_spread_skewed_join_key_across_partitions(spark):
    session = simulate_large_data(spark)
    id_col = F.col("id")
    skewed_key = F.when(id_col % 3 == 0, 0).otherwise(id_col)
    tables = {}
    for name, entity in ENTITIES.items():
        foreign_keys = {
            column: skewed_key for table, column in LINKS.values() if table == name
        }
        df = session.range(12_000, numPartitions=3).withColumns(
            {entity.key: id_col, **foreign_keys}
        )
        tables[name] = df.to(entity.schema)
    view_catalog = ViewCatalog(session, "skewed")
    view_catalog.load(tables)
    view_catalog.define_views()

    def assert_correct_and_balanced(name):
        view_df = session.table(f"skewed.{name}")
        report_df = catalog.get_all_reports()[name](session, tables)
        assert (
            view_df.exceptAll(report_df).isEmpty()
            and view_df.count() == report_df.count()
        ), name
        assert largest_partition_share(view_df) < 0.2, name

    join_views = """view_consolidare_customers_requests dim_feedback_rating dim_properties_extended
        property_requests_fact property_price_fact property_review_analysis_view
        site_activity_monitoring_view"""
    run_in_parallel(
        session,
        [partial(assert_correct_and_balanced, name) for name in join_views.split()],
    )
