"""Test the view layers and their underlying snapshots."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from estate_analytics.entities import LISTINGS
from estate_analytics.plans import layers, layers_sql, snapshot
from estate_analytics.reports import star_sql
from estate_analytics.sinks.warehouse import Table, Warehouse
from estate_analytics.sources.tables import (
    SchemaMismatchError,
    read_table,
    override_tables,
)
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    collect_rows,
    fail_before_write,
    write_parquet_file,
    write_tables,
)


@pytest.fixture
def session(spark):
    """Return a new session, isolated from the temporary views of other tests."""
    return spark.newSession()


def view_names(session):
    return {name for (name,) in collect_rows(session.sql("SHOW VIEWS"), "viewName")}


def test_report_views_can_be_republished_and_dropped(session, odd_folder):
    layers.demand_report_views_publish(session, odd_folder)
    assert session.sql("SELECT * FROM v_recent_customers").count() > 0
    layers.demand_report_views_publish(session, odd_folder, today=date(2040, 1, 1))
    assert session.sql("SELECT * FROM v_recent_customers").count() == 0
    assert len(view_names(session)) == 10

    layers.drop_demand_report_views(session)
    assert view_names(session) == set()


def test_demand_facts_and_dimensions_are_materialized(session, odd_folder, tmp_path):
    layers.demand_rolap_build(session, odd_folder, tmp_path)
    assert len(view_names(session)) == 12
    assert len(list(tmp_path.iterdir())) == 4
    for table_dir in tmp_path.iterdir():
        table = Warehouse.at(session, tmp_path).table(table_dir.name)
        assert_matches_sql(
            table.read(), odd_folder, getattr(star_sql, table_dir.name.upper())
        )


def test_federated_refresh_completes_after_restart(session, odd_folder, tmp_path):
    with fail_before_write("dim_feedback_rating"), pytest.raises(Stopped):
        layers.federated_views_refresh(session, odd_folder, tmp_path)
    counts_df = layers.federated_views_refresh(session, odd_folder, tmp_path)
    assert_matches_sql(counts_df, odd_folder, layers_sql.FEDERATED_VIEWS_REFRESH)
    assert len(view_names(session)) == 30
    assert len(list(tmp_path.iterdir())) == 5


def test_source_schema_mismatch_aborts_refresh(session, odd_folder, tmp_path):
    listings_df = read_table(session, odd_folder, LISTINGS).withColumn(
        "price", F.lit(1.0)
    )
    source = override_tables(odd_folder, {LISTINGS.name: listings_df})
    with pytest.raises(SchemaMismatchError, match="real_estate.price is double"):
        layers.federated_views_refresh(session, source, tmp_path)
    assert view_names(session) == set()
    assert not list(tmp_path.iterdir())


def test_snapshot_with_missing_rows_replaces_no_tables(
    spark, session, odd_folder, tmp_path, monkeypatch
):
    snapshot.listing_store_snapshot(spark.newSession(), odd_folder, tmp_path)
    original_draft = Table.draft

    def lossy_draft(table, df, *args, **kwargs):
        filtered_df = df.filter("id > 1") if table.path.endswith("owners") else df
        return original_draft(table, filtered_df, *args, **kwargs)

    monkeypatch.setattr(Table, "draft", lossy_draft)
    with pytest.raises(snapshot.SnapshotMismatchError, match="owners"):
        snapshot.listing_store_snapshot(session, odd_folder, tmp_path)
    warehouse = Warehouse.at(session, tmp_path)
    assert_matches_sql(
        warehouse.table("owners").read(), odd_folder, "select * from owners"
    )
    assert {
        len(warehouse.table(name).versions()) for name in warehouse.table_names()
    } == {1}
    assert view_names(session) == set()


def test_refreshed_view_reads_new_files(session, tmp_path):
    source = write_tables(tmp_path, customers=[], request_feedback=[])
    write_parquet_file(
        tmp_path / "property_requests.parquet" / "1.parquet", "property_requests", [{}]
    )
    layers.demand_report_views_publish(session, source)
    total_query = "SELECT sum(num_requests) FROM v_property_summary"
    assert collect_rows(session.sql(total_query)) == [(1,)]

    late_rows = [{"request_id": 2}]
    write_parquet_file(
        tmp_path / "property_requests.parquet" / "2.parquet",
        "property_requests",
        late_rows,
    )
    session.sql("REFRESH TABLE v_property_summary")
    assert collect_rows(session.sql(total_query)) == [(2,)]
