"""Tests for the co-bucketed request and feedback tables, as read from a new session."""

from pyspark.sql import functions as F

from estate_analytics.entities import FEEDBACK, REQUESTS
from estate_analytics.plans.colocation import colocated_demand_tables
from estate_analytics.plans.colocation_sql import COLOCATED_DEMAND_TABLES
from tests.helpers import (
    simulate_large_data,
    assert_matches_sql,
    largest_partition_share,
    plan_of,
)


def test_bucketed_joins_and_aggregations_avoid_shuffle(
    spark, empty_folder, sample_folder, tmp_path
):
    colocated_demand_tables(spark, empty_folder, tmp_path, database="alike", buckets=2)
    colocated_demand_tables(spark, sample_folder, tmp_path, database="alike", buckets=5)
    session = simulate_large_data(spark)
    ratings_df = session.sql(
        """SELECT request_id, avg(rating) FROM alike.bucketed_requests
           LEFT JOIN alike.bucketed_feedback USING (request_id) GROUP BY request_id"""
    )
    view_df = session.table("alike.requests_with_feedback")
    for plan in map(plan_of, (ratings_df, view_df)):
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert len(view_df.inputFiles()) == 2 * 5
    assert_matches_sql(view_df, sample_folder, COLOCATED_DEMAND_TABLES)
    assert len(session.catalog.listTables("alike")) == 3


def test_skewed_join_key_is_spread_across_partitions(spark):
    session = simulate_large_data(spark)
    id_col = F.col("id")
    ids_df = session.range(30_000, numPartitions=6)
    skewed_key = F.when(id_col % 3 == 0, 0).when(id_col != 1, id_col)
    source = {
        REQUESTS.name: ids_df.toDF("request_id").to(REQUESTS.schema),
        FEEDBACK.name: ids_df.withColumn("request_id", skewed_key).to(FEEDBACK.schema),
    }
    joined_df = colocated_demand_tables(session, source, database="crowded")
    assert session.table("crowded.bucketed_feedback").count() == 30_000
    assert (
        joined_df.count()
        == joined_df.select("feedback_id").distinct().count()
        == 29_999
    )
    assert "Exchange hashpartitioning" not in plan_of(joined_df)
    assert largest_partition_share(joined_df) < 0.25
