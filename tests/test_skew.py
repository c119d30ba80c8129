"""Data skew: with a third of the rows on one key, results stay correct and partitions balanced."""

import pytest
from pyspark.sql import functions as F

from estate_analytics.entities import (
    ACTIVITY,
    CUSTOMERS,
    FEEDBACK,
    LISTINGS,
    REQUESTS,
    REVIEWS,
)
from estate_analytics.operators import graphs
from estate_analytics.operators.joins import (
    hot_keys_from_counts,
    left_join_children,
    lookup,
)
from estate_analytics.plans.csv_import import requests_csv_import
from estate_analytics.reports import consolidation, demand, star
from estate_analytics.sinks.scratch import ScratchDir
from tests.helpers import make_landed_file, plan_of, collect_rows

ROWS = 30_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with auto-broadcast and adaptive execution off, so neither masks skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def numbers(session):
    return session.range(ROWS, numPartitions=12)


def make_skewed_key(hot_key):
    return F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))


def assert_balanced(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def fingerprint(df):
    return df.agg(F.count("*"), F.sum(F.hash(F.to_json(F.struct("*"))))).first()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("hot_key", [0, 1, None], ids=["known", "dangling", "null"])
def test_salted_lookup_matches_plain_join(session, how, hot_key):
    df = numbers(session).withColumn("key", make_skewed_key(hot_key))
    lookup_df = (
        session.range(0, ROWS, 2)
        .select(F.col("id").cast("int"), -F.col("id"))
        .toDF("key", "x")
    )
    joined_df = lookup(df, lookup_df, ["key"], how, row_id="id")
    assert fingerprint(joined_df) == fingerprint(df.join(lookup_df, "key", how))
    assert_balanced(joined_df)


def test_left_join_children_balances_hot_parent_key(session):
    children_df = numbers(session).withColumn("key", make_skewed_key(0))
    parents_df = session.range(-5, ROWS // 2).toDF("key")
    joined_df = left_join_children(parents_df, children_df, "key", child_id="id")
    assert fingerprint(joined_df) == fingerprint(
        parents_df.join(children_df, "key", "left")
    )
    assert_balanced(joined_df)


def test_struct_key_is_salted_regardless_of_field_nullability(session):
    df = numbers(session).withColumn("key", F.struct(make_skewed_key(0).alias("part")))
    with ScratchDir(session) as scratch:
        joined_df = lookup(
            df, scratch.keep(df.select("key").distinct()), ["key"], row_id="id"
        )
        assert joined_df.count() == ROWS
        assert_balanced(joined_df)


def test_hot_keys_are_detected_from_counts_without_sampling(session):
    df = numbers(session).withColumn("key", make_skewed_key(0))
    counts_df = df.groupBy("key").count()
    hot_keys = hot_keys_from_counts(counts_df, ["key"], "count")
    assert len(hot_keys) == 1
    assert_balanced(lookup(df, counts_df, ["key"], row_id="id", hot=hot_keys))
    for unskewed_counts_df in (
        counts_df.filter("key > 0"),
        counts_df.filter("key < 0"),
    ):
        assert hot_keys_from_counts(unskewed_counts_df, ["key"], "count") == []


def test_pagerank_salts_null_origin_when_propagating_scores(session):
    target = F.col("id").alias("target")
    share = F.lit(1.0).alias("share")
    edges_df = numbers(session).select(
        make_skewed_key(None).alias("origin"), target, share
    )
    scores_df = edges_df.select(
        F.col("origin").alias("node"), F.lit(1.0).alias("score")
    ).distinct()
    propagated_df = graphs._propagate_scores(scores_df, edges_df, damping=0.5)
    assert "salt" in plan_of(propagated_df)
    assert dict(collect_rows(propagated_df.groupBy("score").count())) == {
        1.0: ROWS / 3,
        0.5: 2 * ROWS / 3,
    }


def test_uniform_keys_and_small_tables_are_not_salted(spark, session):
    uniform_df = numbers(session).withColumn("key", F.col("id") % 1000)
    assert "salt" not in plan_of(
        lookup(uniform_df, numbers(session).toDF("key"), ["key"], row_id="id")
    )
    large_df = spark.range(10**12).withColumn("key", F.col("id") % 2)
    assert "salt" not in plan_of(
        lookup(large_df, spark.range(2).toDF("key"), ["key"], row_id="id")
    )


@pytest.mark.parametrize(
    "report",
    [
        demand.budget_rank_per_city,
        demand.v_negative_feedback_clients,
        consolidation.latest_requests_by_customer_view,
        consolidation.property_review_analysis_view,
        consolidation.site_activity_monitoring_view,
        star.property_requests_fact,
    ],
)
def test_reports_balance_partitions_with_duplicate_keys(session, report):
    def make_table(entity, **columns):
        aliased_cols = [value.alias(name) for name, value in columns.items()]
        return numbers(session).select(*aliased_cols).to(entity.schema)

    unique_id = F.col("id")
    skewed_key = make_skewed_key(0)
    source = {
        CUSTOMERS.name: make_table(CUSTOMERS, id=unique_id),
        LISTINGS.name: make_table(LISTINGS, id=unique_id),
        REQUESTS.name: make_table(
            REQUESTS,
            request_id=unique_id,
            customer_id=skewed_key,
            request_date=F.expr("DATE '2025-01-01'"),
            max_budget=skewed_key * 100,
        ),
        FEEDBACK.name: make_table(
            FEEDBACK, id=unique_id, request_id=skewed_key, rating=F.lit(1)
        ),
        REVIEWS.name: make_table(REVIEWS, mongo_id=unique_id, oracle_id=skewed_key),
        ACTIVITY.name: make_table(ACTIVITY, mongo_id=skewed_key, oracle_id=skewed_key),
    }
    assert_balanced(report(session, source))


def test_csv_import_balances_hot_foreign_key(session, make_source, monkeypatch):
    def make_csv_file(keys):
        records = [f"{key},{key if key % 3 else 1},,,,,," for key in keys]
        return make_landed_file("csv", REQUESTS.name, "\n".join(["header", *records]))

    checked_dfs, original_keep = [], ScratchDir.keep

    def keep_with_balance_check(scratch, df):
        if "fields" in df.columns:
            assert_balanced(df)
            checked_dfs.append(df)
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchDir, "keep", keep_with_balance_check)
    source = make_source(
        customers=[{}] * ROWS,
        landed_files=[
            make_csv_file(range(start, start + 300))
            for start in range(0, 3 * ROWS, 300)
        ],
    )
    loaded_df = requests_csv_import(session, source)
    assert loaded_df.count() == sum(
        key % 3 == 0 or key <= ROWS for key in range(3 * ROWS)
    )
    assert checked_dfs
