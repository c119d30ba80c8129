"""Data skew tests: a third of the rows share one id, have a null id, or are exact duplicates."""

import pytest
from pyspark.sql import functions as F

from estate_analytics.llm import repeated_spans
from estate_analytics.llm.decontamination import mark_contamination
from estate_analytics.llm.licenses import scan_licenses
from estate_analytics.llm.mixing import apply_mix, plan_mix
from estate_analytics.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
)
from estate_analytics.llm.sharding import assign_shards
from estate_analytics.llm.storage import Workspace
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.corpus import make_documents_df, replace_random_words, prose
from tests.llm.test_near_duplicates import expected_groups

ROWS, CROWD = 9_000, 3_000
SKEWED_ID = -1


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with auto-broadcast joins and AQE disabled so they cannot mask skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    return session


def crowded(session, doc_id=SKEWED_ID, text=None):
    """Build unrelated documents where every third row has `doc_id` and, if given, `text`."""
    is_skewed = F.col("id") % 3 == 0
    unique_text = F.sha1(F.col("id").cast("string"))
    return session.range(ROWS, numPartitions=12).select(
        F.when(is_skewed, doc_id).otherwise(F.col("id")).alias("doc_id"),
        F.coalesce(F.when(is_skewed, text), unique_text).alias("text"),
        F.lit("web").alias("source"),
    )


def collect_balanced_rows(df, *columns):
    """Collect the rows, asserting that every partition holds less than a quarter of them."""
    rows = collect_rows(df, F.spark_partition_id(), *columns)
    partition_ids = [row[0] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 4
    return [row[1:] for row in rows]


def test_duplicate_ids_do_not_cause_join_explosion(spark, monkeypatch):
    base = prose(200, "base")
    rows = [
        {"doc_id": seed % 3, "text": replace_random_words(base, 4, seed)}
        for seed in range(45)
    ] * 2
    row_counts, original_keep = [], Workspace.keep

    def keep_and_count(workspace, df):
        materialized_df = original_keep(workspace, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Workspace, "keep", keep_and_count)
    groups_df = group_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(collect_rows(groups_df), expected_groups(rows))
    assert max(row_counts) <= 45 * 48


def test_near_dedup_keeps_null_id_rows_without_skew(session):
    deduped_rows = collect_balanced_rows(
        drop_near_duplicates(crowded(session, doc_id=None)), "doc_id"
    )
    assert (len(deduped_rows), deduped_rows.count((None,))) == (ROWS, CROWD)


@pytest.mark.parametrize("doc_id, text", [(None, None), (SKEWED_ID, "again")])
def test_sharding_spreads_skewed_rows_across_partitions(
    spark, session, monkeypatch, doc_id, text
):
    expected = collect_rows(assign_shards(crowded(spark, doc_id, text), 4))
    monkeypatch.setattr("estate_analytics.llm.sharding.ROWS_PER_BLOCK", 100)
    actual = collect_balanced_rows(
        assign_shards(crowded(session, doc_id, text), 4), "*"
    )
    assert_same_rows(actual, expected)


def test_mixing_spreads_duplicate_rows_across_partitions(session):
    documents_df = crowded(session, text="again")
    plan_df = plan_mix(documents_df, {"web": 1}, share=1.5)
    assert (
        sum(copies for (copies,) in collect_balanced_rows(plan_df, "copies"))
        == 1.5 * ROWS
    )
    mixed_rows = collect_balanced_rows(apply_mix(documents_df, plan_df), "doc_id")
    assert (len(mixed_rows), mixed_rows.count((SKEWED_ID,))) == (
        1.5 * ROWS,
        1.5 * CROWD,
    )


def test_contamination_and_license_scans_spread_duplicate_rows_across_partitions(
    session,
):
    documents_df = crowded(session, text="under the MIT License")
    benchmark_df = make_df(session, [(1, "the MIT")], "item_id long, text string")
    assert (
        collect_balanced_rows(
            mark_contamination(documents_df, benchmark_df), "n_hit"
        ).count((2,))
        == CROWD
    )
    assert (
        collect_balanced_rows(scan_licenses(documents_df), "licenses").count((["MIT"],))
        == CROWD
    )


def test_suffixes_of_duplicate_rows_are_spread_across_buckets(session, monkeypatch):
    original_search = repeated_spans._search_bucket

    def search_with_size_limit(length, batches):
        batch_list = list(batches)
        if sum(map(len, batch_list)) > CROWD / 2:
            raise MemoryError("a bucket holds most of the crowd")
        return original_search(length, batch_list)

    monkeypatch.setattr(repeated_spans, "_search_bucket", search_with_size_limit)
    documents_df = crowded(session, text="x" * 50)
    result_df = repeated_spans.remove_repeated_spans(
        documents_df, 50, suffixes_per_bucket=400
    )
    assert collect_balanced_rows(result_df, "kept_bytes").count((b"",)) == CROWD
