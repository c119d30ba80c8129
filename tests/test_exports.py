"""Tests for the JSON exports, covering the written files and the DataFrames read back."""

import pytest

from estate_analytics.plans import exports
from estate_analytics.reports import documents_sql
from tests.helpers import assert_matches_sql, read_exported_documents, run_sql

# (export job, output folder, source column for _id, whether row order is guaranteed)
EXPORTS = [
    (exports.export_price_drops, "only_price_drops", "mongo_id", False),
    (exports.export_reason_counts, "count_by_reason", "reason", True),
    (exports.export_bracket_changes, "average_diff_by_price_bracket", "bracket", False),
    (exports.export_rating_distribution, "rating_distribution", "rating", True),
    (exports.export_daily_activity, "activity_by_day", "day", True),
    (exports.export_most_active_users, "most_active_users", "user_id", True),
    (exports.export_last_actions, "last_actions", "mongo_id", True),
    (exports.export_recent_logins, "recent_logins", "mongo_id", True),
    (exports.export_city_prices, "avg_price_per_city", "city", True),
    (exports.export_price_ranges, "price_range_classification", "bracket", False),
    (exports.export_largest_markets, "sort_by_listings", "mongo_id", True),
    (exports.export_growing_markets, "top_markets_by_growth", "mongo_id", True),
]


@pytest.mark.parametrize(
    ("job", "name", "key", "is_ordered"), EXPORTS, ids=[e[1] for e in EXPORTS]
)
def test_exports_match_reference_sql(
    spark, odd_folder, tmp_path, job, name, key, is_ordered
):
    query = getattr(documents_sql, name.upper())
    assert_matches_sql(job(spark, odd_folder, tmp_path), odd_folder, query)

    columns, rows = run_sql(odd_folder, query)
    expected = [str(row[columns.index(key)]) for row in rows]
    ids = [document["_id"] for document in read_exported_documents(tmp_path, name)]
    actual = [str(value["$oid"] if key == "mongo_id" else value) for value in ids]
    assert actual == expected if is_ordered else sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "job", [job for job, *_ in EXPORTS] + [exports.export_property_ratings]
)
def test_empty_collections_produce_empty_exports(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_export_forwards_options_to_report(spark, odd_folder, tmp_path):
    exports.export_most_active_users(spark, odd_folder, tmp_path, k=2)
    assert len(read_exported_documents(tmp_path, "most_active_users")) == 2


def test_property_ratings_export_writes_averages_and_counts(
    spark, make_source, tmp_path
):
    ratings = [("a", 1), ("a", 2), (None, 5), ("b", None)]
    source = make_source(
        property_reviews=[{"property_id": p, "rating": r} for p, r in ratings]
    )
    report_df = exports.export_property_ratings(spark, source, tmp_path)
    assert_matches_sql(report_df, source, documents_sql.AVERAGE_RATING_PER_PROPERTY)
    assert read_exported_documents(tmp_path, "average_rating_per_property") == [
        {"_id": None, "avg_rating": 5},
        {"_id": "a", "avg_rating": 1.5},
        {"_id": "b", "avg_rating": None},
    ]
    counts = read_exported_documents(tmp_path, "review_count_per_property")
    assert {doc["_id"]: doc["total_reviews"] for doc in counts} == {
        "a": 2,
        "b": 1,
        None: 1,
    }


def test_rerun_overwrites_document_lists(spark, make_source, odd_folder, tmp_path):
    review = {"mongo_id": "a1", "rating": 1, "comment_text": 'damp\n"cellar"'}
    source = make_source(
        property_reviews=[review], property_history=[], market_insights=[]
    )
    exports.document_lists_export(spark, odd_folder, tmp_path)
    exports.document_lists_export(spark, source, tmp_path)

    common_fields = {"_id": {"$oid": "a1"}, "property_id": None, "rating": 1}
    null_fields = dict.fromkeys(["oracle_id", "review_date", "reviewer"])
    assert read_exported_documents(tmp_path, "comments_with_low_rating") == [
        common_fields
    ]
    assert read_exported_documents(tmp_path, "only_bad_reviews") == [
        {**common_fields, **null_fields, "comment": review["comment_text"]}
    ]
    assert read_exported_documents(tmp_path, "recent_insights") == []
