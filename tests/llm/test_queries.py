"""Tests for properties shared by the corpus reports."""

import re

import duckdb
import pytest

from estate_analytics.llm import queries, queries_sql
from estate_analytics.llm.storage import Workspace
from tests.helpers import assert_same_rows, plan_of, collect_rows
from tests.llm.corpus import make_document_rows, write_corpus

NATIVE_QUERIES = [
    queries.benchmark_overlap,
    queries.license_notices,
    queries.ring_shards,
]
REPORTS = [
    *NATIVE_QUERIES,
    queries.token_files,
    queries.compression_quality,
    queries.secret_spans,
    queries.near_duplicate_groups,
    queries.language_id,
    queries.source_mix,
    queries.repeated_span_removal,
    queries.class_model_scores,
    queries.tokenizer_alignment,
    queries.word_variants,
]
QUERIES_WITH_SQL = [
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.word_variants,
]


@pytest.mark.parametrize("report", QUERIES_WITH_SQL)
def test_sample_report_matches_reference_sql(spark, sample_folder, report):
    result_df = report(spark, sample_folder)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        expected = connection.sql(getattr(queries_sql, report.__name__.upper()))
        assert result_df.columns == expected.columns
        assert_same_rows(collect_rows(result_df), expected.fetchall())


@pytest.mark.parametrize("report", REPORTS)
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path, [])).collect() == []


def test_empty_benchmark_produces_no_matches(spark, tmp_path):
    report_df = queries.benchmark_overlap(
        spark, write_corpus(tmp_path, make_document_rows(["a b c d e"]))
    )
    assert collect_rows(report_df, "n_words", "n_hit", "n_items", "contaminated") == [
        (5, 0, 0, False)
    ]


@pytest.mark.parametrize("report", NATIVE_QUERIES)
def test_native_reports_avoid_python_udfs_and_cross_joins(
    spark, sample_folder, monkeypatch, report
):
    plans, original_keep = [], Workspace.keep

    def keep_and_record_plan(workspace, df):
        plans.append(plan_of(df))
        return original_keep(workspace, df)

    monkeypatch.setattr(Workspace, "keep", keep_and_record_plan)
    plans.append(plan_of(report(spark, sample_folder)))
    assert not re.findall(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize("report", [queries.benchmark_overlap, queries.license_notices])
def test_search_reports_do_not_shuffle_document_text(
    spark, sample_folder, capsys, report
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    report(session, sample_folder).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not re.findall(r"\b(text|row)#", "".join(shuffle_inputs))
