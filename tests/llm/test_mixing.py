"""Tests for source mixing: hand-computed targets and systematic sampling guarantees."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from estate_analytics.llm import queries
from estate_analytics.llm.mixing import apply_mix, plan_mix
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_other_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    write_corpus,
)


def make_rows_with_sizes(sizes):
    pairs = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    return [
        {"doc_id": n, "source": s, "text": "w\t" * size}
        for n, (s, size) in enumerate(pairs)
    ]


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark, tmp_path):
    sizes = {"B": [10], "a": [25, 25], "b": [100] * 4, "é": [0], None: [90] * 6}
    report = queries.source_mix(
        spark, write_corpus(tmp_path, make_rows_with_sizes(sizes))
    ).collect()
    # B, é and then a are capped at 30, 0 and 150 words. The other two split the remaining 820 1:2.
    targets = {"B": 30, "a": 150, "b": 820 / 3, "é": 0, None: 1640 / 3}
    for row in report:
        assert (row.source_size, row.target) == pytest.approx(
            (sum(sizes[row.source]), targets[row.source])
        )
    assert [row.taken for row in sorted(report)[:3]] == [30, 75, 75]


def test_sampled_size_is_within_one_document_of_source_target(spark, monkeypatch):
    rng = Random(0)
    doc_counts = {"hot": 900, "rare": 60, "other": 200, "unwanted": 40}
    sizes = {
        name: [int(rng.lognormvariate(3, 1)) for _ in range(n)]
        for name, n in doc_counts.items()
    }
    documents_df = make_documents_df(spark, make_rows_with_sizes(sizes))
    weights = {"hot": 3, "rare": 1, "other": 2}
    plan_rows = plan_mix(documents_df, weights, share=0.8).drop("key").collect()
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    for source, rows in by_source.items():
        rate = rows[0].target / rows[0].source_size
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) <= 1
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) < max(
            sizes[source]
        )
    assert by_source["unwanted"][0].target == 0

    monkeypatch.setattr("estate_analytics.llm.mixing.ROWS_PER_BLOCK", 7)
    small_block_plan_df = plan_mix(
        documents_df.repartition(7), weights, share=0.8
    ).drop("key")
    assert_same_rows(collect_rows(small_block_plan_df), list(map(tuple, plan_rows)))


def test_apply_mix_emits_planned_copies_of_edge_case_rows(spark):
    documents_df = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    plan_df = plan_mix(documents_df, (5, 2, 1), share=1.5)
    planned_copies = Counter()
    for row in (plan_rows := plan_df.collect()):
        planned_copies[row.doc_id, row.source, row.size] += row.copies
    mixed_rows = apply_mix(documents_df, plan_df).collect()
    assert len(plan_rows) == len(make_edge_case_rows())
    actual = [
        (row.doc_id, row.source, len((row.text or "").encode().split()))
        for row in mixed_rows
    ]
    assert Counter(actual) == planned_copies
    assert_other_columns_preserved(mixed_rows[0])


def test_copies_match_sequential_systematic_sampling_per_source(spark):
    rng, scale = Random(11), 2**24
    rows = [
        {
            "doc_id": n,
            "text": "w " * rng.randint(0, 6),
            "source": rng.choice([*"aaab", None]),
        }
        for n in range(400)
    ]
    plan_df = plan_mix(make_documents_df(spark, rows), (1, 5, 2), seed=7)
    plan_rows = plan_df.selectExpr(
        "*", "xxhash64(7, key) AS lot", "xxhash64(7, source) AS draw"
    ).collect()
    offsets = {row.source: row.draw % scale for row in plan_rows}
    for row in sorted(plan_rows, key=lambda row: (row.size, row.lot)):
        start = offsets[row.source]
        offsets[row.source] += round(row.target / row.source_size * scale)
        assert row.copies == offsets[row.source] // scale - start // scale
    assert {row.copies for row in plan_rows} == {0, 1, 2, 3}
