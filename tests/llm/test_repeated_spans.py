"""Tests for repeated span removal against a brute-force count of every window."""

import hashlib
from collections import Counter
from itertools import groupby
from os.path import commonprefix
from random import Random

import pytest

from estate_analytics.llm import queries
from estate_analytics.llm.repeated_spans import remove_repeated_spans
from estate_analytics.llm.suffix_sort import SuffixArray
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_other_columns_preserved,
    make_documents_df,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)


def expected_span_removals(rows, length):
    """Yield each row's id, remaining bytes and removed byte ranges."""
    texts = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield row["doc_id"], kept_bytes, [(run[0], run[-1] + 1) for run in runs]


def test_multikey_quicksort_matches_builtin_sort():
    rng = Random(0)
    strings = [
        b"shared start" + bytes(rng.choices(b"\0a\xff", k=n % 9)) for n in range(2000)
    ] + [b""]
    suffix_array = SuffixArray(strings)
    expected = sorted(strings)
    assert [strings[index] for index in suffix_array.order] == expected
    assert suffix_array.common.tolist() == [
        len(commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]


@pytest.mark.parametrize(
    "suffixes_per_bucket", [25, 50_000], ids=["many buckets", "one bucket"]
)
def test_removed_spans_match_brute_force_on_edge_cases(spark, suffixes_per_bucket):
    passage = prose(45, "passage", "fr")
    base = prose(300, "base")
    line = prose(90, "line")
    texts = [f"{prose(n, n)}{passage}{prose(n % 5, -n)}" for n in range(25)]
    texts += [replace_random_words(base, 4, seed) for seed in range(3)]
    texts += [
        f"<{line[:199]}>",
        f"[{line[:199]}]",
        f"<{line[-200:]}>",
        f"[{line[-200:]}]",
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "xyz" * 500,
        f"è{prose(50, 1)}é",
        f"Ĩ{prose(50, 1)}ê",
    ]
    texts += [
        prose(60, "halves")[:150],
        prose(60, "halves")[150:300],
        prose(60, "halves"),
    ]
    rows = make_edge_case_rows() + make_document_rows(texts)
    documents_df = make_documents_df(spark, rows, clashing=True)
    results = remove_repeated_spans(
        documents_df, suffixes_per_bucket=suffixes_per_bucket
    ).collect()
    assert_same_rows(
        [(r.doc_id, r.kept_bytes, r.removed) for r in results],
        list(expected_span_removals(rows, 200)),
    )
    assert_other_columns_preserved(results[0], "removed")


@pytest.mark.parametrize("length", [1, 13])
def test_finds_random_repeats_across_bucket_boundaries(spark, length):
    rng = Random(length)
    rows = make_document_rows(
        "".join(rng.choices("a\0", k=rng.randrange(90))) for _ in range(30)
    )
    result_df = remove_repeated_spans(
        make_documents_df(spark, rows), length, suffixes_per_bucket=20
    )
    assert_same_rows(
        collect_rows(result_df, "doc_id", "kept_bytes", "removed"),
        list(expected_span_removals(rows, length)),
    )


def test_sample_report_matches_brute_force(spark, sample_folder):
    expected = []
    for doc_id, kept_bytes, ranges in expected_span_removals(
        read_sample_rows(sample_folder), 200
    ):
        n_removed = sum(end - start for start, end in ranges)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + n_removed, n_removed, len(ranges), digest)
        )
    assert_same_rows(
        collect_rows(queries.repeated_span_removal(spark, sample_folder)), expected
    )
