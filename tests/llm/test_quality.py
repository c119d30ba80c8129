"""Tests for word counts against brute force, and for compression verdicts on synthetic low-quality text."""

import base64
import re
from collections import Counter
from random import Random

from estate_analytics.llm import queries
from estate_analytics.llm.quality import CompressionBands, assess_quality
from tests.llm.corpus import (
    assert_other_columns_preserved,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    ]


def test_counts_match_brute_force_on_edge_cases(spark):
    texts = [
        "a\na\n \n \na\r\n#<é>|",
        "w " * 8,
        "w " * 9,
        f"{prose(9, 1)} {prose(42, 2)} {prose(9, 1)}",
    ]
    rows = make_edge_case_rows() + make_document_rows(texts)
    results = assess_quality(make_documents_df(spark, rows, clashing=True)).collect()
    assert [[row[name] for name in COUNT_COLUMNS] for row in results] == [
        expected_counts(row["text"]) for row in rows
    ]
    assert (results[0].band_verdict, results[0].compression_ratio, results[0].kept) == (
        "empty",
        None,
        False,
    )
    assert (results[-1].n_repeat_words, results[-1].n_words, results[-1].kept) == (
        18,
        60,
        True,
    )
    assert_other_columns_preserved(results[0], "kept", "n_words")


def test_sample_prose_passes_quality_filter(spark, sample_folder):
    results_by_id = {
        row.doc_id: row
        for row in queries.compression_quality(spark, sample_folder).collect()
    }
    for row in read_sample_rows(sample_folder):
        assert [
            results_by_id[row["doc_id"]][name] for name in COUNT_COLUMNS
        ] == expected_counts(row["text"])
    kept_flags = [row.kept for row in results_by_id.values() if not row.base_failed]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)
    assert not any(row.kept for row in results_by_id.values() if row.base_failed)


def test_compression_bands_reject_low_quality_text_that_passes_word_rules(spark):
    noise = base64.encodebytes(Random(0).randbytes(6000)).decode()
    boilerplate = " ".join(f"item {i} is out of stock" for i in range(330))
    texts = [prose(25, 1), prose(3000, 2), noise, boilerplate, f"{noise} {boilerplate}"]
    results = assess_quality(
        make_documents_df(spark, make_document_rows(texts))
    ).collect()
    assert not any(row.base_failed for row in results)
    assert [row.kept for row in results] == [True, True, False, False, False]
    assert [row.band_verdict for row in results[2:4]] == [
        "incompressible",
        "repetitive",
    ]

    low, high = CompressionBands().band(len(texts[-1]))
    assert low < results[-1].compression_ratio < high
    assert (
        min(results[-1].n_repetitive_chunks, results[-1].n_incompressible_chunks) >= 7
    )
