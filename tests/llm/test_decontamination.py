"""Tests for benchmark contamination against a brute-force sliding-window reference."""

import re

import pytest

from estate_analytics.llm.decontamination import mark_contamination
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_other_columns_preserved,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    words,
)

LONG_ITEM_WORDS = words(30, "item")
BENCHMARK_ITEMS = [
    (10, " ".join(LONG_ITEM_WORDS)),
    (10, " ".join(LONG_ITEM_WORDS)),
    (9, " ".join(LONG_ITEM_WORDS[5:18])),
    (2, "Qué pasa?"),
    (3, "zebra"),
    (4, "la " * 14),
    (5, "red green blue cyan pink"),
    (None, "nameless item here"),
    (7, None),
    (8, "?!"),
]


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_contamination(text):
    doc_words = reference_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, reference_words(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        width = min(13, len(item_words))
        shingles = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + width]) in shingles:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(doc_words),
        len(hit_positions),
        item_ids,
        len(hit_positions) > 0 and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("max_broadcast", [0, 1000], ids=["shuffled", "broadcast"])
def test_contamination_matches_brute_force_on_edge_cases(spark, max_broadcast):
    texts = [
        "-\n".join(LONG_ITEM_WORDS).upper(),
        " ".join(LONG_ITEM_WORDS[:12]),
        " ".join(LONG_ITEM_WORDS[18:]),
        " ".join(reversed(LONG_ITEM_WORDS)),
        " ".join([*LONG_ITEM_WORDS[:14], "stop", *LONG_ITEM_WORDS[15:]]),
        " ".join([*words(247, 1), *LONG_ITEM_WORDS[:13]]),
        " ".join([*LONG_ITEM_WORDS[:13], *words(248, 1)]),
        "QUé, pasa; QUÉ pasa",
        "la " * 40 + "zebra_zebra",
        "red green blue cyan, green blue cyan pink",
        "a nameless item here",
    ]
    rows = make_edge_case_rows() + make_document_rows(texts)
    marked_rows = mark_contamination(
        make_documents_df(spark, rows, clashing=True),
        make_df(spark, BENCHMARK_ITEMS, "item_id long, text string"),
        max_broadcast_shingles=max_broadcast,
    ).collect()
    assert len(marked_rows) == len(rows)
    for row in marked_rows:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == expected_contamination(row.text)
    assert sorted(row.doc_id for row in marked_rows if row.contaminated) == [
        0,
        4,
        5,
        7,
        8,
        10,
    ]
    assert_other_columns_preserved(marked_rows[0], "n_words", "n_hit", "item_ids")
