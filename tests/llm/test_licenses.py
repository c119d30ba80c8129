"""Tests for detecting license notices embedded in synthetic text."""

import re
from random import Random

import pytest

from estate_analytics.llm import queries
from estate_analytics.llm.license_templates import NOTICES, TEMPLATES
from estate_analytics.llm.licenses import (
    ROWS_PER_BAND,
    compute_required_bands,
    scan_licenses,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    words,
)


def test_detects_every_template_and_no_license_in_edge_case_rows(spark):
    cases = [
        ([name], text) for name, variants in TEMPLATES.items() for text in variants
    ]
    mit_notice = " ".join(NOTICES["MIT"][1].split())
    cases += [
        (
            ["MIT"],
            replace_random_words(mit_notice, 2, seed=1).upper().replace(" ", "\n * "),
        ),
        ([], replace_random_words(mit_notice, 12, seed=1)),
        ([], f"{mit_notice[:150]} {prose(200, 'gap')} {mit_notice[150:]}"),
        (
            ["Apache-2.0", "MIT"],
            "Under the MIT license or the Apache License, Version 2.0.",
        ),
    ]
    rows = [
        {"doc_id": 100 + n, "text": f"{prose(n * 3, n)} {text} {prose(n % 2 * 50, -n)}"}
        for n, (_, text) in enumerate(cases)
    ]
    rows.append({"doc_id": 50, "text": "All rights reserved."})
    expected = [(100 + n, names) for n, (names, _) in enumerate(cases)]
    expected += [(50, ["All-Rights-Reserved"])] + [
        (row["doc_id"], []) for row in make_edge_case_rows()
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, rows + make_edge_case_rows(), clashing=True)
    )
    assert_same_rows(collect_rows(scanned_df, "doc_id", "licenses"), expected)


def test_containment_is_exact_at_every_window_offset(spark):
    notice = [f"term{n}" for n in range(12)]
    texts = [
        " ".join(words(offset, offset) + notice[:n_terms])
        for n_terms in (10, 9)
        for offset in range(40)
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, make_document_rows(texts)), {"Own": [" ".join(notice)]}
    )
    assert [row.matches for row in scanned_df.orderBy("doc_id").collect()] == [
        *([("Own", offset, offset + 10, 0.8)] for offset in range(40)),
        *[[]] * 40,
    ]


def test_sample_licenses_match_substring_search(spark, data_root):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "gnu general public license version 3",
        "MIT": "the mit license",
    }

    def find_license_names(text):
        normalized = " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )
        return ",".join(
            name
            for name, phrase in phrases.items()
            if f" {phrase} " in f" {normalized} "
        )

    data_dir = str(data_root / "sf0.01")
    expected = [
        (row["doc_id"], find_license_names(row["text"]))
        for row in read_sample_rows(data_dir)
    ]
    assert any(names for _, names in expected)
    assert_same_rows(
        collect_rows(queries.license_notices(spark, data_dir), "doc_id", "licenses"),
        expected,
    )


def test_required_bands_meet_miss_rate_at_minimum_similarity():
    bands = compute_required_bands(10, 16, 0.8, 0.001)
    similarity = 8 / (32 + 10 - 8)
    band_miss_rate = 1 - similarity**ROWS_PER_BAND
    assert band_miss_rate**bands <= 0.001 < band_miss_rate ** (bands - 1)


def test_rejects_template_with_fewer_than_three_words(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(make_documents_df(spark, []), {"Short": ["two words"]})


def gnu_header(kind, version):
    return f"""Frobnicator is free software: you can redistribute it and/or modify it under the
    # terms of the GNU {kind} Public License as published by the Free Software Foundation, either
    # version {version} of the License, or (at your option) any later version. See also the GNU
    # General Public License for more details."""


def test_handles_license_variants_mentions_and_spdx_expressions(spark):
    notices = {
        gnu_header("Affero General", 3): ["AGPL-3.0"],
        gnu_header("Lesser General", 3): ["LGPL-3.0"],
        gnu_header("Lesser General", 2.1): ["LGPL-2.1"],
        gnu_header("Library General", 2): ["LGPL-2.0"],
        gnu_header("General", 2): ["GPL-2.0"],
        gnu_header("General", 1).replace(" of the License", ""): ["GPL-1.0"],
        """"Secondary License" means either the GNU General Public License, Version 2.0, the GNU
        Lesser General Public License, Version 2.1, the GNU Affero General Public License, Version
        3.0, or any later versions of those licenses.""": [],
        "We compared the MIT license with the Apache License 2.0.": [],
        "Photo: A. Nonymous (CC BY-NC-ND 4.0)": ["CC-BY-NC-ND-4.0"],
        "Attribution-NonCommercial-NoDerivatives 4.0 International": [
            "CC-BY-NC-ND-4.0"
        ],
        "<a href='https://creativecommons.org/licenses/by-nc-nd/4.0/'>": [
            "CC-BY-NC-ND-4.0"
        ],
        "a Creative Commons Attribution-Share Alike 3.0 Unported License": [
            "CC-BY-SA-3.0"
        ],
        "// SPDX-License-Identifier: MIT AND GPL-3.0-only\nAND more": [
            "GPL-3.0",
            "MIT",
        ],
        "/* SPDX-License-Identifier: ((GPL-2.0+ WITH Linux-syscall-note) OR MIT-0) */": [
            "GPL-2.0",
            "MIT-0",
        ],
    }
    scanned_df = scan_licenses(
        make_documents_df(spark, make_document_rows(notices))
    ).orderBy("doc_id")
    assert dict(zip(notices, (row.licenses for row in scanned_df.collect()))) == notices


def test_reports_all_tied_licenses(spark):
    templates = {
        "A": ["one two three four"],
        "B": ["one two three four"],
        "C": ["one two three"],
    }
    scanned_df = scan_licenses(
        make_documents_df(spark, make_document_rows(["one two three four"])), templates
    )
    assert collect_rows(scanned_df, "licenses") == [(["A", "B"],)]


def test_lsh_retrieval_matches_brute_force(spark):
    def make_shingles(text):
        tokens = re.findall("[a-z0-9]+", text.lower())
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def contains_template(doc_shingles, template_shingles):
        template_set = set(template_shingles)
        size = len(template_shingles)
        windows = (
            doc_shingles[start : start + size] for start in range(len(doc_shingles))
        )
        return any(
            len(template_set.intersection(window)) >= 0.8 * len(template_set)
            for window in windows
        )

    rng = Random(9)
    templates = {
        f"L{size}": prose(size, size) for size in (8, 12, 20, 35, 60, 110, 200)
    }
    texts = [
        f"{prose(rng.randrange(300), n)} {replace_random_words(text, rng.randint(0, len(text) // 70), n)}"
        for n, text in enumerate([*templates.values()] * 30, 1_000)
    ]
    expected = {
        (doc_id, name)
        for doc_id, doc_shingles in enumerate(map(make_shingles, texts))
        for name, template in templates.items()
        if contains_template(doc_shingles, make_shingles(template))
    }
    template_variants = {name: [text] for name, text in templates.items()}
    scanned_rows = scan_licenses(
        make_documents_df(spark, make_document_rows(texts)), template_variants
    ).collect()
    actual = {(row.doc_id, name) for row in scanned_rows for name in row.licenses}
    assert 100 < len(expected) < len(texts)
    assert actual == expected
