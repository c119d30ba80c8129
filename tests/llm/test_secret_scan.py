"""Tests for regex secret detection and the CRF tagger. All credentials are synthetic."""

import hashlib
import re
from itertools import pairwise, product
from random import Random
from string import ascii_letters, digits

import numpy as np
import pytest

from estate_analytics.llm import crf, queries
from estate_analytics.llm.secret_examples import generate_examples
from estate_analytics.llm.secret_scan import SecretTagger, scan_secrets
from tests.llm.corpus import (
    assert_other_columns_preserved,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    read_sample_rows,
    write_corpus,
)


@pytest.fixture(scope="module")
def tagger():
    return SecretTagger()


def pattern_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment = rf"""({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(path, scores, transitions):
    transition_score = sum(
        transitions[pair] for pair in pairwise([crf.OUTSIDE, *path, crf.OUTSIDE])
    )
    return transition_score + sum(
        score[tag - 1] for score, tag in zip(scores, path) if tag
    )


@pytest.mark.parametrize("seed", range(5))
def test_decode_tags_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    for _ in range(10):
        scores, transitions = rng.normal(-2, 4, (6, 2)), rng.normal(0, 1.5, (3, 3))
        best_path = max(
            product(range(3), repeat=6),
            key=lambda path: path_score(path, scores, transitions),
        )
        assert tuple(crf.decode_tags(scores, transitions)) == best_path


def test_training_raises_if_not_converged(monkeypatch):
    monkeypatch.setattr(crf, "_MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="converge"):
        SecretTagger(generate_examples(50))


def test_exact_span_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_examples(1000, seed=99)
    predicted = tagger.spans([example.text.encode() for example in examples])
    expected = {
        (row, span) for row, example in enumerate(examples) for span in example.spans
    }
    actual = {(row, span) for row, spans in enumerate(predicted) for span in spans}
    assert len(expected & actual) >= 0.95 * max(len(expected), len(actual))
    assert predicted[:50] == [
        tagger.spans([example.text.encode()])[0] for example in examples[:50]
    ]


def test_tagger_classifies_random_strings_by_context(tagger):
    value = "Zq81LmT0vXr4Kd92PwYb"
    texts = [f"Ünser passphrase: {value}", f"Ünser request_id: {value}"]
    assert tagger.spans([text.encode() for text in texts]) == [[(18, 38)], []]


def test_tagger_adds_no_spans_to_sample_prose(spark, tagger, sample_folder):
    scanned = scan_secrets(
        make_documents_df(spark, read_sample_rows(sample_folder)), tagger
    ).collect()
    assert [row.secrets for row in scanned] == [
        pattern_spans(row.text) for row in scanned
    ]


def test_pattern_spans_match_reference_on_edge_cases(spark, tagger):
    texts = [
        "😀é API_KEY' : 'abc.de' apikey=abcde token=token: abcdef ſecret=abcdefg toKen=abcdefg",
        f"AKIA{'7' * 15} AKIA{'7' * 16} AKIAAKIA{'7' * 24} {'a' * 23} {'b' * 24}",
    ]
    rows = make_edge_case_rows() + make_document_rows(texts)
    scanned = scan_secrets(
        make_documents_df(spark, rows, clashing=True), tagger
    ).collect()
    assert [
        [span for span in row.secrets if span.kind != "tagged"] for row in scanned
    ] == [pattern_spans(row["text"] or "") for row in rows]
    assert not any(row.secrets for row in scanned[: -len(texts)])
    assert_other_columns_preserved(scanned[0], "secrets")


def test_report_hashes_pattern_spans_and_lists_all_spans(spark, tmp_path):
    text = f"token={'ab12' * 6} or use ghp_{'Ab3dE9' * 6} now"
    report_df = queries.secret_spans(
        spark, write_corpus(tmp_path, make_document_rows([text, None]))
    )
    regex_spans = "assign:0:30,hex:6:30"
    assert sorted(report_df.collect()) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(regex_spans.encode()).hexdigest(),
            f"{regex_spans},tagged:38:78",
        ),
        (1, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_tagger_detects_most_secrets_in_unseen_formats(tagger):
    templates = [
        "X-Api-Key: {}",
        "<password>{}</password>",
        "machine files.example login deploy password {}",
        "AccountName=shop;AccountKey={};",
        "redis://:{}@cache.example:6379",
        "GET /v1/items?access_token={}&page=2",
        "ENV SECRET_KEY {}",
        "sshpass -p {} ssh deploy@host.example",
        "//registry.example/:_authToken={}",
        "client.set_password('{}')",
    ]
    rng, num_detected = Random(12), 0
    for template in templates * 50:
        value = "".join(rng.choices(ascii_letters + digits, k=rng.randint(14, 32)))
        start = template.index("{}")
        (spans,) = tagger.spans([template.format(value).encode()])
        num_detected += (start, start + len(value)) in spans
    assert num_detected >= 0.8 * 50 * len(templates)


def test_code_identifiers_are_not_tagged_as_secrets(tagger):
    lines = [
        b"raise NotImplementedError",
        b"key = UnicodeDecodeError",
        b"token = self.next_token()",
        b"password = getPasswordFromPrompt(user)",
    ]
    assert tagger.spans(lines) == [[]] * len(lines)
