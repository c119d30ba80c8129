"""Tests for word clustering and class-based language model scoring. All text is synthetic."""

import math
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from estate_analytics.llm import queries
from estate_analytics.llm.class_model import (
    PSEUDO_COUNT,
    fit_and_score,
    score_documents,
)
from estate_analytics.llm.exchange import (
    END_CLASS,
    RARE_CLASS,
    ClusteringConfig,
    compute_exchange_gains,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    read_sample_rows,
)

SMALL_CLUSTERING = ClusteringConfig(classes=8, common_words=30, passes=2)
PARTS_OF_SPEECH = [
    [f"{part}{i}" for i in range(size)]
    for part, size in (("article", 3), ("noun", 30), ("verb", 20))
]


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), ""]


def generate_sentences(count, seed):
    rng = Random(seed)
    return " ".join(rng.choice(part) for _ in range(count) for part in PARTS_OF_SPEECH)


def reference_log_likelihood(tokens, word_to_class):
    classes = [word_to_class[token] for token in tokens]
    class_counts = Counter(classes)
    word_counts = Counter(tokens)
    bigrams = list(zip(classes[-1:] + classes, classes))
    bigram_counts = Counter(bigrams)
    return sum(
        math.log(
            bigram_counts[prev_cls, cls]
            / class_counts[prev_cls]
            * word_counts[token]
            / class_counts[cls]
        )
        for (prev_cls, cls), token in zip(bigrams, tokens)
    )


def reference_scores(rows, train_rows, word_to_class):
    """Yield each row's id, token count, known-token count, unigram score and class model score."""
    tokens = [token for row in train_rows for token in reference_tokenize(row["text"])]
    word_counts = Counter(tokens)
    classes = [word_to_class[token] for token in tokens]
    bigram_counts = Counter(zip([END_CLASS, *classes], classes))
    context_counts = Counter(classes)
    distinct_successors = Counter(prev_cls for prev_cls, _ in bigram_counts)
    word_to_class, class_masses = {"": END_CLASS, **word_to_class}, Counter(
        {RARE_CLASS: PSEUDO_COUNT}
    )
    for word, cls in word_to_class.items():
        class_masses[cls] += word_counts[word] + PSEUDO_COUNT
    total_mass = class_masses.total()
    for row in rows:
        doc_tokens, prev_cls, base_score, score = (
            reference_tokenize(row["text"]),
            END_CLASS,
            0.0,
            0.0,
        )
        for token in doc_tokens:
            cls = word_to_class.get(token, RARE_CLASS)
            n_successors = distinct_successors[prev_cls] or 1
            smoothed = (
                bigram_counts[prev_cls, cls]
                + n_successors * class_masses[cls] / total_mass
            )
            emission = (word_counts[token] + PSEUDO_COUNT) / class_masses[cls]
            score += math.log10(
                smoothed / (context_counts[prev_cls] + n_successors) * emission
            )
            base_score += math.log10(
                (word_counts[token] + 1) / (len(tokens) + len(word_counts) + 1)
            )
            prev_cls = cls
        n_known = sum(token in word_counts for token in doc_tokens)
        yield row["doc_id"], len(doc_tokens), n_known, base_score, score


def test_exchange_gains_match_log_likelihood_change():
    rng, n_classes = Random(1), 4
    tokens = rng.choices(range(9), range(1, 10), k=300)
    word_to_class = [rng.randrange(n_classes - 1) for _ in range(9)]
    bigram_counts = np.zeros((n_classes, n_classes))
    contexts = np.zeros((9, 2 * n_classes + 1))
    for first, second in zip(tokens[-1:] + tokens, tokens):
        bigram_counts[word_to_class[first], word_to_class[second]] += 1
        contexts[
            first,
            2 * n_classes if first == second else n_classes + word_to_class[second],
        ] += 1
        contexts[second, word_to_class[first]] += first != second
    gains = compute_exchange_gains(contexts, np.array(word_to_class), bigram_counts)
    for word, target_class in np.ndindex(gains.shape):
        reassigned = [*word_to_class[:word], target_class, *word_to_class[word + 1 :]]
        delta = reference_log_likelihood(tokens, reassigned) - reference_log_likelihood(
            tokens, word_to_class
        )
        assert gains[word, target_class] == pytest.approx(delta, abs=1e-8)


def test_model_learns_parts_of_speech_and_word_order(spark):
    corpus_df = make_documents_df(
        spark, make_document_rows(generate_sentences(40, seed) for seed in range(50))
    )
    model, _ = fit_and_score(
        corpus_df, F.lit(True), ClusteringConfig(classes=6, common_words=40)
    )
    word_to_class = dict(collect_rows(model.vocabulary, "word", "word_class"))
    articles, nouns, verbs = (
        {word_to_class[word] for word in part} for part in PARTS_OF_SPEECH
    )
    assert not (articles & nouns or nouns & verbs or verbs & articles)
    assert model.transitions().sum(axis=1) == pytest.approx(np.ones(6))

    unseen = generate_sentences(30, "unseen")
    texts = [
        unseen,
        " ".join(reversed(unseen.split())),
        unseen.replace("noun", "noise"),
    ]
    scores_df = score_documents(
        make_documents_df(spark, make_document_rows(texts)), model
    )
    clean_ppl, reversed_ppl, noisy_ppl = (
        row.perplexity for row in sorted(scores_df.collect())
    )
    assert clean_ppl < 15 and min(reversed_ppl, noisy_ppl) > 3 * clean_ppl


def test_uncommon_words_are_assigned_to_class_of_similar_words(spark):
    texts = ["in rome now", "in oslo now", "to run far", "to walk far"] * 50
    texts += ["in bergen now", "to swim far"] * 5 + ["in once now"]
    config = ClusteringConfig(classes=10, common_words=8)
    model, _ = fit_and_score(
        make_documents_df(spark, make_document_rows(texts)), F.lit(True), config
    )
    word_to_class = dict(collect_rows(model.vocabulary, "word", "word_class"))
    assert word_to_class["bergen"] in (word_to_class["oslo"], word_to_class["rome"])
    assert word_to_class["swim"] in (word_to_class["run"], word_to_class["walk"])
    assert [word for word, cls in word_to_class.items() if cls == RARE_CLASS] == [
        "once"
    ]


def test_edge_case_scores_match_reference_regardless_of_chunking(spark):
    rows = [
        *make_edge_case_rows(),
        *make_document_rows(["A a  b\tB " * 9, "same " * 50_000], lang="en"),
    ]
    documents_df = make_documents_df(spark, rows, clashing=True)
    is_training = F.col("lang") == "en"
    model, scores_df = fit_and_score(documents_df, is_training, SMALL_CLUSTERING)
    train_rows = [row for row in rows if row["lang"] == "en"]
    word_counts = Counter(
        token for row in train_rows for token in reference_tokenize(row["text"])
    )
    assert dict(collect_rows(model.vocabulary, "word", "count")) == word_counts
    word_to_class = dict(collect_rows(model.vocabulary, "word", "word_class"))
    assert_same_rows(
        collect_rows(scores_df.drop("perplexity")),
        reference_scores(rows, train_rows, word_to_class),
    )

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    reordered_df = make_documents_df(session, rows[::-1]).repartition(2)
    _, rescored_df = fit_and_score(
        reordered_df, is_training, SMALL_CLUSTERING, chunk_bytes=100
    )
    assert_same_rows(collect_rows(rescored_df), collect_rows(scores_df))


def test_all_tokens_are_unknown_without_training_rows(spark):
    rows = make_document_rows(["a b", None])
    model, scores_df = fit_and_score(
        make_documents_df(spark, rows), F.lit(None), SMALL_CLUSTERING
    )
    assert model.n_tokens == 0
    assert_same_rows(
        collect_rows(scores_df.drop("perplexity")), reference_scores(rows, [], {})
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    report = queries.class_model_scores(spark, str(data_dir)).collect()
    lengths = {
        row["doc_id"]: len(reference_tokenize(row["text"]))
        for row in read_sample_rows(data_dir)
    }
    held_out_ids = {
        doc_id for doc_id in lengths if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    assert {row.doc_id: row.n_tokens for row in report} == lengths
    assert {row.doc_id for row in report if row.held_out} == held_out_ids
    n_train_tokens = sum(
        length for doc_id, length in lengths.items() if doc_id not in held_out_ids
    )
    assert {row.train_tokens for row in report} == {n_train_tokens}
    gain = sum(row.score - row.base_score for row in report if row.held_out)
    assert 10 ** (gain / sum(lengths[doc_id] for doc_id in held_out_ids)) > 1.2
