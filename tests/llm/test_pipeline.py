"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter
from random import Random
from string import ascii_lowercase

import pytest

import corpus_pipeline
from estate_analytics.llm import language_filter
from estate_analytics.llm.queries import is_held_out, read_corpus
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    item = prose(40, "item")
    clean_texts = [prose(100, seed) for seed in range(12)]
    rejected_texts = [
        None,
        "1234 ?!",
        clean_texts[0],
        replace_random_words(clean_texts[1], 1, seed=0),
        f"{prose(90, 'x')} {item}",
    ]
    rows = make_document_rows(clean_texts + rejected_texts, lang="en")
    rows = [{**row, "source": "a" if row["doc_id"] in (0, 1) else "b"} for row in rows]
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, [(1, item)]))
    output_rows = result_df.orderBy("start").collect()

    # Source a is capped at three times its 200 words, which leaves 600 for the ten documents of b.
    copies = Counter(row.doc_id for row in output_rows)
    assert (copies.pop(0), copies.pop(1)) == (3, 3)
    assert list(copies.values()) == [1] * 6 and max(copies) < len(clean_texts)
    assert [row.start for row in output_rows] == [
        0,
        *(row.start + row.n_tokens for row in output_rows[:-1]),
    ]


def run_stage_on_edge_cases(spark, tmp_path, stage):
    data_dir = write_corpus(
        tmp_path, make_edge_case_rows(), [(1, prose(80, "no id"))], clashing=True
    )
    documents_df = read_corpus(spark, data_dir)
    return (
        documents_df,
        collect_rows(documents_df),
        collect_rows(STAGES[stage](spark, documents_df, data_dir)),
    )


def test_language_id_drops_edge_case_rows_without_known_language(spark, tmp_path):
    _, input_rows, output_rows = run_stage_on_edge_cases(spark, tmp_path, "language_id")
    # A single letter is too short to be classified as an unknown language.
    assert_same_rows(output_rows, [input_rows[4], *input_rows[6:13]])


def test_language_id_drops_unknown_languages_and_noise_but_keeps_short_and_bilingual_texts(
    spark, data_root
):
    rows = read_sample_rows(data_root / "sf0.01")
    rng = Random(0)
    text_by_lang = {
        row["lang"]: row["text"]
        for row in rows[::-1]
        if len(set(row["text"].split())) > 300
    }
    en = text_by_lang["en"]
    de = text_by_lang["de"]
    fr = text_by_lang["fr"]
    bilingual = [f"{en[:900]} {fr[:900]}", f"{de[:90]} {fr[:90]}"]
    accepted_texts = [en[:25], de[:40], fr[:80], en[:60] * 50, *bilingual]
    rejected_texts = [
        "Kesällä menemme usein mökille, jossa voi uida järvessä, kalastaa ja lämmittää saunan.",
        "Setiap pagi kami pergi ke pasar untuk membeli sayur, buah dan ikan segar bagi keluarga.",
        "Wczoraj wieczorem poszliśmy z przyjaciółmi do kina, a potem długo rozmawialiśmy.",
        "Вчера вечером мы долго гуляли по городу и говорили о книгах.",
        *(
            "".join(rng.choices(ascii_lowercase + "    ", k=size))
            for size in (80, 400, 20_000)
        ),
    ]
    documents_df = make_documents_df(
        spark, [*rows, *({"text": text} for text in accepted_texts + rejected_texts)]
    )
    output_rows = STAGES["language_id"](spark, documents_df, "").collect()
    assert sorted(row.text for row in output_rows if row.doc_id is None) == sorted(
        accepted_texts
    )
    assert len(output_rows) > 0.97 * len(rows)


def test_language_thresholds_use_all_training_texts(spark, monkeypatch):
    def record_examples(examples, *args):
        seen_texts.extend(collect_rows(examples, "text"))
        return original_limits(examples, *args)

    seen_texts = []
    original_limits = language_filter._limits
    monkeypatch.setattr(language_filter, "_limits", record_examples)
    documents_df = make_documents_df(
        spark, make_document_rows([prose(8, n) for n in range(3_200)], lang="en")
    )
    STAGES["language_id"](spark, documents_df, "")
    assert sorted(seen_texts) == sorted(
        collect_rows(documents_df.filter(~is_held_out()), "text")
    )


def test_invalid_output_path_fails_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="ftp"):
        corpus_pipeline.run(spark, "no such folder", "ftp://host.example/tokens")
    (tmp_path / "manifest").mkdir()
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, "no such folder", str(tmp_path))


def test_near_dedup_keeps_one_row_per_duplicate_id(spark, tmp_path):
    _, input_rows, output_rows = run_stage_on_edge_cases(spark, tmp_path, "near_dedup")
    (retained_row,) = [row for row in output_rows if row in input_rows[7:10]]
    assert_same_rows(output_rows, [*input_rows[:7], retained_row, *input_rows[10:]])


def test_decontamination_drops_contaminated_row_with_null_id(spark, tmp_path):
    _, input_rows, output_rows = run_stage_on_edge_cases(
        spark, tmp_path, "decontamination"
    )
    assert_same_rows(output_rows, input_rows[:10] + input_rows[11:])


def test_language_id_without_labels_drops_only_texts_with_no_letters(spark):
    output_df = STAGES["language_id"](
        spark, make_documents_df(spark, make_document_rows(["word", "42", None])), ""
    )
    assert collect_rows(output_df, "text") == [("word",)]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_inputs(spark, tmp_path, rows):
    output_rows = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, clashing=True)
    ).collect()
    assert bool(output_rows) == bool(rows)
    assert {row.doc_id for row in output_rows} <= {row["doc_id"] for row in rows}
