"""Every operator on very long and very repetitive texts, all of them made up."""

from functools import partial

from estate_analytics.llm import queries
from estate_analytics.session import run_in_parallel
from tests.helpers import collect_rows
from tests.llm.corpus import make_document_rows, prose, write_corpus
from tests.llm.test_queries import REPORTS


def make_long_texts(size):
    copied = prose(size // 40, "copied")
    return ["a" * size, "abc def " * (size // 8), copied, copied]


def test_repeated_spans_of_megabytes_are_found_whole(spark, tmp_path):
    texts = make_long_texts(5_000_000)
    report = queries.repeated_span_removal(
        spark, write_corpus(tmp_path, make_document_rows(texts))
    )
    expected = [(number, len(text), 1) for number, text in enumerate(texts)]
    assert sorted(collect_rows(report, "doc_id", "n_removed", "n_spans")) == expected


def test_a_passage_that_all_items_share_may_fill_a_document(spark, tmp_path):
    shared = prose(40, "instruction")
    items = [(number, f"{shared} question{number}") for number in range(20_000)]
    rows = make_document_rows(
        [f"{shared} filler " * 500, f"{shared} question7", "clean"]
    )
    report = queries.benchmark_overlap(spark, write_corpus(tmp_path, rows, items))
    assert sorted(collect_rows(report, "doc_id", "n_words", "n_hit", "n_items")) == [
        (0, 20_500, 20_000, 20_000),
        (1, 41, 41, 20_000),
        (2, 1, 0, 0),
    ]


def test_every_report_gives_its_rows(spark, tmp_path):
    def check(report):
        rows = report(spark, folder).collect()
        assert len(rows) == 4 or (
            report is queries.word_variants and rows
        ), report.__name__

    folder = write_corpus(
        tmp_path, make_document_rows(make_long_texts(1_000_000), lang="en", source="a")
    )
    run_in_parallel(spark, [partial(check, report) for report in REPORTS])
