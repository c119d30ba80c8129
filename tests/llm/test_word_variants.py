"""Tests for spelling variant grouping against an all-pairs reference. All text is synthetic."""

import re
from collections import Counter
from itertools import product
from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql import functions as F

from estate_analytics.llm import word_variants
from estate_analytics.llm.edit_scan import SortedStringIndex
from estate_analytics.llm.storage import Workspace
from estate_analytics.llm.word_variants import group_variants, extract_words
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.corpus import make_documents_df, make_document_rows, make_edge_case_rows


def is_within_one_edit(left, right):
    if abs(len(left) - len(right)) > 1 or left == right:
        return False
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def reference_variants(counts, min_length=6, min_count=5):
    freq = {
        word: c
        for word, c in counts.items()
        if len(word) >= min_length and c >= min_count
    }
    neighbors = {
        word: [other for other in freq if is_within_one_edit(word, other)]
        for word in freq
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-freq[w], w))
        for word in freq
        if neighbors[word]
    }
    parents = {
        word: parent
        for word, parent in top_neighbor.items()
        if freq[parent] >= 5 * freq[word]
    }
    for word in freq:
        root = word
        while root in parents:
            root = parents[root]
        yield word, parents.get(word), root, freq[word], len(neighbors[word]), freq.get(
            parents.get(word)
        )


def make_occurrences_df(spark, counts):
    counts_df = make_df(spark, list(counts.items()), "word string, times int")
    return counts_df.select(
        F.explode(F.array_repeat("word", F.col("times"))).alias("word")
    )


def test_index_finds_exactly_the_strings_at_edit_distance_one():
    strings = [
        "".join(letters) for size in range(6) for letters in product("abé", repeat=size)
    ]
    for divisor in (1, 3, 40):
        sample = sorted(Random(divisor).sample(strings, len(strings) // divisor))
        index = SortedStringIndex(sample)
        for query in strings:
            expected = [
                i
                for i, candidate in enumerate(sample)
                if is_within_one_edit(query, candidate)
            ]
            assert list(index.one_edit_from(query)) == expected


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = {"garden": 625, "gardan": 125, "gordan": 25, "gordon": 5, "gardens": 126}
    counts |= {
        "bottle": 25,
        "battle": 25,
        "bittle": 5,
        "obttle": 5,
        "gardn": 900,
        "garder": 4,
    }
    assert sorted(
        collect_rows(group_variants(make_occurrences_df(spark, {**counts, None: 9})))
    ) == [
        ("battle", None, "battle", 25, 2, None),
        ("bittle", "battle", "battle", 5, 2, 25),
        ("bottle", None, "bottle", 25, 2, None),
        ("gardan", "garden", "garden", 125, 2, 625),
        ("garden", None, "garden", 625, 2, None),
        ("gardens", None, "gardens", 126, 1, None),
        ("gordan", "gardan", "garden", 25, 2, 125),
        ("gordon", "gordan", "garden", 5, 1, 25),
        ("obttle", None, "obttle", 5, 0, None),
    ]


@pytest.mark.parametrize("words_per_block", [2_000, 3])
def test_variants_match_reference_on_dense_vocabulary(spark, words_per_block):
    rng = Random(3)
    words = ("".join(rng.choices("aaé😀", k=rng.randint(1, 9))) for _ in range(900))
    counts = {word: rng.choice([1, 2, 2, 10, 10, 50, 250]) for word in words}
    thresholds = {"min_length": 1, "min_count": 2}
    variants_df = group_variants(
        make_occurrences_df(spark, counts),
        **thresholds,
        words_per_block=words_per_block,
    )
    assert_same_rows(
        collect_rows(variants_df), reference_variants(counts, **thresholds)
    )


def test_words_with_long_common_prefix_are_split_into_bounded_blocks(spark):
    words = [
        ("internationally" + "".join(suffix), 5)
        for suffix in product("abcde", repeat=5)
    ]
    with Workspace(spark) as workspace:
        vocabulary_df = make_df(spark, words, "word string, n long")
        blocks_df = word_variants._build_candidate_blocks(
            vocabulary_df, 6, 100, workspace
        )
        assert blocks_df.agg(F.max(F.size("members"))).first()[0] <= 100


def test_variants_match_reference_on_edge_cases(spark):
    texts = [
        "Élégant ÉLÉGANT élégant, elégant×2 " * 5,
        f"{'z' * 50_000} {'z' * 50_001} " * 5,
    ]
    rows = [*make_edge_case_rows(), *make_document_rows(texts)]
    counts = Counter(
        re.sub("[A-Z]", lambda match: match[0].lower(), word)
        for row in rows
        for word in re.findall("[A-Za-z\xc0-\xff]+", row["text"] or "")
    )
    variants_df = group_variants(
        extract_words(make_documents_df(spark, rows, clashing=True))
    )
    assert_same_rows(collect_rows(variants_df), reference_variants(counts))


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="ratio"):
        group_variants(make_occurrences_df(spark, {"garden": 5}), ratio=1)
