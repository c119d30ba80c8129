"""Tests for tokenizer alignment against a per-document reference. All text is synthetic."""

import hashlib
import re
from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from estate_analytics.llm import queries
from estate_analytics.llm.token_alignment import (
    align_tokens,
    count_links,
    tokenize_with_both,
)
from estate_analytics.llm.token_files import get_tokenizer_path
from estate_analytics.llm.token_groups import AlignedGroups, TokenBatch
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    read_sample_rows,
)

TEXT_FRAGMENTS = [
    *" \t\n\r.'sé日😀\x00\xa0\x85a1-",
    "  ",
    "'ll",
    "the",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def files():
    return get_tokenizer_path(queries.TOKENIZER), get_tokenizer_path(
        queries.SECONDARY_TOKENIZER
    )


def reference_groups(texts, tokenizer_paths):
    primary = Tokenizer.from_file(str(tokenizer_paths[0]))
    secondary = SentencePieceProcessor(str(tokenizer_paths[1]))
    primary.encode_special_tokens = True
    for text in texts:
        a_encoding, b_ids = primary.encode(
            f" {text}", add_special_tokens=False
        ), secondary.encode(text or "")
        b_token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if re.fullmatch("<0x..>", piece)
                else piece.replace("▁", " ").encode()
            )
            for piece in map(secondary.id_to_piece, b_ids)
        ]
        if not text or b"".join(b_token_bytes) != f" {text}".encode():
            yield []
            continue
        a_ids = a_encoding.ids
        a_index, b_index = (
            {
                offset: index
                for index, offset in enumerate(accumulate(map(len, tokens), initial=0))
            }
            for tokens in (a_encoding.tokens, b_token_bytes)
        )
        spans = pairwise(sorted(a_index.keys() & b_index.keys()))
        yield [
            (a_ids[a_index[i] : a_index[j]], b_ids[b_index[i] : b_index[j]])
            for i, j in spans
        ]


def reference_alignment(rows, tokenizer_paths):
    groups_per_doc = list(
        reference_groups((row["text"] for row in rows), tokenizer_paths)
    )
    links_per_doc = [
        Counter((x, y) for a, b in groups for x in a for y in b)
        for groups in groups_per_doc
    ]
    doc_freq = Counter(pair for links in links_per_doc for pair in links)
    max_doc_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    for row, groups, links in zip(rows, groups_per_doc, links_per_doc):
        yield (
            row["doc_id"],
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                count
                for pair, count in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(count * doc_freq[pair] for pair, count in links.items()),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )


def test_alignment_matches_reference_on_sample(spark, sample_folder, files):
    expected = [
        (*metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *metrics, groups in reference_alignment(
            read_sample_rows(sample_folder), files
        )
    ]
    assert_same_rows(
        collect_rows(queries.tokenizer_alignment(spark, sample_folder)), expected
    )


def test_edge_cases_match_reference_with_and_without_broadcast(spark, files):
    rng = Random(2)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(600)
    ]
    repetitive_texts = [
        unit * 300 for unit in ("a", "-", "=", " ", "ab", "!", "é", "0", "ha", ".")
    ]
    rows = [
        *make_edge_case_rows(),
        *make_document_rows([*random_texts, *repetitive_texts, "x ", "x  ", "a ▁ b"]),
    ]
    tokenized_df = tokenize_with_both(
        make_documents_df(spark, rows, clashing=True), *files
    )
    pairs_df = count_links(tokenized_df)
    expected = list(reference_alignment(rows, files))
    assert expected[-1][1:] == (0, 0, 0, 0, 0, 0, "")
    for limit in (10**6, 40, 0):
        aligned_df = align_tokens(tokenized_df, pairs_df, max_broadcast_pairs=limit)
        assert_same_rows(collect_rows(aligned_df), expected)


def test_all_tied_pairs_are_marked_best(spark, files):
    # The primary tokenizer encodes " 42" as one token; the secondary uses one per character.
    tokenized_df = tokenize_with_both(
        make_documents_df(spark, make_document_rows(["42", "42 42"])), *files
    )
    assert (
        collect_rows(count_links(tokenized_df), "documents", "is_best")
        == [(2, True)] * 3
    )


def test_large_single_group_does_not_materialize_cross_product():
    num_tokens, widths = 1_000_000, np.array([1, 2])
    a = TokenBatch(np.ones(num_tokens, np.uint16), np.array([0, num_tokens]), widths)
    b = TokenBatch(
        np.array([0, *[1] * (num_tokens - 1), 0], np.uint16),
        np.array([0, num_tokens + 1]),
        widths,
    )
    assert AlignedGroups.cut(a, b).links().times.tolist() == [
        2 * num_tokens,
        num_tokens * (num_tokens - 1),
    ]
