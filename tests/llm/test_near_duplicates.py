"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from estate_analytics.llm import tiles
from estate_analytics.llm.components import find_connected_components
from estate_analytics.llm.minhash import MinHashScheme
from estate_analytics.llm.near_duplicates import group_near_duplicates
from estate_analytics.llm.storage import Workspace
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    prose,
    words,
)


def shingle_set(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} - {()}


def connected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def expected_groups(rows):
    docs = [(row["doc_id"], shingle_set(row["text"])) for row in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in docs
        if shingles and doc_id is not None
    ]
    pairs = combinations(candidates, 2)
    roots = connected_components(
        [(i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 75 * len(a | b)]
    )
    return [
        (
            doc_id,
            len(shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in docs
    ]


def test_groups_match_brute_force_on_edge_cases_and_near_threshold(spark):
    base = prose(200, 1)
    chain_words = words(600, 2)
    boundary_words = words(44, 3)
    texts = [replace_random_words(base, seed % 8, seed) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 25)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:34]),
        " ".join(boundary_words[11:]),
    ]
    texts += ["One Two", "one\ttwo\n", "one two three", "É", "é", base.upper()]
    Random(0).shuffle(texts)
    rows = [
        {"doc_id": 100 + i, "text": text} for i, text in enumerate(texts)
    ] + make_edge_case_rows()
    groups_df = group_near_duplicates(make_documents_df(spark, rows, clashing=True))
    assert_same_rows(collect_rows(groups_df), expected_groups(rows))


def test_tiling_finds_pairs_that_exclude_bucket_min_id(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SIDE_WEIGHT", 8_000)
    shared = prose(300, "shared")
    variants = [f"{shared} {prose(70, seed)}" for seed in range(12)]
    texts = [
        f"{shared} {prose(80, 'lowest')}",
        *variants,
        *(f"{text} end" for text in variants),
    ]
    singletons = [f"{shared} {prose(150, -seed)}" for seed in range(1, 13)]
    texts += singletons
    single_band_scheme = MinHashScheme(bands=1, rows_per_band=1)
    band_keys = [
        single_band_scheme.band_keys(single_band_scheme.shingles(text.encode()))[0]
        for text in texts
    ]
    assert max(map(band_keys.count, band_keys)) > 8

    tiled_nodes, assign_tiles = set(), tiles._seats

    def record_tiled_nodes(members, grids):
        tiled_nodes.update(
            node for (node,) in collect_rows(assign_tiles(members, grids), "node")
        )
        return assign_tiles(members, grids)

    monkeypatch.setattr(tiles, "_seats", record_tiled_nodes)
    groups_df = group_near_duplicates(
        make_documents_df(spark, make_document_rows(texts)), single_band_scheme
    )
    assert len(tiled_nodes) > 8 and max(tiled_nodes) < len(texts) - len(singletons)
    assert_same_rows(
        collect_rows(groups_df), expected_groups(make_document_rows(texts))
    )


def test_odd_sketch_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    scheme = MinHashScheme()
    rng = np.random.default_rng(0)

    def sketch_distance(n_shared):
        union = rng.integers(2**64, size=200, dtype=np.uint64)
        n_exclusive = (200 - n_shared) // 2
        differing_bits = scheme.odd_sketch(union[n_exclusive:]) ^ scheme.odd_sketch(
            union[: 200 - n_exclusive]
        )
        return np.bitwise_count(differing_bits).sum()

    assert sketch_distance(200) == 0
    at_threshold = np.array([sketch_distance(150) for _ in range(300)])
    assert (
        at_threshold.max()
        <= scheme.max_sketch_distance
        < min(sketch_distance(110) for _ in range(300))
    )
    estimates = 1 + np.log(1 - 2 * at_threshold / 2048) * 2048 / (
        4 * scheme.sketch_samples
    )
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.std() < 0.02


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = Random(0).sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 600) if leaf != 500),
    ]
    edges_df = make_df(
        session,
        [(max(edge), min(edge)) for edge in edges * 2],
        "node long, parent long",
    )
    with Workspace(session) as workspace:
        actual = collect_rows(find_connected_components(edges_df, workspace))
    assert_same_rows(
        actual,
        [pair for pair in connected_components(edges).items() if pair[0] != pair[1]],
    )
