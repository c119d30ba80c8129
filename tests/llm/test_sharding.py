"""Tests for consistent-hash sharding: load balance, slot assignment and rebalancing."""

from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from estate_analytics.llm import queries
from estate_analytics.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_other_columns_preserved,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    write_corpus,
)


def shard_sizes(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(num_shards)]


def test_edge_case_rows_get_unique_deterministic_slots(spark):
    documents_df = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    sharded_rows = assign_shards(documents_df, 4).collect()
    assert shard_sizes(sharded_rows, 4) == [4, 4, 3, 3]
    assert_other_columns_preserved(sharded_rows[0], "shard", "slot")
    rerun_df = assign_shards(
        make_documents_df(
            spark, make_edge_case_rows()[::-1], clashing=True
        ).repartition(5),
        4,
    )
    assert_same_rows(collect_rows(rerun_df), list(map(tuple, sharded_rows)))


def test_rows_map_to_next_ring_node_when_under_capacity(spark):
    ring = build_hash_ring(5, 8)
    df = spark.range(500).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("hash")
    )
    positions = [node.position for node in ring]
    for row in assign_shards(df, 5, virtual_nodes=8, slack=4).collect():
        assert row.shard == ring[bisect_right(positions, row.hash) % len(ring)].shard


def test_adding_a_shard_moves_few_rows_and_stays_balanced(spark):
    df = spark.range(20_003).toDF("doc_id")
    before, after = (
        sorted(assign_shards(df, num_shards).collect()) for num_shards in (16, 17)
    )
    assert set(shard_sizes(before, 16)) == {1250, 1251}
    assert set(shard_sizes(after, 17)) == {1176, 1177}
    assert sum(a.shard != b.shard for a, b in zip(before, after)) < 2 * len(before) / 17


def test_hot_key_overflows_without_exceeding_shard_capacity(spark, monkeypatch):
    monkeypatch.setattr("estate_analytics.llm.sharding.ROWS_PER_BLOCK", 50)
    df = spark.range(2400).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, null, id) AS site"
    )
    sizes = shard_sizes(assign_shards(df, 8, key="site", slack=0.25).collect(), 8)
    assert (sum(sizes), max(sizes)) == (2400, 375)


def test_write_shards_partitions_report_by_shard(spark, tmp_path):
    report_df = queries.ring_shards(
        spark, write_corpus(tmp_path, make_document_rows([None, "é"]))
    )
    write_shards(report_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards").orderBy("doc_id")
    assert collect_rows(
        written_df, "size", "text_crc32", "law", "slot", "grown_shard"
    ) == [
        (1, 0, "rows", 0, None),
        (3, 235179326, "rows", 0, None),
    ]
    assert len(list(tmp_path.glob("shards/shard=*"))) == 2


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)


def test_overflow_matches_row_by_row_ring_traversal(spark):
    ring = build_hash_ring(5, 3)
    capacities = [101, 101, 101, 100, 100]
    df = spark.range(503).selectExpr("id AS doc_id", "if(id % 3 = 0, 0, id) AS site")
    df = df.selectExpr(
        "*", "xxhash64(site) AS hash", "xxhash64(xxhash64(doc_id)) AS turn"
    )
    positions = [node.position for node in ring]
    start_nodes = {
        row: bisect_right(positions, row.hash) % len(ring) for row in df.collect()
    }
    hops_by_shard = [[] for _ in capacities]
    assignments = {}
    for hop in range(len(ring)):
        for row in sorted(start_nodes, key=lambda row: (start_nodes[row], row.turn)):
            shard = ring[(start_nodes[row] + hop) % len(ring)].shard
            if row not in assignments and len(hops_by_shard[shard]) < capacities[shard]:
                assignments[row] = row.doc_id, shard, len(hops_by_shard[shard])
                hops_by_shard[shard].append(hop)
    assert max(map(max, hops_by_shard)) > 1
    sharded_df = assign_shards(df, 5, key="site", virtual_nodes=3)
    assert_same_rows(
        collect_rows(sharded_df, "doc_id", "shard", "slot"), assignments.values()
    )
