"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring, and a row maps to the first node clockwise from
its key's hash. If that node's shard is full, the row overflows clockwise to the next shard with
spare capacity. All rows on an arc probe the same sequence of nodes, so overflow is computed from
per-arc row counts, and a row's rank within its arc determines its shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from estate_analytics.llm.crowds import has_skewed_key, add_row_ids
from estate_analytics.llm.frames import (
    create_literal_df,
    pack_rows,
    row_hash,
    unpack_rows,
)
from estate_analytics.operators.blocks import (
    ROWS_PER_BLOCK,
    count_at_or_below,
    assign_balanced_blocks,
)
from estate_analytics.operators.running_totals import with_total_before

_RUN_SCHEMA = "arc int, first_rank long, length long, shard int, first_slot long"


class VirtualNode(NamedTuple):
    """A point on the hash ring. The arc ending at a node shares that node's index."""

    position: int
    shard: int


def build_hash_ring(shards: int, virtual_nodes: int) -> list[VirtualNode]:
    """Return the virtual nodes in clockwise order. Adding a shard never moves existing nodes."""
    return sorted(
        VirtualNode(xxh3_64_intdigest(f"{shard}/{node}") - 2**63, shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def assign_shards(
    documents: DataFrame,
    shards: int,
    *,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Slots are zero-based and contiguous within each shard.

    No shard exceeds the mean row count by more than the fraction ``slack``, rounded up. With zero
    slack, shard sizes differ by at most one; with more, fewer rows move when a shard is added.

    Null keys are treated like any other key. Rows sharing a key, including duplicates, each get
    their own slot, and a hot key overflows into other shards. Regardless of table size, at most one
    row per virtual node plus one per shard is collected and broadcast. Shards are balanced by row
    count, so a null, empty or very long text still counts as one row.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = build_hash_ring(shards, virtual_nodes)
    packed_df = pack_rows(
        documents, arc=_find_arc_index(F.xxhash64(key), ring), turn=F.xxhash64("doc_id")
    )
    arc_counts = dict(packed_df.groupBy("arc").count().collect())
    total_capacity = math.ceil(sum(arc_counts.values()) * (1 + slack))
    capacities = [
        total_capacity // shards + (shard < total_capacity % shards)
        for shard in range(shards)
    ]
    runs_df = create_literal_df(
        documents.sparkSession,
        _route_arcs_to_shards(ring, arc_counts, capacities),
        _RUN_SCHEMA,
    )

    ranked_df = _rank_within_arc(packed_df, max(arc_counts.values(), default=0))
    offset = F.col("rank") - F.col("first_rank")
    routed_df = ranked_df.join(F.broadcast(runs_df), "arc").filter(
        (offset >= 0) & (offset < F.col("length"))
    )
    return unpack_rows(
        routed_df, shard=F.col("shard"), slot=F.col("first_slot") + offset
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned by shard, with consecutive slots in each file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _rank_within_arc(df: DataFrame, max_arc_count: int) -> DataFrame:
    """Add each row's zero-based ``rank`` within its arc, computed in blocks of bounded size."""
    # Rehash, because ids on the same arc have nearly identical initial hashes.
    df = df.withColumns({"turn": F.xxhash64("turn"), "tie": row_hash()})
    if has_skewed_key(df, "turn"):
        df = add_row_ids(df)
        order_cols = ["turn", "tie", "serial"]
        block = assign_balanced_blocks(df, ["arc", *order_cols], ROWS_PER_BLOCK)
    else:
        block_bits = max(1, (max_arc_count // ROWS_PER_BLOCK).bit_length())
        order_cols = ["turn", "tie"]
        block = F.shiftright("turn", 64 - block_bits)
    return with_total_before(
        df, "rank", F.lit(1), keys=["arc"], order_by=order_cols, block=block
    )


def _find_arc_index(position: Column, ring: list[VirtualNode]) -> Column:
    node_positions = F.from_json(
        F.lit(str([node.position for node in ring])), "array<long>"
    )
    return count_at_or_below(node_positions, len(ring), position) % len(ring)


def _route_arcs_to_shards(
    ring: list[VirtualNode], arc_counts: dict[int, int], capacities: list[int]
) -> Iterator[tuple]:
    """Yield each arc's runs of ranks with their shard. A shard's own arcs take priority."""
    shard_sizes = [0] * len(capacities)
    pending = dict(sorted(arc_counts.items()))
    for hop in count():
        if not pending:
            return
        for arc, remaining in pending.items():
            shard = ring[(arc + hop) % len(ring)].shard
            if run_length := min(remaining, capacities[shard] - shard_sizes[shard]):
                yield arc, arc_counts[arc] - remaining, run_length, shard, shard_sizes[
                    shard
                ]
                shard_sizes[shard] += run_length
                pending[arc] -= run_length
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
