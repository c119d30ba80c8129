"""Connected components for graphs made mostly of stars around low ids, like duplicate clusters."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.storage import Workspace
from estate_analytics.operators.joins import lookup

_MAX_NODES_IN_MEMORY = 500_000


def find_connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each node to the minimum id in its connected component.

    Each input edge points from a ``node`` to a lower ``parent``. The result has the same two
    columns and excludes the root nodes. Each iteration merges the parents of every node with a
    per-partition union-find, then applies pointer jumping. Edges are partitioned by their higher
    endpoint, so a large star is spread across all tasks.
    """
    node, parent = F.col("node"), F.col("parent")
    parent_as_node = F.struct(
        parent.alias("node"), F.lit(None).cast("long").alias("parent")
    )
    endpoints = F.array(F.struct(node, parent), parent_as_node)
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = workspace.keep(
            sorted_edges.mapInArrow(_contract_to_stars, "node long, parent long")
        )
        unresolved = workspace.keep(
            edges.select(F.inline(endpoints))
            .groupBy("node")
            .agg(F.min(parent).alias("above"), F.count("*").alias("roles"))
            .filter(F.col("above").isNotNull() & (F.col("roles") > 1))
            .select(node.alias("parent"), "above")
        )
        if unresolved.isEmpty():
            return edges
        with_grandparents = lookup(edges, unresolved, ["parent"], "left", row_id="node")
        edges = with_grandparents.select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars with the same components, flushing only between nodes."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    def flush_stars() -> pa.RecordBatch:
        columns = {
            "node": list(parents),
            "parent": [find_root(node) for node in parents],
        }
        parents.clear()
        return pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
        )

    prev_node = None
    for batch in batches:
        for node, parent in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            if node != prev_node and len(parents) >= _MAX_NODES_IN_MEMORY:
                yield flush_stars()
            prev_node, (low_root, high_root) = node, sorted(
                (find_root(node), find_root(parent))
            )
            if low_root != high_root:
                parents[high_root] = low_root
    yield flush_stars()
