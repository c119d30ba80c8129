"""Connected components and PageRank, implemented as joins and aggregations on an edge list."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.operators.joins import hot_keys_from_counts, lookup
from estate_analytics.sinks.scratch import ScratchDir

_STEPS_BETWEEN_CHECKS = 7


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return a ``label`` identifying the component of each ``node`` in the edges ``(a, b)``.

    Uses randomised contraction: each round maps every node to the lowest-hash node among itself
    and its neighbours. On any graph this removes a constant fraction of nodes on average, so it
    takes logarithmically many rounds, each cheaper than the last (Bögeholz, Brand and Todor, 2020).
    """
    a, b = F.col("a"), F.col("b")
    both_directions = F.array(
        F.struct(a.alias("node"), b.alias("other")),
        F.struct(b.alias("node"), a.alias("other")),
    )
    edges = scratch.keep(edges)
    mappings = []
    for seed in count():
        node_hash = F.xxhash64(F.lit(seed), "node")
        other_hash = F.xxhash64(F.lit(seed), "other")
        label = F.when(
            F.min(other_hash) < node_hash, F.min_by("other", other_hash)
        ).otherwise(F.col("node"))
        neighbours = edges.select(F.inline(both_directions)).groupBy("node")
        nodes = scratch.keep(
            neighbours.agg(label.alias("label"), F.count("*").alias("degree"))
        )
        mappings.append(nodes.drop("degree"))
        hot_hashes = hot_keys_from_counts(nodes, ["node"], "degree")
        edges = scratch.keep(_contract_edges(edges, mappings[-1], hot_hashes))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping, labels.toDF("label", "final"), ["label"], "left", row_id="node"
        )
        labels = resolved.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, hot_hashes: list[int]
) -> DataFrame:
    """Relabel both endpoints of each edge, dropping self-loops and duplicates."""
    endpoints = ["label_a", "label_b"]
    with_label_a = lookup(
        edges, mapping.toDF("a", "label_a"), ["a"], row_id="b", hot=hot_hashes
    )
    return (
        lookup(
            with_label_a,
            mapping.toDF("b", "label_b"),
            ["b"],
            row_id="a",
            hot=hot_hashes,
        )
        .filter(F.col("label_a") != F.col("label_b"))
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .distinct()
    )


def page_rank(
    edges: DataFrame,
    scratch: ScratchDir,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return each ``node`` with its ``inflow``, ``outflow`` and weighted PageRank ``score``.

    ``edges`` has one row per ``origin`` and ``target``, a positive ``weight`` and no self-loops.
    Iteration stops once the L1 change in scores over one step is below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = scratch.keep(edges)
    nodes = _flow_totals(edges)
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.withColumn("score", F.lit(None).cast("double"))

    transitions = scratch.keep(_build_transitions(edges, nodes, n_nodes))
    scores = (
        transitions.filter(F.col("origin").isNull())
        .groupBy(F.col("target").alias("node"))
        .agg(F.sum("share").alias("score"))
    )
    delta = tolerance
    while delta >= tolerance:
        for _ in range(_STEPS_BETWEEN_CHECKS):
            scores = _propagate_scores(scores, transitions, damping)
        scores = scratch.keep(scores)
        (delta,) = scores.agg(F.sum(F.abs(F.col("score") - F.col("previous")))).first()
    return nodes.join(scores.drop("previous"), "node")


def _flow_totals(edges: DataFrame) -> DataFrame:
    zero = F.lit(0)
    return (
        edges.select("target", "weight", zero)
        .union(edges.select("origin", zero, "weight"))
        .toDF("node", "inflow", "outflow")
        .groupBy("node")
        .agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"))
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Return the transition probability (``share``) from each ``origin`` to each ``target``.

    Dangling nodes distribute their score to all nodes. To avoid materialising those pairs, a
    virtual null node receives a copy of their incoming score and redistributes it uniformly.
    Zero-weight self-loops give each node access to its previous score.
    """
    virtual_node = F.lit(None)
    transitions = (
        edges.join(nodes, F.col("origin") == F.col("node"))
        .select("origin", "target", (F.col("weight") / F.col("outflow")).alias("share"))
        .union(nodes.select(virtual_node, "node", F.lit(1 / n_nodes)))
    )
    dangling_share = F.sum(F.when(F.col("outflow") == 0, F.col("share")).otherwise(0.0))
    virtual_edges = (
        transitions.join(nodes, F.col("target") == F.col("node"))
        .groupBy("origin")
        .agg(virtual_node, dangling_share)
    )
    return transitions.union(virtual_edges).union(
        nodes.select("node", "node", F.lit(0.0))
    )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Run one PageRank iteration. The virtual null node also distributes the teleport mass."""
    origin, score = F.col("origin"), F.col("score")
    outgoing_score = damping * score + F.when(origin.isNull(), 1 - damping).otherwise(
        0.0
    )
    origin_scores = scores.select(F.col("node").alias("origin"), score)
    return (
        lookup(
            transitions, origin_scores, ["origin"], row_id="target", nulls_match=True
        )
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.sum(outgoing_score * F.col("share")).alias("score"),
            F.max(F.when(origin == F.col("target"), score)).alias("previous"),
        )
    )
