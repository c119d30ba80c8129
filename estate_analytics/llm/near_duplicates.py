"""Near-duplicate detection with MinHash LSH, using odd sketches to prefilter candidate pairs.

Documents with identical shingle sets are deduplicated first. Each member of an LSH bucket is then
compared with the bucket's minimum node, which connects even a very large cluster of near duplicates
in linear time. Buckets that still span several components get a cross-component comparison, in
tiles of bounded size, so no edge is missed. Full shingle sets are fetched only for candidates that
pass the sketch filter, and every edge is verified against the full sets.

The search uses surrogate ids for the distinct sets, so duplicate doc ids never cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from estate_analytics.llm.components import find_connected_components
from estate_analytics.llm.crowds import join_by_document_key, salted_partition_key
from estate_analytics.llm.frames import (
    KEY_TYPE,
    annotate,
    document_key,
    pack_rows,
    row_hash,
    unpack_rows,
)
from estate_analytics.llm.minhash import MinHashScheme
from estate_analytics.llm.storage import Workspace, materialize
from estate_analytics.llm.tiles import find_cross_group_edges
from estate_analytics.operators.joins import lookup
from estate_analytics.session import default_settings

# Python workers hold on to the memory used by their largest batch, even during later stages.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_SIGNATURE_SCHEMA = "n_shingles long, digest binary, buckets array<long>"
_SHINGLE_SET_SCHEMA = "size long, outline binary, shingles binary"


def group_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two documents are connected if their word shingle sets, after ASCII lowercasing, meet the
    scheme's Jaccard similarity threshold. ``component_id`` is the minimum id in the connected
    component, and the document with that id is kept. Texts that are null or have no words get no
    edges. Neither do rows with a null id, which are kept with a null component. Rows with the same
    id share their edges. Memory use per document is linear in the text length.
    """
    texts = documents.select(document_key().cast(KEY_TYPE).alias("key"), "text")
    with Workspace(documents.sparkSession) as workspace:
        with_signatures = annotate(
            texts, partial(_compute_signatures, scheme), _SIGNATURE_SCHEMA
        )
        signatures = workspace.keep(with_signatures.drop("text"))
        components = _find_duplicate_components(texts, signatures, scheme, workspace)
        shingle_counts = signatures.select(
            F.col("key.doc_id").alias("node"), "n_shingles"
        )
        return materialize(
            lookup(
                shingle_counts,
                components,
                ["node"],
                "left",
                row_id=salted_partition_key("node"),
            ).select(
                F.col("node").alias("doc_id"),
                "n_shingles",
                F.coalesce("parent", "node").alias("component_id"),
                F.col("parent").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Keep one unmodified row per group, even if its id is duplicated, plus all null-id rows."""
    with default_settings(documents.sparkSession, _SMALL_BATCH_CONF):
        groups = group_near_duplicates(documents, scheme).dropna(subset="doc_id")
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    packed_rows = pack_rows(documents, doc_id=F.col("doc_id").cast("long"))
    join_rows = partial(
        lookup, packed_rows, keys=["doc_id"], row_id=salted_partition_key("doc_id")
    )
    retained_rows = join_rows(duplicate_ids, how="left_anti")
    ids_to_dedupe = duplicate_ids.filter("kept")
    if not ids_to_dedupe.isEmpty():
        deduped_rows = (
            join_rows(ids_to_dedupe)
            .groupBy("doc_id")
            .agg(F.min_by("row", row_hash()).alias("row"))
        )
        retained_rows = retained_rows.unionByName(deduped_rows)
    return unpack_rows(retained_rows)


def _find_duplicate_components(
    texts: DataFrame, signatures: DataFrame, scheme: MinHashScheme, workspace: Workspace
) -> DataFrame:
    """Map each non-root id (``node``) to the minimum id in its component (``parent``)."""
    valid_signatures = signatures.filter(
        F.col("key.doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_sets = workspace.keep(_deduplicate_shingle_sets(valid_signatures))
    bucket_members = workspace.keep(_find_shared_buckets(distinct_sets))
    candidate_texts = _lookup_node_texts(
        bucket_members.select("node").distinct(), distinct_sets, texts
    )
    shingle_sets = workspace.keep(
        annotate(
            candidate_texts, partial(_compute_shingle_sets, scheme), _SHINGLE_SET_SCHEMA
        ).drop("text")
    )

    candidate_pairs = workspace.keep(_build_edges(bucket_members).distinct())
    prefiltered_pairs = workspace.keep(
        _build_edges(
            _filter_pairs(
                candidate_pairs, shingle_sets, "outline", scheme.may_be_similar
            )
        )
    )
    similar_pairs = _filter_pairs(
        prefiltered_pairs,
        shingle_sets,
        "shingles",
        lambda a, b: scheme.are_similar(a, [b])[0],
    )
    edges = _build_exact_duplicate_edges(valid_signatures, distinct_sets).unionByName(
        _build_edges(similar_pairs, "node_id", "parent_id")
    )
    components = find_connected_components(edges, workspace)

    # Each bucket's minimum node has already been compared with all its other members.
    remaining_members = bucket_members.filter(F.col("node") != F.col("parent")).drop(
        "parent"
    )
    grouped_members = workspace.keep(
        remaining_members.join(_assign_groups(shingle_sets, components), "node")
    )
    cross_edges = find_cross_group_edges(
        grouped_members, shingle_sets.drop("doc_id"), scheme, workspace
    )
    return (
        components
        if cross_edges.isEmpty()
        else find_connected_components(components.unionByName(cross_edges), workspace)
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return each distinct set with its minimum ``key`` and a ``node`` id ordered by that key."""
    return (
        signatures.groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("rows"),
        )
        .orderBy("key.doc_id", "key.text_hash")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_exact_duplicate_edges(
    signatures: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Build edges from each id to the minimum id with the same shingle set."""
    doc_id = F.col("key.doc_id")
    duplicated_sets = distinct_sets.filter(F.col("rows") > 1).select(
        "digest", doc_id.alias("parent")
    )
    doc_digests = signatures.select("digest", doc_id.alias("node"))
    return _build_edges(
        lookup(
            doc_digests,
            duplicated_sets,
            ["digest"],
            row_id=salted_partition_key("node"),
        )
    ).distinct()


def _lookup_node_texts(
    nodes: DataFrame, distinct_sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return one ``doc_id`` and ``text`` for each node."""
    node_keys = distinct_sets.select("key", "node").join(nodes, "node", "left_semi")
    return (
        join_by_document_key(texts, node_keys)
        .dropDuplicates(["key"])
        .select("node", "key.doc_id", "text")
    )


def _assign_groups(shingle_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return each ``node`` with its set ``size`` and its component's minimum id as ``group``."""
    set_sizes = shingle_sets.select("node", "doc_id", "size")
    parents = components.withColumnRenamed("node", "doc_id")
    return lookup(set_sizes, parents, ["doc_id"], "left", row_id="node").select(
        "node", "size", F.coalesce("parent", "doc_id").alias("group")
    )


def _build_edges(
    pairs: DataFrame, src_col: str = "node", dst_col: str = "parent"
) -> DataFrame:
    return pairs.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )


def _find_shared_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return each ``node`` of each multi-node ``bucket``, with the minimum node as ``parent``."""
    node_buckets = distinct_sets.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("parent"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return lookup(node_buckets, shared_buckets.drop("size"), ["bucket"], row_id="node")


def _filter_pairs(
    pairs: DataFrame,
    shingle_sets: DataFrame,
    value_col: str,
    predicate: Callable[[np.ndarray, np.ndarray], bool],
) -> DataFrame:
    """Filter pairs by ``predicate`` on ``value_col``, adding ``node_id`` and ``parent_id``."""

    @F.arrow_udf("boolean")
    def apply_predicate(*columns: pa.Array) -> pa.Array:
        arrays = (
            [np.frombuffer(value.as_buffer(), np.uint64) for value in column]
            for column in columns
        )
        return pa.array(map(predicate, *arrays), pa.bool_())

    def select_values(side: str) -> DataFrame:
        return shingle_sets.select("node", "doc_id", value_col).toDF(
            side, f"{side}_id", f"{side}_value"
        )

    with_node_values = lookup(pairs, select_values("node"), ["node"], row_id="parent")
    with_both_values = lookup(
        with_node_values,
        select_values("parent"),
        ["parent"],
        row_id="node",
        keys_like=pairs,
    )
    return with_both_values.filter(apply_predicate("node_value", "parent_value"))


def _compute_signatures(scheme: MinHashScheme, texts: list[bytes]) -> Iterator[tuple]:
    for shingles in map(scheme.shingles, texts):
        yield len(shingles), xxh3_128_digest(shingles), scheme.band_keys(shingles)


def _compute_shingle_sets(scheme: MinHashScheme, texts: list[bytes]) -> Iterator[tuple]:
    for shingles in map(scheme.shingles, texts):
        yield len(shingles), scheme.outline(shingles).tobytes(), shingles.tobytes()
