"""Find similarity edges between groups in a MinHash bucket without materializing candidate pairs.

Each bucket's comparison matrix is split into a grid of tiles. Its rows are the members outside the
main (largest) group and its columns are all members, so the main group is never compared with
itself and every tile fits in one task. The first pass uses only sketches to select candidate
members. The second loads their full shingle sets and emits only the edges that merge groups.

Shared boilerplate can skew a bucket by filling it with unrelated documents. If a grid would have
multiple rows, members with too many unique shingles to match any other member are pruned first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from estate_analytics.llm.minhash import MinHashScheme
from estate_analytics.llm.storage import Workspace
from estate_analytics.operators.joins import lookup

# Target shingle count per tile side. A minimum weight caps the number of short documents per tile.
SIDE_WEIGHT = 2_000_000
_LEAST_WEIGHT = 2_000
_TILE = ("bucket", "row", "column")
_SEAT_FIELDS = """
    bucket long, row long, column long, node long, group long,
    is_main boolean, is_row boolean, is_column boolean
"""


def find_cross_group_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    scheme: MinHashScheme,
    workspace: Workspace,
) -> DataFrame:
    """Return edges between similar groups, from the higher id (``node``) to the lower (``parent``).

    ``members`` has a row per ``bucket`` and ``node``, with the node's ``group`` and set ``size``.
    ``shingle_sets`` has a row per node, with its ``size``, sketch (``outline``) and ``shingles``.
    """
    grids = workspace.keep(_plan_tile_grids(members))
    skewed_buckets = grids.where(F.col("rows") > 1).select(
        "bucket", F.lit(True).alias("is_crowded")
    )
    if not skewed_buckets.isEmpty():
        flagged_members = workspace.keep(
            lookup(members, skewed_buckets, ["bucket"], "left", row_id="node")
        )
        members = workspace.keep(
            _prune_unmatchable_members(flagged_members, shingle_sets, scheme)
        )
        grids = _plan_tile_grids(members)
    tile_members = _seats(members, grids).join(
        shingle_sets.select("node", "outline"), "node"
    )
    candidates = workspace.keep(
        _map_tiles(
            tile_members, partial(_select_candidate_members, scheme), _SEAT_FIELDS
        )
    )
    with_shingles = candidates.join(shingle_sets, "node")
    return workspace.keep(
        _map_tiles(
            with_shingles, partial(_find_tile_edges, scheme), "node long, parent long"
        )
    )


def _plan_tile_grids(members: DataFrame) -> DataFrame:
    """Return ``main_group`` and the grid's ``rows`` and ``columns`` for each multi-group bucket."""
    total_weight = F.sum("weight")
    main_group = F.max(F.struct("weight", "group"))
    return (
        members.groupBy("bucket", "group")
        .agg(F.sum(F.greatest("size", F.lit(_LEAST_WEIGHT))).alias("weight"))
        .groupBy("bucket")
        .agg(
            main_group["group"].alias("main_group"),
            F.ceil((total_weight - main_group["weight"]) / SIDE_WEIGHT).alias("rows"),
            F.ceil(total_weight / SIDE_WEIGHT).alias("columns"),
        )
        .where(F.col("rows") > 0)
    )


def _prune_unmatchable_members(
    members: DataFrame, shingle_sets: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Drop members of skewed buckets that cannot reach the similarity threshold.

    A shingle found in only one of these members cannot contribute to any pair's overlap.
    """

    @F.arrow_udf("array<long>")
    def unpack_shingles(packed: pa.Array) -> pa.Array:
        arrays = [np.frombuffer(shingles.as_buffer(), np.int64) for shingles in packed]
        return pa.array(arrays, pa.list_(pa.int64()))

    skewed_sets = shingle_sets.join(
        members.where("is_crowded").select("node").distinct(), "node"
    )
    unmatchable_nodes = (
        skewed_sets.select(
            "node", F.explode(unpack_shingles("shingles")).alias("shingle")
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .where(F.col("node") == F.col("last"))
        .groupBy("node")
        .count()
        .join(shingle_sets.select("node", "size"), "node")
        .where(
            100 * (F.col("size") - F.col("count")) < scheme.min_percent * F.col("size")
        )
        .select("node", F.lit(True).alias("is_crowded"))
    )
    return members.join(unmatchable_nodes, ["node", "is_crowded"], "left_anti")


def _seats(members: DataFrame, grids: DataFrame) -> DataFrame:
    """Replicate each member once per tile it belongs to, dropping buckets that have no grid."""
    assigned_row, assigned_column = (
        F.pmod(F.xxhash64("node"), F.col(axis)) for axis in ("rows", "columns")
    )
    all_rows, all_columns = (
        F.sequence(F.lit(0), F.col(axis) - 1) for axis in ("rows", "columns")
    )
    columns = F.when(F.col("is_row"), all_columns).otherwise(F.array(assigned_column))
    return (
        lookup(members, grids, ["bucket"], row_id="node")
        .withColumn("is_main", F.col("group") == F.col("main_group"))
        .withColumn("row", F.explode(all_rows))
        .withColumn("is_row", ~F.col("is_main") & (F.col("row") == assigned_row))
        .withColumn("column", F.explode(columns))
        .withColumn("is_column", F.col("column") == assigned_column)
        .select(*StructType.fromDDL(_SEAT_FIELDS).names)
    )


def _map_tiles(
    tile_members: DataFrame, func: Callable[[list[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` per tile, streaming sorted partitions as most tiles are too small to send alone."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        results = chain.from_iterable(
            func(list(tile)) for _, tile in groupby(rows, itemgetter(*_TILE))
        )
        while chunk := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        tile_members.repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
        .mapInArrow(process_partition, schema)
    )


def _find_tile_candidates(
    scheme: MinHashScheme, tile: list[dict]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row of the tile with the columns from other groups that pass the sketch filter."""
    sketches = np.array(
        [np.frombuffer(member["outline"], np.uint64) for member in tile]
    )
    fields = ("group", "is_main", "is_row", "is_column")
    groups, is_main, is_row, is_column = (
        np.array([member[f] for member in tile]) for f in fields
    )
    for row in np.flatnonzero(is_row):
        # Pairs outside the main group appear twice in the grid, so compare in one direction only.
        columns = np.flatnonzero(is_column & (is_main | (groups < groups[row])))
        yield row, columns[scheme.may_be_similar(sketches[row], sketches[columns])]


def _select_candidate_members(
    scheme: MinHashScheme, tile: list[dict]
) -> Iterator[dict]:
    is_candidate = np.zeros(len(tile), bool)
    for row, columns in _find_tile_candidates(scheme, tile):
        is_candidate[row] |= len(columns) > 0
        is_candidate[columns] = True
    return (tile[index] for index in np.flatnonzero(is_candidate))


def _find_tile_edges(scheme: MinHashScheme, tile: list[dict]) -> Iterator[dict]:
    shingle_sets = [np.frombuffer(member["shingles"], np.uint64) for member in tile]
    groups = np.array([member["group"] for member in tile])
    for row, columns in _find_tile_candidates(scheme, tile):
        row_group = groups[row]
        if len(columns := columns[groups[columns] != row_group]):
            matches = columns[
                scheme.are_similar(
                    shingle_sets[row], [shingle_sets[column] for column in columns]
                )
            ]
            for other_group in np.unique(groups[matches]):
                groups[groups == other_group] = row_group
                yield {
                    "node": max(row_group, other_group),
                    "parent": min(row_group, other_group),
                }
