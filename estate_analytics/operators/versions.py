"""Build SCD Type 2 versions from state snapshots, with skew handling for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.operators.blocks import ROWS_PER_BLOCK, assign_balanced_blocks
from estate_analytics.operators.joins import hot_keys, join_null_safe
from estate_analytics.sinks.scratch import ScratchDir

_BLOCK = "_block"


def build_scd2_versions(
    df: DataFrame,
    key: str,
    time_col: str,
    scratch: ScratchDir,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return rows that differ from the previous row per key, adding ``version`` and ``valid_to``.

    Versions start at 1. ``valid_to`` is the next version's ``time_col``, or null for the latest.
    The input must have at most one row per key and timestamp; null timestamps sort first. Rows of
    hot keys are sorted in blocks, which are then merged using one summary row per block.
    """
    state = F.struct(*(name for name in df.columns if name not in (key, time_col)))
    if not (hot_hashes := hot_keys(df, [key])):
        return _detect_versions(df, [key], time_col, state)
    is_hot = F.xxhash64(key).isin(hot_hashes)
    hot_df = scratch.keep(df.filter(is_hot))
    blocks_df = hot_df.withColumn(
        _BLOCK, assign_balanced_blocks(hot_df, [key, time_col], rows_per_block)
    )
    block_versions = scratch.keep(
        _detect_versions(blocks_df, [key, _BLOCK], time_col, state)
    )
    non_hot_versions = _detect_versions(df.filter(~is_hot), [key], time_col, state)
    return non_hot_versions.unionByName(
        _merge_block_versions(block_versions, key, time_col, state).select(
            non_hot_versions.columns
        )
    )


def _detect_versions(
    df: DataFrame, keys: Sequence[str], time_col: str, state: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(time_col)
    return (
        df.withColumn("_is_repeat", state.eqNullSafe(F.lag(state).over(window)))
        .filter(~F.col("_is_repeat"))
        .select(
            *df.columns,
            F.row_number().over(window).alias("version"),
            F.lead(time_col).over(window).alias("valid_to"),
        )
    )


def _merge_block_versions(
    versions: DataFrame, key: str, time_col: str, state: Column
) -> DataFrame:
    """Merge blocks, dropping a block's first version if it repeats the previous block's last."""
    asc_window, desc_window = (
        Window.partitionBy(key).orderBy(order(_BLOCK)) for order in (F.asc, F.desc)
    )
    earlier_blocks, later_blocks = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    )
    version_struct = F.struct(
        state.alias("state"), F.col(time_col).alias("start"), "valid_to"
    )
    repeats_previous = F.col("first.state").eqNullSafe(F.lag("last").over(asc_window))
    repeat_count = F.col("_repeats")
    first_change = F.when(repeat_count == 0, F.col("first.start")).otherwise(
        F.col("first.valid_to")
    )
    block_summaries = (
        versions.groupBy(key, _BLOCK)
        .agg(
            F.min_by(version_struct, "version").alias("first"),
            F.max_by(state, "version").alias("last"),
            F.max("version").alias("versions"),
        )
        .withColumn("_repeats", repeats_previous.cast("int"))
        .select(
            key,
            _BLOCK,
            repeat_count,
            F.zeroifnull(
                F.sum(F.col("versions") - repeat_count).over(earlier_blocks)
            ).alias("_earlier"),
            F.min(first_change).over(later_blocks).alias("_next_change"),
        )
    )
    return (
        join_null_safe(versions, block_summaries, [key, _BLOCK], "inner")
        .filter(F.col("version") > repeat_count)
        .withColumn(
            "version", (F.col("_earlier") + F.col("version") - repeat_count).cast("int")
        )
        .withColumn("valid_to", F.coalesce("valid_to", "_next_change"))
    )
