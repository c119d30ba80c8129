"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within each source, a running total of expected copy counts, shifted by one random offset, assigns
each document an interval. The document is sampled once per integer in that interval. Documents are
ordered by size, so a source deviates from its target by less than its longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import TypeAlias

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.llm.crowds import has_skewed_key, add_row_ids
from estate_analytics.llm.frames import (
    document_key,
    create_literal_df,
    pack_rows,
    row_hash,
    unpack_rows,
)
from estate_analytics.llm.storage import materialize
from estate_analytics.operators.blocks import ROWS_PER_BLOCK, assign_balanced_blocks
from estate_analytics.operators.joins import join_null_safe, lookup
from estate_analytics.operators.running_totals import (
    assign_surrogate_keys,
    with_total_before,
)
from estate_analytics.session import get_shuffle_partitions

# Either a mapping from source name to weight, where unlisted sources get zero, or a sequence of
# weights assigned round-robin to the sources in code point order, with the null source last.
Weights: TypeAlias = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Expected copies are summed in fixed point so that results do not depend on summation order.
_FRACTION_BITS = 24
_BLOCKS_PER_PARTITION = 8


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with the number of copies of each row.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``key``,
    the join key back to the input row. Sizes are word counts, 0 for null or empty text. The budget,
    ``share`` of the total word count, is allocated to sources by weight. Each source is capped at
    ``max_copies`` times its size, and the excess is redistributed to the others.

    Null is treated as its own source, and a source with no words gets no copies. Duplicate rows and
    rows with null IDs are sampled like any others. The plan is deterministic for a given seed. Text
    is never shuffled, and long documents are counted and sampled without truncation.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    word_counts_df = documents.select(
        _document_source_key().alias("key"),
        "doc_id",
        "source",
        word_count.alias("size"),
    )
    sizes_df = add_row_ids(word_counts_df)
    sources = materialize(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _add_source_targets(
        _add_source_weights(sources, weights), share, max_copies
    )

    order_cols = ["source", "size", "lot", "serial"]
    hashed_df = sizes_df.withColumn("lot", F.xxhash64(F.lit(seed), "key"))
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected_copies = F.round(sampling_rate * 2**_FRACTION_BITS).cast("long")
    cumulative_df = with_total_before(
        lookup(hashed_df, targets, ["source"], row_id="serial", nulls_match=True),
        "before",
        expected_copies,
        keys=["source"],
        order_by=order_cols,
        block=assign_balanced_blocks(
            hashed_df, order_cols, _choose_block_size(sizes_df)
        ),
    )
    start = F.col("before") + F.pmod(
        F.xxhash64(F.lit(seed), "source"), F.lit(2**_FRACTION_BITS)
    )
    copies = F.shiftright(start + expected_copies, _FRACTION_BITS) - F.shiftright(
        start, _FRACTION_BITS
    )
    return cumulative_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "key",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row, with all its columns, as many times as the plan for ``documents`` specifies.

    Copies are split evenly among rows with the same ID, source and text.
    """
    copies_by_key = (
        plan.groupBy("key")
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
        .filter(F.col("copies") > 0)
    )
    ranked_df = _rank_within_key(
        pack_rows(documents, key=_document_source_key()), copies_by_key
    )
    row_copies = F.floor((F.col("copies") + F.col("place")) / F.col("rows")).cast("int")
    return unpack_rows(
        ranked_df.select("row", F.explode(F.array_repeat(F.lit(0), row_copies)))
    )


def _rank_within_key(df: DataFrame, copies_by_key: DataFrame) -> DataFrame:
    """Join rows to their copy counts and add ``place``, the zero-based row number within each ``key``."""
    if not has_skewed_key(df, "key.doc_id"):
        key_window = Window.partitionBy("key").orderBy(row_hash())
        return df.join(copies_by_key, "key").withColumn(
            "place", F.row_number().over(key_window) - 1
        )
    df = add_row_ids(df.withColumn("tie", row_hash()))
    order_cols = ["tie", "serial"]
    block = assign_balanced_blocks(df, order_cols, _choose_block_size(df))
    ranked_df = with_total_before(
        df, "place", F.lit(1), keys=["key"], order_by=order_cols, block=block
    )
    return lookup(ranked_df, copies_by_key, ["key"], row_id="serial", keys_like=df)


def _document_source_key() -> Column:
    return document_key().withField("source", F.col("source"))


def _choose_block_size(df: DataFrame) -> int:
    """Return a block size that gives every partition several blocks, regardless of source skew."""
    num_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return min(ROWS_PER_BLOCK, df.count() // num_blocks + 1)


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        weight_rows = zip(weights, values, strict=True)
        weights_df = create_literal_df(
            sources.sparkSession, weight_rows, "source string, weight double"
        )
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    flagged_df = sources.withColumn("is_null", F.col("source").isNull())
    indexed_df = assign_surrogate_keys(
        flagged_df, ["is_null", "source"], "place", start=0
    )
    weight = F.lit(values)[(F.col("place") % len(values)).cast("int")]
    return materialize(
        indexed_df.select("source", "source_size", weight.alias("weight"))
    )


def _add_source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Set targets by water-filling: raise words per unit weight until uncapped sources fill the budget."""
    max_words = F.col("source_size").cast("double") * max_copies
    weight = F.col("weight")
    scale, next_scale = -1.0, 0.0
    while next_scale is not None and next_scale > scale:
        scale = next_scale
        is_capped = weight * scale >= max_words
        remaining_budget = F.sum(
            F.col("source_size") * share - F.when(is_capped, max_words).otherwise(0.0)
        )
        (next_scale,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
    return sources.select(
        "source", "source_size", F.least(weight * scale, max_words).alias("target")
    )
