"""Fuzzy join on edit distance, using symmetric-delete blocking to avoid a cross join.

Two strings within k edits become equal after deleting at most k code points from each, and so do
their prefixes of any fixed length. Strings are therefore joined on all deletion variants of their
prefix, and the full distance is computed only for the resulting candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.operators.joins import lookup

# Limits the number of blocking keys for a long string without losing any matches.
_BLOCKING_KEY_LENGTH = 24


def join_by_edit_distance(
    texts: DataFrame, names: DataFrame, max_edits: int
) -> DataFrame:
    """Return distinct ``text``, ``name`` pairs with Levenshtein ``distance`` <= ``max_edits``."""
    keyed_texts, keyed_names = (
        side.select(column)
        .distinct()
        .withColumn("key", F.explode(_blocking_keys(column, max_edits)))
        for side, column in ((texts, "text"), (names, "name"))
    )
    return (
        lookup(keyed_texts, keyed_names, ["key"], row_id="text")
        .select(
            "text", "name", F.levenshtein("text", "name", max_edits).alias("distance")
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _blocking_keys(column: str, max_edits: int) -> Column:
    def deletion_variants(text: Column) -> Column:
        # Include one position past the end so the unmodified string is also a variant.
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(
            positions, lambda position: F.overlay(text, F.lit(""), position, 1)
        )

    variants = F.array(F.left(column, F.lit(_BLOCKING_KEY_LENGTH)))
    for _ in range(max_edits):
        variants = F.array_distinct(F.flatten(F.transform(variants, deletion_variants)))
    return F.transform(
        variants, lambda text: F.when(text.isNotNull(), F.xxhash64(text))
    )
