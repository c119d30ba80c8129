"""Comparing two large tables by content, joining only the key ranges in which they differ.

Each range of keys has a digest: the sum of its rows' hashes, which tasks add up before any shuffle.
Ranges with equal digests on both sides are done with. The others are divided and compared again,
down a tree, until what is left is hardly more than the rows that differ.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from estate_analytics.sinks.scratch import Scratch

log = logging.getLogger(__name__)

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
_BITS_PER_LEVEL = 10
# A further level is worth its scan only if it could spare this many rows for each difference.
_ROWS_PER_DIFFERENCE = 32


def row_digest(columns: Sequence[Column]) -> Column:
    """A 64-bit hash of the values that can be summed. It tells which of them are null."""
    return F.xxhash64(*columns, *(column.isNull() for column in columns)).cast(
        "decimal(20,0)"
    )


def table_differences(
    before: DataFrame, after: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Each ``key`` whose rows differ, its ``outcome``, its ``changed_columns`` and both rows.

    The tables must have the same columns and one row per key. Null equals null, in keys too. They
    are read a few times, so copy a source first that might change in the meantime.
    """
    if sorted(before.dtypes) != sorted(after.dtypes):
        unequal = sorted(set(before.dtypes) ^ set(after.dtypes))
        raise ValueError(f"the tables differ in their columns: {unequal}")
    suspects = suspect_rows(before, after, keys, scratch)
    key = F.struct(*(F.col("row")[name].alias(name) for name in keys)).alias("key")
    earlier, later = (
        suspects.filter(F.col("sign") == sign).select(key, F.col("row").alias(side))
        for side, sign in (("before", -1), ("after", 1))
    )
    old, new = F.col("before"), F.col("after")
    outcome = F.when(old.isNull(), ADDED).when(new.isNull(), REMOVED).otherwise(CHANGED)
    names = F.array(
        *(F.when(~old[name].eqNullSafe(new[name]), name) for name in before.columns)
    )
    changed_columns = F.when(outcome == CHANGED, F.array_compact(names))
    return (
        earlier.join(later, "key", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "key",
            outcome.alias("outcome"),
            changed_columns.alias("changed_columns"),
            old,
            new,
        )
    )


def suspect_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Each ``row`` of a range that differs, with the ``sign`` -1 if it is before and 1 if after.

    A whole number is its own place among the keys, so neighbouring changes share their ranges.
    Any other key is placed by its hash.
    """
    values = {name: F.col("row")[name] for name in before.columns}
    is_number = len(keys) == 1 and isinstance(
        before.schema[keys[0]].dataType, IntegralType
    )
    place = (
        values[keys[0]].cast("long")
        if is_number
        else F.xxhash64(*map(values.get, keys))
    )
    place = F.coalesce(place, F.lit(0))
    earlier, later = (
        side.select(F.struct(*before.columns).alias("row"), F.lit(sign).alias("sign"))
        for side, sign in ((before, -1), (after, 1))
    )
    suspects = scanned = earlier.unionByName(later)
    n_scanned, low, high = scanned.agg(F.count("*"), F.min(place), F.max(place)).first()
    n_suspects = n_scanned
    differences = 1
    bits = (high - low).bit_length() if n_scanned else 0
    while bits and n_suspects > _ROWS_PER_DIFFERENCE * differences:
        bits = max(0, bits - _BITS_PER_LEVEL)
        own_range = F.shiftright(place, bits)
        balances = suspects.groupBy(own_range.alias("range")).agg(
            F.count("*").alias("rows"),
            F.abs(F.sum("sign")).alias("surplus"),
            F.sum(F.col("sign") * row_digest(list(values.values()))).alias("digest"),
        )
        unequal = scratch.keep(
            balances.filter((F.col("surplus") != 0) | (F.col("digest") != 0))
        )
        totals = unequal.agg(
            F.sum("rows"), F.sum(F.greatest("surplus", F.lit(1)))
        ).first()
        n_suspects, differences = (total or 0 for total in totals)
        log.info("ranges of 2^%d keys leave %d rows to compare", bits, n_suspects)
        suspects = scanned.join(unequal, own_range == F.col("range"), "left_semi")
        if n_suspects < n_scanned / 2:
            suspects = scanned = scratch.keep(suspects)
            n_scanned = n_suspects
    return suspects
