"""Skew-resistant joins that salt hot keys across many tasks.

Adaptive query execution (AQE) detects skew by compressed size, so it misses large groups of
near-identical rows. It also cannot split the right side of a left join, or a join with an
aggregate. These joins salt the most frequent keys instead. They use no broadcast hints, leaving
Spark to choose from runtime statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial, reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.session import (
    get_input_sizes,
    is_broadcastable,
    get_shuffle_partitions,
)

SAMPLED_SHARE = 0.01
_LEAST_SAMPLED_ROWS = 10
_REMEMBERED_SAMPLES = 64
_SALTS_PER_PARTITION = 4
_SALT = "_salt"

# Each sample has its own lock, so different samples can be computed concurrently.
_hot_keys_by_sample: dict[tuple, tuple[Lock, Callable[[], list[int]]]] = {}
_REGISTRATION_LOCK = Lock()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: Column | str,
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
    hot: list[int] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using an inner, left or anti join.

    Unless either side is broadcastable, hot keys are detected by sampling. Their rows are salted by
    ``row_id`` and the matching lookup row is replicated for each salt. Sampling affects only
    partition balance, never results. If ``rows`` is expensive to compute, pass ``keys_like`` to
    sample instead. Pass precomputed key hashes as ``hot`` to skip sampling.
    """
    if hot is None:
        sample_source = rows if keys_like is None else keys_like
        hot = [] if is_broadcastable(table) else hot_keys(sample_source, keys)
    return _salted_join(rows, table, keys, how, hot, row_id, nulls_match)


def left_join_children(
    parents: DataFrame, children: DataFrame, key: str, *, child_id: str
) -> DataFrame:
    """Left-join parents to their children, salting keys that have a large share of the children."""
    hot = hot_keys(children, [key])
    if not hot:
        return parents.join(children, key, "left")
    matched = _salted_join(
        children, parents, [key], "inner", hot, child_id, nulls_match=False
    )
    return anti_join_children(parents, children, key).unionByName(
        matched, allowMissingColumns=True
    )


def anti_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Return parents with no children. Child keys are deduplicated per task before the shuffle."""
    return parents.join(children.select(key).distinct(), key, "left_anti")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on the named columns using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, parts)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys estimated to fill more than half a shuffle partition each.

    Results are cached. Reports in a job share their source DataFrames, so they also share one
    sample per table and key.
    """
    if is_broadcastable(rows):
        return []
    sample = rows.select(F.xxhash64(*keys).alias("hash")).sample(
        fraction=SAMPLED_SHARE, seed=0
    )
    half_partitions = 2 * get_shuffle_partitions(rows.sparkSession)
    cache_key = (sample.semanticHash(), get_input_sizes(sample), half_partitions)
    with _REGISTRATION_LOCK:
        if (
            cache_key not in _hot_keys_by_sample
            and len(_hot_keys_by_sample) >= _REMEMBERED_SAMPLES
        ):
            _hot_keys_by_sample.clear()
        get_hot_keys = cache(partial(_above_share, sample, half_partitions))
        sample_lock, get_hot_keys = _hot_keys_by_sample.setdefault(
            cache_key, (Lock(), get_hot_keys)
        )
    with sample_lock:
        return get_hot_keys()


def hot_keys_from_counts(
    table: DataFrame, keys: Sequence[str], count: str
) -> list[int]:
    """Like ``hot_keys``, but using exact per-key row counts from the column named by ``count``."""
    if is_broadcastable(table):
        return []
    half_partitions = 2 * get_shuffle_partitions(table.sparkSession)
    total, max_count = table.agg(F.sum(count), F.max(count)).first()
    threshold = max(_LEAST_SAMPLED_ROWS / SAMPLED_SHARE, (total or 0) / half_partitions)
    if (max_count or 0) < threshold:
        return []
    hashes = table.filter(F.col(count) >= threshold).select(F.xxhash64(*keys))
    return [key for (key,) in hashes.collect()]


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt values used for each hot key."""
    return _SALTS_PER_PARTITION * get_shuffle_partitions(spark)


def _above_share(sample: DataFrame, parts: int) -> list[int]:
    """Return the hashes with at least ``1 / parts`` of the sample. At most ``parts`` qualify."""
    counts = dict(
        sample.rollup("hash").count().orderBy(F.desc("count")).take(parts + 1)
    )
    threshold = max(_LEAST_SAMPLED_ROWS, counts.pop(None, 0) / parts)
    return [key for key, count in counts.items() if count >= threshold]


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: list[int],
    row_id: Column | str,
    nulls_match: bool,
) -> DataFrame:
    if hot:
        salt_count = get_salt_count(rows.sparkSession)
        # Equal values only have equal hashes if their types match on both sides.
        schema = rows.schema.toNullable()
        typed_keys = [F.col(key).try_cast(schema[key].dataType) for key in keys]
        salts_for_key = F.when(F.xxhash64(*typed_keys).isin(hot), salt_count).otherwise(
            1
        )
        rows = rows.withColumn(_SALT, F.pmod(F.hash(row_id), salts_for_key))
        table = table.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), salts_for_key - 1))
        )
        keys = [*keys, _SALT]
    if nulls_match:
        return join_null_safe(rows, table, keys, how).drop(_SALT)
    return rows.join(table, list(keys), how).drop(_SALT)
