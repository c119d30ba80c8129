"""Helpers for data skew caused by heavily repeated or null ids.

Hot keys are detected from a sample of the ids, without reading any text. Detection only affects how
the work is partitioned, never the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.storage import materialize
from estate_analytics.operators.joins import hot_keys, lookup


def has_skewed_key(df: DataFrame, id_column: str = "doc_id") -> bool:
    """Return whether any id, including null, has enough rows to fill half a partition."""
    return bool(hot_keys(df, [id_column]))


def add_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique row id, ``serial``, and materialize it so it is stable across retries."""
    return materialize(df.withColumn("serial", F.monotonically_increasing_id()))


def salted_partition_key(column: str) -> Column:
    """Return a hash of the column salted with the input partition id, to spread out hot keys."""
    return F.xxhash64(column, F.spark_partition_id())


def join_by_document_key(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner", *, on: str = "key"
) -> DataFrame:
    """Join documents to a table with one row per document ``key``, or per key digest ``on``."""
    if not has_skewed_key(df, "key.doc_id"):
        return df.join(lookup_df, on, how)
    return lookup(df, lookup_df, [on], how, row_id=salted_partition_key(on))
