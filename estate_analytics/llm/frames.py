"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
_BYTES_PER_SLICE = 1 << 19


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def row_hash() -> Column:
    """Return a hash of all columns packed into ``row``, for deterministic tie-breaking."""
    return F.xxhash64(F.col("row").cast("string"))


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with ``extra_columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(c.alias(name) for name, c in extra_columns.items()),
    )


def unpack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing same-named columns."""
    retained_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in retained_names),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a query plan literal, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = _BYTES_PER_SLICE
) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // target_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def annotate(
    documents: DataFrame,
    annotator: Callable[..., Iterable[tuple]],
    schema_ddl: str,
    *input_columns: str,
) -> DataFrame:
    """Add the columns that ``annotator`` computes for each text.

    It is called with a small list of UTF-8 encoded texts, plus one list per ``input_columns`` entry.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def annotate_udf(*columns: pa.Array) -> pa.Array:
        results = (
            annotator(*(c[rows].to_pylist() for c in columns))
            for rows in slice_by_bytes(columns[0])
        )
        arrays = [pa.array(list(result), arrow_type) for result in results]
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    # Wrap the UDF in a generator so a filter on the new columns cannot make Spark evaluate it twice.
    new_columns = F.inline(F.array(annotate_udf(text_bytes(), *input_columns)))
    return documents.drop(*schema.names).select("*", new_columns)
