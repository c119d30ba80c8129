"""Word extraction and hashed shingles as native Spark expressions, for operators without UDFs."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches ASCII letters and digits, plus all non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def extract_words(text: Column | str) -> Column:
    """Split text into words, dropping ASCII punctuation and lowercasing A-Z. Null yields no words."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words that ``extract_words`` would return."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "long"
    )


def explode_shingles(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with ``position``, ``width`` and ``shingle`` hash."""
    # Use an outer explode: Spark infers a filter from an inner one, which would recompute the words.
    exploded_df = df.select("*", F.posexplode_outer("words").alias("position", "word"))
    width = F.explode(F.lit(list(widths))) if len(widths) > 1 else F.lit(widths[0])
    next_words = (
        F.when(F.col("width") > offset, F.get("words", F.col("position") + offset))
        for offset in range(1, max(widths))
    )
    return (
        exploded_df.withColumn("width", width)
        .filter(F.col("position") + F.col("width") <= F.size("words"))
        .withColumn("shingle", F.xxhash64("word", *next_words))
        .drop("word")
    )
