"""Group misspelled words under much more frequent words at edit distance 1.

Two words whose single edit falls within a segment share the prefix and suffix around that segment.
The vocabulary is therefore partitioned into blocks of words that match outside one half of the
word, and each block is sorted and scanned (``edit_scan``). If a block is too large for one task,
its segment is bisected repeatedly until it fits. Every matching pair belongs to exactly one block,
so no pair is missed or double-counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.edit_scan import SortedStringIndex
from estate_analytics.llm.storage import Workspace, materialize
from estate_analytics.operators.joins import lookup, union_all
from estate_analytics.session import get_shuffle_partitions

# Regex character class for ASCII and Latin-1 letters.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
_MATCH_SCHEMA_DDL = "word string, n_near long, nearest string, nearest_n long"
_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "nearest": pa.string(),
        "nearest_n": pa.int64(),
    }
)
_MATCHES_PER_BATCH = 10_000


def extract_words(documents: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return a ``doc_id`` and ``word`` for each maximal run of ``letters``, with A-Z lowercased.

    Null or empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are
    ignored. Each text is processed whole in a single pass, regardless of its length.
    """
    matches = F.regexp_extract_all("text", F.lit(f"{letters}+"), 0)
    lowercased = F.translate("word", ascii_uppercase, ascii_lowercase)
    # translate() is slow, so skip it for the majority of words that have no uppercase letters.
    word = F.when(F.col("word").rlike("[A-Z]"), lowercased).otherwise(F.col("word"))
    # With a plain explode, Spark infers a filter that would evaluate the regex a second time.
    exploded = documents.select("doc_id", F.explode_outer(matches).alias("word"))
    return exploded.filter(F.col("word").isNotNull()).withColumn("word", word)


def group_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 6,
    min_count: int = 5,
    ratio: int = 5,
    words_per_block: int = 2_000,
) -> DataFrame:
    """Return one row per ``word`` that meets ``min_length`` and ``min_count``, with count ``n``.

    ``n_near`` is the number of qualifying words that differ from it by exactly one code point
    insertion, deletion or substitution. The most frequent of these neighbors, with ties broken by
    code point order, is its canonical ``form`` if that neighbor's count ``form_n`` is at least
    ``ratio`` times ``n``. Otherwise both columns are null. ``root`` is the last word in the chain
    of forms, or the word itself if it has no form.

    Null words and other columns are ignored, and empty input produces no rows. Processing time for
    a very long word is linear in its length. ``words_per_block`` only affects how the work is
    partitioned.
    """
    if ratio <= 1:
        raise ValueError(
            "ratio must be above 1, or two words could be each other's form"
        )
    with Workspace(occurrences.sparkSession) as workspace:
        vocabulary = workspace.keep(
            occurrences.filter(F.length("word") >= max(1, min_length))
            .groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_count)
        )
        most_frequent = F.min(
            F.struct((-F.col("nearest_n")).alias("rarity"), "nearest")
        )
        neighbor_stats = (
            _build_candidate_blocks(vocabulary, min_length, words_per_block, workspace)
            .mapInArrow(_scan_blocks, _MATCH_SCHEMA_DDL)
            .groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), most_frequent.alias("best"))
        )
        has_form = -F.col("best.rarity") >= ratio * F.col("n")
        words = vocabulary.join(neighbor_stats, "word", "left").select(
            "word",
            F.when(has_form, F.col("best.nearest")).alias("form"),
            F.when(has_form, F.col("best.nearest"))
            .otherwise(F.col("word"))
            .alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, -F.col("best.rarity")).alias("form_n"),
        )
        return materialize(_resolve_roots(workspace.keep(words), workspace))


def _build_candidate_blocks(
    vocabulary: DataFrame, min_length: int, words_per_block: int, workspace: Workspace
) -> DataFrame:
    """Return the sorted ``members`` of each block and the ``width`` of its segment.

    A block contains words of length ``size`` or ``size + 1`` that are identical outside the segment
    from ``start`` to ``end``. If a block cannot be split further, the alphabet bounds its size.
    """
    size = F.col("size")
    start = F.col("start")
    end = F.col("end")
    length = F.length("word")
    affixes = [
        F.left("word", start).alias("head"),
        F.right("word", size - end).alias("tail"),
    ]
    pending = (
        vocabulary.withColumn("size", F.explode(F.array(length, length - 1)))
        .filter(size >= min_length)
        .withColumns({"start": F.lit(0), "end": size})
    )
    completed = []
    while True:
        bisected = pending.select(
            "word", "n", "size", F.inline(_bisect_range(start, end))
        )
        bisected = workspace.keep(
            bisected.withColumn("block", F.struct(size, start, end, *affixes))
        )
        block_sizes = bisected.filter(end - start > 1).groupBy("block").count()
        oversized = workspace.keep(
            block_sizes.filter(F.col("count") > words_per_block).drop("count")
        )
        if oversized.isEmpty():
            break
        completed.append(
            lookup(bisected, oversized, ["block"], "left_anti", row_id="word")
        )
        pending = lookup(bisected, oversized, ["block"], row_id="word")
    segment = F.substring("word", start + 1, end - start + length - size).alias(
        "stretch"
    )
    return (
        union_all([*completed, bisected])
        # The scan is expensive relative to the data size, so AQE must not coalesce the partitions.
        .repartition(get_shuffle_partitions(vocabulary.sparkSession), "block")
        .groupBy("block", (end - start).alias("width"), (end == size).alias("is_last"))
        .agg(
            F.sort_array(F.collect_list(F.struct(segment, "word", "n"))).alias(
                "members"
            )
        )
        .filter(F.size("members") > 1)
        .drop("block")
    )


def _bisect_range(start: Column, end: Column) -> Column:
    middle = F.shiftright(start + end, 1)
    halves = ((start, middle), (middle, end))
    return F.array(
        *(F.struct(lower.alias("start"), upper.alias("end")) for lower, upper in halves)
    )


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matches = []
    for batch in batches:
        for width, is_last, members in zip(
            batch["width"], batch["is_last"], batch["members"]
        ):
            columns = (column.to_pylist() for column in members.values.flatten())
            matches += _find_block_matches(width.as_py(), is_last.as_py(), *columns)
            if len(matches) >= _MATCHES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(matches, _MATCH_ARROW_SCHEMA)
                matches = []
    yield pa.RecordBatch.from_pylist(matches, _MATCH_ARROW_SCHEMA)


def _find_block_matches(
    width: int, is_last: bool, segments: list[str], words: list[str], counts: list[int]
) -> Iterator[dict]:
    """Yield the neighbor count and most frequent neighbor of each word matched in the block."""
    index = SortedStringIndex(segments)
    n_near = [0] * len(words)
    best = [(0, "")] * len(words)
    for i, segment in enumerate(segments):
        for j in index.one_edit_from(segment) if len(segment) == width else ():
            is_longer = len(segments[j]) > width
            # An insertion at the end of this segment is handled by the block for a later segment.
            if is_longer and not is_last and segments[j].startswith(segment):
                continue
            for word_idx, neighbor_idx in ((i, j), (j, i))[: 1 + is_longer]:
                n_near[word_idx] += 1
                best[word_idx] = min(
                    best[word_idx], (-counts[neighbor_idx], words[neighbor_idx])
                )
    for word, neighbor_count, (neg_count, nearest) in zip(
        words, n_near, best, strict=True
    ):
        if neighbor_count:
            yield {
                "word": word,
                "n_near": neighbor_count,
                "nearest": nearest,
                "nearest_n": -neg_count,
            }


def _resolve_roots(words: DataFrame, workspace: Workspace) -> DataFrame:
    """Resolve each word's root by pointer jumping, halving every chain until convergence."""
    columns = words.columns
    while True:
        pointers = (
            words.dropna(subset="form").select("word", "root").toDF("root", "further")
        )
        updated = lookup(words, pointers, ["root"], "left", row_id="word")
        updated = workspace.keep(
            updated.withColumn("root", F.coalesce("further", "root"))
        )
        words = updated.select(*columns)
        if updated.filter(F.col("further").isNotNull()).isEmpty():
            return words
