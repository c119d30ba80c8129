"""Detect benchmark contamination with a prefix-filtered set join (Xiao et al., 2008).

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A
matching document must contain all of them, so the rarest shingle serves as the prefix filter and is
the only one joined. Its offset in the window determines the candidate start position. Candidates
that fall outside the document are dropped, and the rest are verified word by word.

The corpus scan emits only shingles that occur in the benchmark. These cover every word a window can
match, so verification does not need the document text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.crowds import join_by_document_key, salted_partition_key
from estate_analytics.llm.frames import document_key, pack_rows, unpack_rows
from estate_analytics.llm.shingles import extract_words, explode_shingles, word_count
from estate_analytics.llm.storage import Workspace, materialize
from estate_analytics.operators.joins import lookup

# Wide enough that common phrases rarely match, even against a large benchmark.
_SHINGLE_WIDTH = 6


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    list_items: bool = True,
    max_broadcast_shingles: int = 10_000_000,
) -> DataFrame:
    """Return ``key``, ``n_hit``, ``item_ids`` and ``contaminated`` for each matching document.

    A word is matched if it is part of an occurrence of ``window`` consecutive words of an item, or
    of an entire shorter item. Matching ignores ASCII case and ASCII punctuation. A document is
    contaminated if at least ``min_percent`` percent of its words are matched. ``item_ids`` are
    sorted as strings.

    Null or empty text in either table has no words. Items with a null id still match but are not
    listed, and duplicate items count once. Each row is evaluated on its own text, so ids may be
    null or duplicated. The benchmark's shingle hashes are broadcast if there are at most
    ``max_broadcast_shingles``; otherwise a shuffle join is used. Candidates are verified as
    separate rows, so a very long or repetitive text needs memory only for its words and, with
    ``list_items``, its distinct items.
    """
    with Workspace(documents.sparkSession) as workspace:
        item_windows = workspace.keep(_build_item_windows(benchmark, window))
        windows = workspace.keep(_deduplicate_windows(item_windows))
        widths = sorted(
            windows.agg(F.collect_set(_effective_shingle_width())).first()[0]
        ) or [_SHINGLE_WIDTH]
        window_shingles = explode_shingles(windows, widths).filter(
            F.col("width") == _effective_shingle_width()
        )
        vocabulary = workspace.keep(window_shingles.select("shingle").distinct())
        if vocabulary.count() <= max_broadcast_shingles:
            vocabulary = F.broadcast(vocabulary)

        occurrences = workspace.keep(
            _find_shingle_occurrences(documents, vocabulary, widths)
        )
        prefixes = workspace.keep(
            _select_prefix_shingles(
                window_shingles, occurrences.groupBy("shingle").count()
            )
        )
        matches = workspace.keep(
            _verify_candidates(_find_candidates(occurrences, prefixes), occurrences)
        )
        is_contaminated = 100 * F.col("n_hit") >= min_percent * F.col("n_words")
        results = _count_matched_words(matches).select(
            "key", "n_hit", is_contaminated.alias("contaminated")
        )
        if list_items:
            results = results.join(
                _collect_matched_items(matches, windows, item_windows), "key", "left"
            )
        return materialize(results)


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Add ``n_words`` and the ``find_contamination`` results to every row, matched or not."""
    keyed_df = pack_rows(documents, key=document_key(), n_words=word_count("text"))
    return unpack_rows(
        join_by_document_key(
            keyed_df, find_contamination(documents, benchmark, **options), "left"
        ),
        n_words=F.col("n_words"),
        n_hit=F.coalesce("n_hit", F.lit(0)),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.coalesce("contaminated", F.lit(False)),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop rows that ``find_contamination`` flags as contaminated, leaving the rest unchanged."""
    results = find_contamination(documents, benchmark, list_items=False, **options)
    contaminated_df = results.filter("contaminated")
    return unpack_rows(
        join_by_document_key(
            pack_rows(documents, key=document_key()), contaminated_df, "left_anti"
        )
    )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per ``item_id`` and distinct sliding window of ``words``."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        benchmark.select(
            F.col("item_id").cast("string"), extract_words("text").alias("words")
        )
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", F.col("start"), window).alias("words"))
        .distinct()
    )


def _deduplicate_windows(item_windows: DataFrame) -> DataFrame:
    """Deduplicate on ``words``, adding a ``window`` id and a digest of the containing items."""
    digest_parts = (F.bit_xor(F.xxhash64(F.lit(seed), "item_id")) for seed in range(2))
    windows = item_windows.groupBy("words").agg(
        F.struct(*digest_parts).alias("holders")
    )
    return windows.withColumn("window", F.monotonically_increasing_id())


def _effective_shingle_width() -> Column:
    return F.least(F.size("words"), F.lit(_SHINGLE_WIDTH))


def _find_shingle_occurrences(
    documents: DataFrame, vocabulary: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the ``position`` and words of each vocabulary ``shingle`` found in the documents."""
    tokenized_df = documents.select(
        document_key().alias("key"), extract_words("text").alias("words")
    )
    phrase = F.slice("words", F.col("position") + 1, F.col("width")).alias("phrase")
    return (
        explode_shingles(tokenized_df, widths)
        .select(
            "shingle",
            "key",
            "position",
            phrase,
            F.size("words").cast("long").alias("n_words"),
        )
        .join(vocabulary, "shingle", "left_semi")
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return each window's rarest ``shingle`` and its ``offset``, if it occurs in the corpus."""
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "position"
    )
    return (
        lookup(window_shingles, frequencies, ["shingle"], "left", row_id="words")
        .groupBy("window", "words", "holders")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(F.col("rarest.count") > 0)
        .withColumns(
            {"shingle": F.col("rarest.shingle"), "offset": F.col("rarest.position")}
        )
    )


def _find_candidates(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the candidate windows for each document, with their ``start`` positions."""
    start = F.col("position") - F.col("offset")
    return (
        lookup(
            occurrences.drop("phrase"),
            prefixes,
            ["shingle"],
            row_id=salted_partition_key("key"),
        )
        .filter((start >= 0) & (start + F.size("words") <= F.col("n_words")))
        .select("key", "n_words", start.alias("start"), "window", "words", "holders")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Keep candidates that match exactly, by checking a few shingles that cover each window."""
    width = _effective_shingle_width()
    length = F.size("words")
    offset = F.col("step")
    offsets = F.array_union(
        F.sequence(F.lit(0), length - width, width), F.array(length - width)
    )
    shingle_columns = {
        "position": F.col("start") + offset,
        "phrase": F.slice("words", offset + 1, width),
    }
    return (
        candidates.withColumn("step", F.explode(offsets))
        .withColumns({**shingle_columns, "length": length, "pieces": F.size(offsets)})
        .join(
            occurrences.select("key", *shingle_columns).distinct(),
            ["key", *shingle_columns],
        )
        .groupBy("key", "n_words", "start", "length", "window", "holders", "pieces")
        .count()
        .filter(F.col("count") == F.col("pieces"))
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    matched_words = matches.withColumn("place", F.explode(positions))
    return matched_words.groupBy("key", "n_words").agg(
        F.count_distinct("place").alias("n_hit")
    )


def _collect_matched_items(
    matches: DataFrame, windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Collect each document's ``item_ids``. Windows with the same item set share one lookup."""
    representatives = windows.groupBy("holders").agg(F.min("words").alias("words"))
    items = lookup(item_windows, representatives, ["words"], row_id="item_id").drop(
        "words"
    )
    matched_item_sets = matches.select("key", "holders").distinct()
    return (
        lookup(matched_item_sets, items, ["holders"], row_id="key", keys_like=matches)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
