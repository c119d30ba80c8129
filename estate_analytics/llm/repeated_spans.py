"""Exact substring deduplication with a distributed sparse suffix array.

Sorting all suffixes would shuffle 200 bytes per byte of text. Identical windows have their anchor
at the same offset, so it is enough to sort the suffixes that start at an anchor, and only those
whose leading bytes occur more than once. The result is still exact.

Suffixes are range-partitioned into buckets using sampled boundaries, and each bucket is sorted with
multikey quicksort. Two windows are equal if they match for enough bytes both after and before their
anchors. A window can have a duplicate in another bucket only if it matches its own bucket's first
or last suffix, and these boundary windows are compared across buckets by a 128-bit digest. This
avoids skew: a passage shared by a third of all documents is spread over as many buckets as needed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from estate_analytics.llm.anchors import iter_anchor_segments
from estate_analytics.llm.crowds import join_by_document_key, salted_partition_key
from estate_analytics.llm.frames import (
    KEY_TYPE,
    annotate,
    document_key,
    pack_rows,
    unpack_rows,
)
from estate_analytics.llm.storage import Workspace, materialize
from estate_analytics.llm.suffix_sort import SuffixArray
from estate_analytics.operators.joins import lookup

_SUFFIX_FIELDS = (
    "suffixes array<struct<before: binary, suffix: binary, places: array<int>>>"
)
# A byte range relative to each anchor offset in `places`. Rows with a digest are boundary windows.
_FINDING_FIELDS = """
    key struct<doc_id: long, text_hash: long>, places array<int>,
    start long, end long, digest binary, is_repeated boolean
"""
_RESULT_FIELDS = "kept_bytes binary, removed array<struct<start: int, end: int>>"


def remove_repeated_spans(
    documents: DataFrame, min_length: int = 200, *, suffixes_per_bucket: int = 50_000
) -> DataFrame:
    """Add ``kept_bytes`` and the maximal ``removed`` byte ranges (end exclusive) to each row.

    A byte of the UTF-8 text is removed if it is part of a ``min_length``-byte substring that also
    occurs at any other position in any row, including overlapping positions. All occurrences are
    removed, so duplicate rows lose all shared content, whether their ids are equal, different or
    null. A null text is treated as empty, and texts shorter than ``min_length`` are unchanged. The
    result is binary because a range may split a multi-byte character. Time and memory per document
    are linear in the text length, however repetitive the text is.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    key = document_key().cast(KEY_TYPE)
    with Workspace(documents.sparkSession) as workspace:
        texts = documents.select(key.alias("key"), "text")
        suffixes = workspace.keep(_build_suffixes(texts, min_length, workspace))
        num_buckets = max(1, math.ceil(suffixes.count() / suffixes_per_bucket))
        partitioned = suffixes.repartitionByRange(num_buckets, "suffix", "serial")
        findings = partitioned.mapInArrow(
            partial(_search_bucket, min_length), _FINDING_FIELDS
        )
        repeated_ranges = materialize(
            _merge_repeated_ranges(workspace.keep(findings), min_length)
        )
    joined = join_by_document_key(
        pack_rows(documents, key=key), repeated_ranges, "left"
    )
    cleaned = annotate(
        joined.withColumn("text", F.col("row.text")),
        _remove_ranges,
        _RESULT_FIELDS,
        "ranges",
    )
    return unpack_rows(
        cleaned, kept_bytes=F.col("kept_bytes"), removed=F.col("removed")
    )


def _build_suffixes(texts: DataFrame, length: int, workspace: Workspace) -> DataFrame:
    """Return each text's distinct segments that have a repeated anchor, split at that anchor."""
    # Hash collisions on this short key are harmless: the texts just retain extra suffixes.
    texts = texts.withColumn("holder", F.xxhash64("key"))
    with_fingerprints = annotate(
        texts, partial(_compute_fingerprints, length), "fingerprints array<long>"
    )
    fingerprint = F.explode("fingerprints").alias("fingerprint")
    anchors = workspace.keep(with_fingerprints.select("holder", fingerprint))
    repeated_fingerprints = (
        anchors.groupBy("fingerprint").count().filter(F.col("count") > 1).drop("count")
    )
    fingerprints_by_text = workspace.keep(
        lookup(
            anchors,
            repeated_fingerprints,
            ["fingerprint"],
            row_id=salted_partition_key("holder"),
        )
        .groupBy("holder")
        .agg(F.collect_set("fingerprint").alias("wanted"))
    )
    candidate_texts = join_by_document_key(texts, fingerprints_by_text, on="holder")
    with_suffixes = annotate(
        candidate_texts, partial(_split_at_anchors, length), _SUFFIX_FIELDS, "wanted"
    )
    # The tiebreaker lets range partitioning split equal suffixes, even those from duplicate rows.
    tiebreaker = F.monotonically_increasing_id()
    return with_suffixes.select("key", F.inline("suffixes")).withColumn(
        "serial", tiebreaker
    )


def _compute_fingerprints(length: int, texts: list[bytes]) -> Iterator[tuple]:
    """Yield each text's anchor fingerprints, listing each at most twice."""
    for text in texts:
        counts = Counter(segment[0] for segment in iter_anchor_segments(text, length))
        yield (
            [
                *counts,
                *(fingerprint for fingerprint, count in counts.items() if count > 1),
            ],
        )


def _split_at_anchors(
    length: int, texts: list[bytes], wanted: list[list[int]]
) -> Iterator[tuple]:
    for text, fingerprints in zip(texts, map(set, wanted), strict=True):
        anchors_by_segment = defaultdict(list)
        for fingerprint, start, anchor, end in iter_anchor_segments(text, length):
            if fingerprint in fingerprints:
                anchors_by_segment[text[start:anchor], text[anchor:end]].append(anchor)
        yield (
            [(*segment, anchors) for segment, anchors in anchors_by_segment.items()],
        )


def _search_bucket(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges repeated within the bucket, plus one row per distinct boundary window."""
    if not (input_batches := list(batches)):
        return
    bucket = pa.concat_batches(input_batches)
    prefixes = bucket["before"].to_pylist()
    suffixes = bucket["suffix"].to_pylist()
    forward = SuffixArray(suffixes)
    backward = SuffixArray([prefix[::-1] for prefix in prefixes])
    max_prefix_len = pc.binary_length(bucket["before"]).to_numpy()
    min_prefix_len = length - pc.binary_length(bucket["suffix"]).to_numpy()
    occurrences = pc.list_value_length(bucket["places"]).to_numpy()

    # A window is identified by its suffix and its prefix length (bytes before the anchor).
    repeat_mask = np.zeros((len(bucket), max_prefix_len.max() + 1), bool)
    for prefix_len in range(repeat_mask.shape[1]):
        rows = np.flatnonzero(
            (min_prefix_len <= prefix_len) & (prefix_len <= max_prefix_len)
        )
        suffix_classes = forward.classes(length - prefix_len)
        window_keys = (
            suffix_classes[rows] * len(bucket) + backward.classes(prefix_len)[rows]
        )
        _, first_indices, group_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        repeat_mask[rows, prefix_len] = (np.bincount(group_ids, occurrences[rows]) > 1)[
            group_ids
        ]
        boundary_rows = rows[first_indices][
            np.isin(suffix_classes[rows[first_indices]], (0, suffix_classes.max()))
        ]
        if len(boundary_rows):
            windows = (
                (prefixes[r] + suffixes[r])[len(prefixes[r]) - prefix_len :][:length]
                for r in boundary_rows
            )
            starts = np.full(len(boundary_rows), -prefix_len)
            digests = list(map(xxh3_128_digest, windows))
            yield _build_findings_batch(
                bucket,
                boundary_rows,
                starts,
                starts + length,
                digests,
                repeat_mask[boundary_rows, prefix_len],
            )

    rows, run_bounds = np.nonzero(
        np.diff(repeat_mask, axis=1, prepend=False, append=False)
    )
    rows = rows[::2]
    starts = 1 - run_bounds[1::2]
    ends = length - run_bounds[::2]
    yield _build_findings_batch(
        bucket, rows, starts, ends, [None] * len(rows), np.ones(len(rows), bool)
    )


def _build_findings_batch(
    bucket: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: list[bytes | None],
    is_repeated: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": bucket["key"].take(rows),
            "places": bucket["places"].take(rows),
            "start": starts,
            "end": ends,
            "digest": pa.array(digests, pa.binary()),
            "is_repeated": is_repeated,
        }
    )


def _merge_repeated_ranges(findings: DataFrame, length: int) -> DataFrame:
    """Collect the repeated ``ranges`` for each ``key``, each packed as ``start << 32 | end``.

    Every range is at least ``length`` bytes, so ranges that start in the same ``length``-byte block
    overlap. Merging them first limits even a repetitive text to one range per block.
    """
    boundary_windows = findings.filter(F.col("digest").isNotNull())
    shared_digests = (
        boundary_windows.groupBy("digest").count().filter(F.col("count") > 1)
    )
    cross_bucket_repeats = boundary_windows.filter(~F.col("is_repeated")).join(
        shared_digests, "digest", "left_semi"
    )
    start = F.col("place") + F.col("start")
    end = F.col("place") + F.col("end")
    return (
        findings.filter(F.col("digest").isNull())
        .unionByName(cross_bucket_repeats)
        .withColumn("place", F.explode("places"))
        .groupBy("key", F.floor(start / length))
        .agg((F.shiftleft(F.min(start), 32) + F.max(end)).alias("range"))
        .groupBy("key")
        .agg(F.collect_list("range").alias("ranges"))
    )


def _remove_ranges(
    texts: list[bytes], covered: list[list[int] | None]
) -> Iterator[tuple]:
    for text, ranges in zip(texts, covered, strict=True):
        bounds = []
        for start, end in (divmod(packed, 2**32) for packed in sorted(ranges or ())):
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += [start, end]
        starts, ends = bounds[::2], bounds[1::2]
        kept_bytes = b"".join(
            text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)
        )
        yield kept_bytes, list(zip(starts, ends, strict=True))
