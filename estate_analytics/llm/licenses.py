"""Detect license notices using MinHash LSH over sliding windows of text.

Templates are grouped into stride classes by length. For each class, the text is split into windows
two strides long and one stride apart, so every notice fits entirely within some window. Shingles
that appear in none of the class's templates cannot contribute to a match and are dropped. MinHash
bands retrieve candidate templates for each window, which are then verified by exact containment:
the fraction of the template's shingles found in the window. Related licenses share nearly all their
words, so the phrases that distinguish them must also match exactly and in order.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.crowds import join_by_document_key
from estate_analytics.llm.frames import document_key, create_literal_df
from estate_analytics.llm.license_templates import TEMPLATES
from estate_analytics.llm.shingles import extract_words, explode_shingles
from estate_analytics.llm.storage import Workspace, materialize
from estate_analytics.operators.joins import lookup

ROWS_PER_BAND = 2
_SHINGLE_WIDTH = 3
_MIN_STRIDE = 4
# All broadcast tables are derived from the templates, so this limit bounds their size.
_MAX_TEMPLATE_CHARACTERS = 20_000_000
_SPDX_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?"
_SPDX_EXPRESSION = rf"SPDX-License-Identifier:[ \t(]*({_SPDX_ID}(?:[+ \t)]+(?i:AND|OR|WITH)[ \t(]+{_SPDX_ID})*+)"


def compute_required_bands(
    size: int, stride: int, containment: float, miss_chance: float
) -> int:
    """Return the number of bands needed to miss a borderline match with at most ``miss_chance``.

    Assumes the worst case, where the rest of the window is filled with other shingles, minimizing
    its Jaccard similarity to the template.
    """
    overlap = containment * size
    similarity = overlap / (2 * stride + size - overlap)
    return math.ceil(math.log(miss_chance) / math.log(1 - similarity**ROWS_PER_BAND))


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    min_containment: float = 0.8,
    miss_chance: float = 0.001,
) -> DataFrame:
    """Return the ``doc_id``, sorted ``licenses`` and supporting ``matches`` for each row.

    A match is a template's best window. It holds the ``license``, the ``containment`` and the span
    of the window's words in the template vocabulary, ``first_word`` to ``end_word``. When templates
    of two licenses match mostly the same words, the higher-scoring one is kept, or both on a tie.

    ``templates`` maps each license to its template texts, each at least three words long. Matching
    ignores case and punctuation, but square brackets mark a required phrase. SPDX tags need no
    template: every license in the expression is listed, without an entry in ``matches``.

    Null or empty text yields no licenses. Rows with null or duplicate IDs are each scanned on their
    own text. Text is never shuffled, and a very long document needs memory only for its words.
    """
    if not (0 < min_containment <= 1 and 0 < miss_chance < 1):
        raise ValueError("min_containment and miss_chance must lie between 0 and 1")
    spark = documents.sparkSession
    with Workspace(spark) as workspace:
        templates_df = workspace.keep(_build_template_table(spark, templates))
        stride_classes = F.broadcast(
            _build_stride_classes(templates_df, min_containment, miss_chance)
        )
        windows = workspace.keep(
            _build_candidate_windows(documents, templates_df, stride_classes)
        )
        # Notices recur across documents, so deduplicate windows to hash and verify each only once.
        distinct_windows = windows.select("stride", "run").distinct()
        verified_df = workspace.keep(
            _match_templates(
                distinct_windows, templates_df, stride_classes, min_containment
            )
        )
        matches = materialize(
            _select_best_matches(
                lookup(windows, verified_df, ["stride", "run"], row_id="key")
            )
        )
    matches_or_empty = F.coalesce("matches", F.array())
    license_ids = F.sort_array(F.array_union(matches_or_empty["license"], "tagged"))
    keyed_df = documents.select(
        "doc_id", document_key().alias("key"), _extract_spdx_licenses().alias("tagged")
    )
    joined_df = join_by_document_key(keyed_df, matches, "left")
    return joined_df.select(
        "doc_id", license_ids.alias("licenses"), matches_or_empty.alias("matches")
    )


def _extract_spdx_licenses() -> Column:
    """Extract license IDs from SPDX expressions, stripping exceptions, "-only" and "-or-later"."""
    expressions = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(_SPDX_EXPRESSION)
    )
    strip_pattern = (
        rf"-only\b|-or-later\b|[ \t)](?i:WITH[ \t]+{_SPDX_ID}|(?:AND|OR)[ \t(])"
    )
    license_ids = F.regexp_replace(F.array_join(expressions, " "), strip_pattern, " ")
    return F.regexp_extract_all(license_ids, F.lit(_SPDX_ID), 0)


def _build_template_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each ``template`` with its ``license``, ``shingles``, ``required`` phrases and ``stride``."""
    entries = [
        (license_id, text) for license_id, texts in templates.items() for text in texts
    ]
    if sum(len(text) for _, text in entries) > _MAX_TEMPLATE_CHARACTERS:
        raise ValueError(f"the templates exceed {_MAX_TEMPLATE_CHARACTERS} characters")
    parts = [
        (template_id, license_id, part, bool(part_index))
        for template_id, (license_id, text) in enumerate(entries)
        for part_index, part in enumerate([text, *re.findall(r"\[([^]]*)]", text)])
    ]
    schema = "template int, license string, text string, is_required boolean"
    parts_df = create_literal_df(spark, set(parts), schema).withColumn(
        "words", extract_words("text")
    )
    if short_row := parts_df.filter(F.size("words") < _SHINGLE_WIDTH).first():
        raise ValueError(
            f"the wording {short_row.text!r} has fewer than {_SHINGLE_WIDTH} words"
        )
    is_required = F.col("is_required")
    ordered_shingles = F.col("run")
    template_shingles = F.max(F.when(~is_required, ordered_shingles))
    stride = F.pow(
        2, F.ceil(F.log2(F.greatest(F.size(template_shingles), F.lit(_MIN_STRIDE))))
    ).cast("int")
    return (
        explode_shingles(parts_df, [_SHINGLE_WIDTH])
        .groupBy("template", "license", "text", "is_required")
        .agg(_collect_ordered_shingles().alias("run"))
        .groupBy("template", "license")
        .agg(
            F.array_distinct(template_shingles).alias("shingles"),
            F.collect_list(
                F.when(is_required, _shingles_to_string(ordered_shingles))
            ).alias("required"),
            stride.alias("stride"),
        )
    )


def _collect_ordered_shingles() -> Column:
    return F.sort_array(F.collect_set(F.struct("position", "shingle")))["shingle"]


def _shingles_to_string(shingles: Column) -> Column:
    return F.concat_ws(" ", F.lit(""), shingles.cast("array<string>"), F.lit(""))


def _build_stride_classes(
    templates_df: DataFrame, containment: float, miss_chance: float
) -> DataFrame:
    """Compute the minimum shingle overlap and band count per ``stride`` from its smallest template."""
    min_sizes = templates_df.groupBy("stride").agg(F.min(F.size("shingles"))).collect()
    settings = []
    for stride, size in min_sizes:
        min_overlap = math.ceil(round(containment * size, 9))
        n_bands = compute_required_bands(size, stride, containment, miss_chance)
        settings.append((stride, min_overlap, n_bands))
    schema = "stride int, least_shared int, n_bands int"
    return create_literal_df(templates_df.sparkSession, settings, schema)


def _build_candidate_windows(
    documents: DataFrame, templates_df: DataFrame, stride_classes: DataFrame
) -> DataFrame:
    """Return windows with enough in-vocabulary shingles (``run``) to match a template of their stride."""
    vocabulary = templates_df.select(
        "stride", F.explode("shingles").alias("shingle")
    ).distinct()
    words_df = documents.select(
        document_key().alias("key"), extract_words("text").alias("words")
    )
    window_index = F.floor(F.col("position") / F.col("stride"))
    return (
        explode_shingles(words_df, [_SHINGLE_WIDTH])
        .select("key", "position", "shingle")
        .join(F.broadcast(vocabulary), "shingle")
        .withColumn("window", F.explode(F.array(window_index - 1, window_index)))
        .groupBy("key", "stride", "window")
        .agg(
            _collect_ordered_shingles().alias("run"),
            F.min("position").alias("first_word"),
            (F.max("position") + _SHINGLE_WIDTH).alias("end_word"),
        )
        .join(stride_classes, "stride")
        .filter(F.size("run") >= F.col("least_shared"))
        .select("key", "stride", "run", "first_word", "end_word")
    )


def _explode_minhash_bands(df: DataFrame, stride_classes: DataFrame) -> DataFrame:
    """Explode each set of ``shingles`` into one row per MinHash ``band``."""

    def minhash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(
                "shingles", lambda shingle: F.xxhash64(band, F.lit(row), shingle)
            )
        )

    def band_key(band: Column) -> Column:
        return F.xxhash64(band, *(minhash(band, row) for row in range(ROWS_PER_BAND)))

    band_keys = F.transform(F.sequence(F.lit(1), "n_bands"), band_key)
    return df.join(stride_classes, "stride").select(
        *df.columns, F.explode(band_keys).alias("band")
    )


def _match_templates(
    windows: DataFrame,
    templates_df: DataFrame,
    stride_classes: DataFrame,
    min_containment: float,
) -> DataFrame:
    """Find candidate templates for each window by LSH, then verify containment and required phrases."""
    lsh_index = _explode_minhash_bands(templates_df, stride_classes).select(
        "stride", "band", "template"
    )
    template_details = templates_df.select(
        "template", "license", "required", F.col("shingles").alias("wanted")
    )
    return (
        _explode_minhash_bands(
            windows.withColumn("shingles", F.array_distinct("run")), stride_classes
        )
        .join(F.broadcast(lsh_index), ["stride", "band"])
        .drop("band")
        .distinct()
        .join(F.broadcast(template_details), "template")
        .withColumn("shared", F.array_intersect("shingles", "wanted"))
        .withColumn("containment", F.size("shared") / F.size("wanted"))
        .filter(F.col("containment") >= min_containment)
        .filter(
            F.forall(
                "required",
                lambda phrase: _shingles_to_string(F.col("run")).contains(phrase),
            )
        )
        .withColumn("evidence", 2 * F.size("shared") - F.size("wanted"))
        .drop("shingles", "wanted", "required")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep each template's best match per document ``key``, unless another license outranks it.

    Overlapping matches are ranked by ``evidence``: template shingles found minus those missing.
    """
    fields = ["license", "first_word", "end_word", "containment"]
    sortable_match = F.struct(
        "evidence", (-F.col("first_word")).alias("earliness"), *fields, "shared"
    )

    def outranks(other: Column, match: Column) -> Column:
        return (
            (other.license != match.license)
            & (other.evidence > match.evidence)
            & (other.first_word < match.end_word)
            & (match.first_word < other.end_word)
            & (
                2 * F.size(F.array_intersect(other.shared, match.shared))
                > F.size(match.shared)
            )
        )

    best_matches = F.filter(
        "all", lambda match: ~F.exists("all", lambda other: outranks(other, match))
    )
    output_matches = F.transform(
        best_matches, lambda match: F.struct(*(match[f].alias(f) for f in fields))
    )
    return (
        matches.groupBy("key", "template")
        .agg(F.max(sortable_match).alias("match"))
        .groupBy("key")
        .agg(F.collect_list("match").alias("all"))
        .select("key", F.sort_array(output_matches).alias("matches"))
    )
