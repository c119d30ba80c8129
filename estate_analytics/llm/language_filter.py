"""Filter out documents whose language does not appear in the labelled data.

A classifier predicts a language for any text, so its margin cannot detect unknown languages.
Similarity to the predicted language's profile can. Texts with few distinct n-grams are less similar
to their own language, so thresholds are calibrated per n-gram diversity level, using prefixes of
the training examples.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.frames import annotate, pack_rows, unpack_rows
from estate_analytics.llm.language import (
    LanguageModel,
    fit_language_model,
    has_letter,
    vectorize_text,
    select_usable_examples,
)

_LOW_QUANTILE = 0.1
# An exact percentile stores a count per distinct value, so rounding bounds its memory use.
_RATIO_DECIMALS = 6


def drop_unknown_languages(
    documents: DataFrame,
    labelled_df: DataFrame,
    *,
    max_examples: int | None = None,
    slack: float = 0.7,
) -> DataFrame:
    """Keep only the rows whose text is similar to a language in ``labelled_df``.

    The model and thresholds are fitted on all labelled rows, or on a sample of ``max_examples`` for
    a quick trial. The threshold is ``slack`` times the 10th percentile similarity of example
    prefixes with comparable n-gram diversity. The default keeps a text that is split evenly between
    two known languages.

    Null texts and texts without letters are dropped. If there are no labelled examples, all other
    rows are kept. Rows are returned unchanged and filtered on text alone, so duplicates get the same
    result. Time and memory are linear in text length.
    """
    examples = select_usable_examples(labelled_df, max_examples)
    model = fit_language_model(examples)
    if not model.languages:
        return documents.filter(has_letter())
    limits = _limits(examples.distinct(), model, slack)
    packed_df = pack_rows(documents, text=F.col("text"))
    flagged_df = annotate(
        packed_df, partial(_check_known_languages, model, limits), "is_known boolean"
    )
    return unpack_rows(flagged_df.filter("is_known"))


def _limits(
    examples: DataFrame, model: LanguageModel, slack: float
) -> dict[str, np.ndarray]:
    """Return each language's ascending n-gram diversity levels and the similarity threshold at each."""

    def score_prefixes(texts: list[bytes], languages: list[str]) -> Iterator[tuple]:
        for text, language in zip(texts, languages, strict=True):
            words = text.decode(errors="replace").split()
            prefixes = (
                words[: 1 << power] for power in range(len(words).bit_length() + 1)
            )
            vectors = (vectorize_text(" ".join(prefix)) for prefix in prefixes)
            yield (
                [
                    (_ngram_diversity(v), float((v * model.profiles[language]).sum()))
                    for v in vectors
                ],
            )

    schema = "pieces array<struct<variety: double, resemblance: double>>"
    ratio = F.round(F.col("resemblance") / F.col("variety"), _RATIO_DECIMALS)
    ratio_quantile = F.percentile(ratio, _LOW_QUANTILE)
    calibration_points = (
        annotate(examples, score_prefixes, schema, "lang")
        .select("lang", F.inline("pieces"))
        .groupBy("lang", F.round(2 * F.log2("variety")))
        .agg(F.median("variety"), F.median("variety") * ratio_quantile * slack)
        .collect()
    )
    return {
        language: np.array(
            [
                (0, 0),
                *sorted(row[2:] for row in calibration_points if row.lang == language),
            ]
        ).T
        for language in model.profiles
    }


def _ngram_diversity(vector: np.ndarray) -> float:
    """Return the square root of the distinct n-gram count; similarity initially scales with it."""
    return np.count_nonzero(vector > 0) ** 0.5


def _check_known_languages(
    model: LanguageModel, limits: Mapping[str, np.ndarray], texts: list[bytes]
) -> list[tuple[bool]]:
    is_known = [(False,)] * len(texts)
    for row, vector, (language, _, _, similarity) in model.predictions(texts):
        is_known[row] = (
            bool(similarity >= np.interp(_ngram_diversity(vector), *limits[language])),
        )
    return is_known
