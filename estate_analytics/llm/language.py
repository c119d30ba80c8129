"""Two-stage language identification: predict the language family, then the language within it.

Related languages share most of their n-grams. Once the family is known, a one-vs-one SVM for each
pair of its languages can focus on the features that distinguish that pair.

Training uses every labelled text. The texts are split into shards, each task fits all classifiers
on one shard, and Spark averages each classifier's weights across shards (Mann et al., 2009).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.llm.frames import annotate, create_literal_df
from estate_analytics.llm.svm import OneVsOneSvm

UNDETERMINED = "und"
# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Uralic": ("et", "fi", "hu"),
}

_FEATURE_HASH_BITS = 13
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_SAMPLING_HASH_RANGE = 2**40
_EXAMPLES_PER_SHARD = 2_000
_MODEL_PART_SCHEMA = "kind string, first string, second string, weights array<float>"


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical classifier with one SVM for the family and one per family for the language.

    ``profiles`` maps each language to its L2-normalized mean feature vector.
    """

    families: OneVsOneSvm
    languages: Sequence[OneVsOneSvm]
    profiles: Mapping[str, np.ndarray]

    def predict(self, texts: list[bytes]) -> list[tuple[str, float, str | None, float]]:
        """Return the language, score, family and profile similarity of each text."""
        results = [(UNDETERMINED, 0.0, None, 0.0)] * len(texts)
        for row, _, result in self.predictions(texts):
            results[row] = result
        return results

    def predictions(
        self, texts: list[bytes]
    ) -> Iterator[tuple[int, np.ndarray, tuple]]:
        """Yield the index, feature vector and prediction of each text that contains a letter."""
        decoded = [text.decode(errors="replace") for text in texts]
        valid_rows = [
            row for row, text in enumerate(decoded) if any(map(str.isalpha, text))
        ]
        # Chunk to bound memory: a batch can hold many short texts, and each needs a dense vector.
        for start in range(0, len(valid_rows) if self.languages else 0, 256):
            rows = valid_rows[start : start + 256]
            vectors = np.array([vectorize_text(decoded[row]) for row in rows])
            for index, result in self._decide(vectors):
                yield rows[index], vectors[index], result

    def _decide(self, vectors: np.ndarray) -> Iterator[tuple[int, tuple]]:
        family_ids, family_margins = self.families.decide(vectors)
        for family_id in np.unique(family_ids):
            rows = np.flatnonzero(family_ids == family_id)
            svm = self.languages[family_id]
            language_ids, margins = svm.decide(vectors[rows])
            scores = np.tanh(2 * np.minimum(family_margins[rows], margins).clip(0))
            for row, language_id, score in zip(
                rows, language_ids, scores.tolist(), strict=True
            ):
                language = svm.classes[language_id]
                similarity = float((vectors[row] * self.profiles[language]).sum())
                yield row, (
                    language,
                    score,
                    self.families.classes[family_id],
                    similarity,
                )


def has_letter() -> Column:
    """Return whether ``text`` contains a letter in any script."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def fit_language_model(
    labelled_df: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int | None = None,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a language model on the full ``text`` and the ``lang`` label of every row.

    Examples are deduplicated, and rows with no label or no letters are ignored. Shards are assigned
    by text hash, so the result does not depend on row order or partitioning. For a quick trial, set
    ``max_examples`` to train only on the sample drawn by ``sample_examples``.
    """
    examples = select_usable_examples(labelled_df, max_examples)
    text_hashes = examples.select("lang", F.xxhash64("text")).distinct()
    counts = dict(text_hashes.groupBy("lang").count().take(_EXAMPLES_PER_SHARD + 1))
    if len(counts) > _EXAMPLES_PER_SHARD:
        raise ValueError(f"there are more than {_EXAMPLES_PER_SHARD} languages")
    family_lookup = {
        code: family for family, codes in families.items() for code in codes
    }
    family_by_lang = {
        language: family_lookup.get(language, language) for language in sorted(counts)
    }
    mean_weights = (
        _average_shard_models(_shard_examples(examples, counts), family_by_lang, cost)
        if counts
        else {}
    )

    def build_svm(kind: str, labels: set[str]) -> OneVsOneSvm:
        classes = tuple(sorted(labels))
        zero_weights = np.zeros(1 << _FEATURE_HASH_BITS)
        weights = [
            mean_weights.get((kind, *pair), zero_weights)
            for pair in combinations(classes, 2)
        ]
        return OneVsOneSvm(
            classes, np.array(weights, np.float32).reshape(-1, len(zero_weights))
        )

    family_svm = build_svm("family", set(family_by_lang.values()))
    language_svms = [
        build_svm(
            "language",
            {language for language in counts if family_by_lang[language] == family},
        )
        for family in family_svm.classes
    ]
    vector_sums = {
        language: mean_weights["profile", language, language]
        for language in family_by_lang
    }
    profiles = {
        language: total / np.linalg.norm(total)
        for language, total in vector_sums.items()
    }
    return LanguageModel(family_svm, language_svms, profiles)


def _shard_examples(examples: DataFrame, counts: Mapping[str, int]) -> DataFrame:
    """Encode each distinct example as a sparse ``vector`` and repartition by ``shard``.

    A rare language is hashed into fewer buckets than there are shards, and its buckets are
    replicated. This gives every shard enough examples of it while growing a shard by at most about
    half.
    """
    num_shards = math.ceil(sum(counts.values()) / _EXAMPLES_PER_SHARD)
    target_bucket_size = _EXAMPLES_PER_SHARD / (2 * len(counts))
    bucket_counts = [
        (language, min(num_shards, math.ceil(n / target_bucket_size)))
        for language, n in counts.items()
    ]
    bucket_counts_df = create_literal_df(
        examples.sparkSession, bucket_counts, "lang string, hands int"
    )
    bucket = F.pmod("digest", "hands").cast("int")
    shard = F.explode(F.sequence(bucket, F.lit(num_shards - 1), "hands"))
    return (
        annotate(examples, _encode_sparse_vectors, "vector binary")
        .select("lang", F.xxhash64("text").alias("digest"), "vector")
        .distinct()
        .join(F.broadcast(bucket_counts_df), "lang")
        .withColumn("shard", shard)
        .select(
            "shard",
            "lang",
            "vector",
            (F.col("shard") >= F.col("hands")).alias("is_repeat"),
        )
        .repartitionById(num_shards, "shard")
    )


def _average_shard_models(
    examples: DataFrame, family_by_lang: Mapping[str, str], cost: float
) -> dict[tuple[str, str, str], np.ndarray]:
    """Fit a model per shard and average each component over the shards that contain its classes."""

    def fit(shard: pa.Table) -> pa.Table:
        columns = zip(*_fit_shard(shard, family_by_lang, cost), strict=True)
        return pa.table(
            list(map(pa.array, columns)), ["kind", "first", "second", "weights"]
        )

    means_df = (
        examples.groupBy("shard")
        .applyInArrow(fit, _MODEL_PART_SCHEMA)
        .groupBy("kind", "first", "second")
        .agg(Summarizer.mean(array_to_vector(F.col("weights"))))
    )
    return {
        tuple(key): mean.toArray().astype(np.float32)
        for *key, mean in means_df.collect()
    }


def _fit_shard(
    shard: pa.Table, family_by_lang: Mapping[str, str], cost: float
) -> Iterator[tuple]:
    """Yield per-language vector sums and SVM weights for each pair of families or related languages."""
    languages = shard["lang"].to_pylist()
    repeat_flags = shard["is_repeat"].to_pylist()
    rows = sorted(
        zip(
            languages,
            map(_decode_sparse_vector, shard["vector"].to_pylist()),
            repeat_flags,
            strict=True,
        )
    )
    vectors = np.empty((len(rows), 1 << _FEATURE_HASH_BITS), np.float32)
    by_family = defaultdict(list)
    by_language = defaultdict(lambda: defaultdict(list))
    vector_sums = defaultdict(float)
    for index, (language, vector, is_repeat) in enumerate(rows):
        vectors[index] = np.frombuffer(vector, np.float16)
        if not is_repeat:
            vector_sums[language] += vectors[index]
        by_family[family_by_lang[language]].append(index)
        by_language[family_by_lang[language]][language].append(index)
    for language, total in vector_sums.items():
        yield "profile", language, language, total
    for kind, rows_by_class in [
        ("family", by_family),
        *(("language", group) for group in by_language.values()),
    ]:
        svm = OneVsOneSvm.fit(vectors, rows_by_class, cost)
        for pair, weights in zip(
            combinations(svm.classes, 2), svm.weights, strict=True
        ):
            yield kind, *pair, weights


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``lang_family`` and ``resemblance`` columns without a shuffle.

    ``score`` ranges from 0 to 1 and increases with the smaller of the family and language margins.
    It is low both for text in an unknown language and for text that mixes known languages.
    ``resemblance``, the cosine similarity to the predicted language's profile, is low only for
    unknown languages.

    Null text, text without letters, and any text scored by an empty model get ``und``, zero scores
    and a null family. Predictions depend only on the text, so duplicate rows get identical results.
    Long texts are not truncated; time and memory are linear in text length.
    """
    schema = "lang_pred string, score double, lang_family string, resemblance double"
    return annotate(documents, model.predict, schema)


def select_usable_examples(
    labelled_df: DataFrame, max_examples: int | None = None
) -> DataFrame:
    """Select ``lang`` and ``text`` from labelled rows that contain a letter, up to ``max_examples``."""
    if max_examples is not None:
        labelled_df = sample_examples(labelled_df, max_examples)
    usable_df = labelled_df.filter(F.col("lang").isNotNull() & has_letter())
    return usable_df.select(F.col("lang").cast("string"), "text")


def sample_examples(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Return a stratified sample of at most ``max_examples`` rows, with an equal quota per language."""
    labelled_df = labelled_df.filter(F.col("lang").isNotNull())
    counts = labelled_df.groupBy("lang").count().take(max_examples + 1)
    if len(counts) > max_examples:
        raise ValueError(
            "max_examples must allow at least one example for each language"
        )
    quota = max_examples // max(1, len(counts))
    # Pre-sample about twice the quota to avoid sorting all rows of a language.
    fractions = [(language, 2 * quota / row_count) for language, row_count in counts]
    fractions_df = create_literal_df(
        labelled_df.sparkSession, fractions, "lang string, chance double"
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    )
    uniform_hash = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    )
    return (
        labelled_df.select("lang", "text", uniform_hash.alias("lot"))
        .join(F.broadcast(fractions_df), "lang")
        .filter((F.col("lot") < F.col("chance")) & has_letter())
        .select("lang", "text")
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= quota)
    )


def _encode_sparse_vectors(texts: list[bytes]) -> Iterator[tuple[bytes]]:
    """Vectorize and compress each text, storing a bitmap and nonzero values as most features are zero."""
    compressor = zstandard.ZstdCompressor(level=1)
    for text in texts:
        vector = vectorize_text(text.decode(errors="replace"))
        is_nonzero = vector > 0
        values = vector[is_nonzero].astype(np.float16)
        yield (
            compressor.compress(np.packbits(is_nonzero).tobytes() + values.tobytes()),
        )


def _decode_sparse_vector(packed: bytes) -> bytes:
    """Decode a compressed sparse vector into the bytes of a dense float16 vector."""
    payload = zstandard.decompress(packed)
    vector = np.zeros(1 << _FEATURE_HASH_BITS, np.float16)
    bitmap = np.frombuffer(payload, np.uint8, len(vector) // 8)
    vector[np.unpackbits(bitmap).view(bool)] = np.frombuffer(
        payload[len(bitmap) :], np.float16
    )
    return vector.tobytes()


def vectorize_text(text: str) -> np.ndarray:
    """Return the square roots of the hashed byte bigram and trigram counts, as a unit vector."""
    letters = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTERS_ONLY_TABLE), np.uint8
    )
    bigrams = letters[:-1].astype(np.uint32) << 8 | letters[1:]
    ngrams = np.concatenate([bigrams, bigrams[:-1] << 8 | letters[2:]])
    counts = np.bincount(
        ngrams * _HASH_MULTIPLIER >> 32 - _FEATURE_HASH_BITS,
        minlength=1 << _FEATURE_HASH_BITS,
    )
    return np.sqrt(counts.astype(np.float32) / np.float32(len(ngrams)))
