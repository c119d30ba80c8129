"""Score texts with a class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Transitions use Witten-Bell
smoothing. Emissions use additive smoothing, with one extra word in the rare class that represents
all out-of-vocabulary words.

Only the transitions are held in memory. The vocabulary grows with the corpus, so it is a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.arrays import pack_binary_array, unpack_binary_array
from estate_analytics.llm.exchange import (
    END_CLASS,
    RARE_CLASS,
    ClusteringConfig,
    cluster_words,
)
from estate_analytics.llm.frames import slice_by_bytes
from estate_analytics.llm.storage import Workspace, materialize
from estate_analytics.llm.word_chunks import (
    CHUNK_BYTES,
    TOKEN_INDEX_DTYPE,
    materialize_chunks,
    get_text_offsets,
)

PSEUDO_COUNT = 0.5


@dataclass(frozen=True, eq=False)
class ClassModel:
    """A fitted class-based bigram model.

    ``vocabulary`` has one row per ``word``, with its ``count`` and ``word_class``. ``pairs`` is the
    matrix of class bigram counts, and ``members`` is the number of distinct words per class.
    """

    vocabulary: DataFrame
    pairs: np.ndarray
    members: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including one end token per document."""
        return int(self.pairs.sum())

    def masses(self) -> np.ndarray:
        """Return each class's emission denominator: its token count plus pseudo-counts."""
        class_sizes = self.members.copy()
        class_sizes[END_CLASS] = 1
        class_sizes[RARE_CLASS] += 1
        return self.pairs.sum(axis=0) + PSEUDO_COUNT * class_sizes

    def transitions(self) -> np.ndarray:
        """Return the smoothed matrix of class transition probabilities."""
        n_successors = np.maximum(
            np.count_nonzero(self.pairs, axis=1, keepdims=True), 1
        )
        smoothed = self.pairs + n_successors * self.masses() / self.masses().sum()
        return smoothed / smoothed.sum(axis=1, keepdims=True)


def fit_and_score(
    documents_df: DataFrame,
    is_training: Column,
    config: ClusteringConfig = ClusteringConfig(),
    *,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[ClassModel, DataFrame]:
    """Fit a model on the rows where ``is_training`` is true, then score all rows.

    See ``score_documents`` for the output columns. Duplicate rows count once per occurrence. Ties
    are broken by lowest word and lowest class, so the model is independent of row order and chunk
    size. With no training rows, every token is out of vocabulary.
    """
    with Workspace(documents_df.sparkSession) as workspace:
        chunks_df = materialize_chunks(
            documents_df, is_training, workspace, chunk_bytes
        )
        vocabulary_df = materialize(cluster_words(chunks_df, config, workspace))
        classified_df = materialize(
            _classify_tokens(chunks_df, vocabulary_df, workspace)
        )
    class_sizes = np.zeros(config.classes, np.int64)
    for word_class, count in vocabulary_df.groupBy("word_class").count().collect():
        class_sizes[word_class] = count
    bigram_counts = _count_class_bigrams(
        classified_df.filter("is_training"), config.classes
    )
    model = ClassModel(vocabulary_df, bigram_counts, class_sizes)
    return model, _compute_scores(classified_df, model)


def score_documents(
    documents_df: DataFrame, model: ClassModel, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. ``score`` is
    the log10 probability of the tokens under the model, and ``base_score`` is the same under a
    unigram baseline with add-one smoothing.

    A null or empty text has only the end token. Each input row produces one output row, even if its
    id is null or duplicated, and other columns are ignored. A very long text gets its own chunk,
    which takes time and memory linear in its length.
    """
    with Workspace(documents_df.sparkSession) as workspace:
        chunks_df = materialize_chunks(
            documents_df, F.lit(False), workspace, chunk_bytes
        )
        return _compute_scores(
            materialize(_classify_tokens(chunks_df, model.vocabulary, workspace)), model
        )


def _classify_tokens(
    chunks_df: DataFrame, vocabulary_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each document's ``classes`` (one byte per token) and its token count aggregates."""
    known_words_df = workspace.keep(
        chunks_df.select("chunk", F.posexplode("words").alias("slot", "word"))
        .join(vocabulary_df.hint("merge"), "word")
        .drop("word")
    )
    schema = f"""
        doc_id {chunks_df.schema["doc_id"].dataType.elementType.simpleString()}, is_training boolean,
        classes binary, n_known long, log_counts double, log_weights double
    """
    tokens_df = chunks_df.select(
        F.col("chunk").alias("number"), "doc_id", "is_training", "tokens"
    )
    return (
        tokens_df.groupBy("number")
        .cogroup(known_words_df.groupBy("chunk"))
        .applyInArrow(_lookup_word_classes, schema)
    )


def _lookup_word_classes(chunk: pa.Table, known: pa.Table) -> pa.Table:
    token_ids = np.frombuffer(chunk["tokens"][0].as_buffer(), TOKEN_INDEX_DTYPE)
    counts = np.zeros(token_ids.max() + 1)
    classes = np.full(token_ids.max() + 1, RARE_CLASS, np.uint8)
    known_ids = known["slot"].to_numpy()
    counts[known_ids], classes[known_ids] = (
        known["count"].to_numpy(),
        known["word_class"].to_numpy(),
    )
    classes[0], offsets = END_CLASS, get_text_offsets(token_ids)

    def sum_per_document(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[token_ids], offsets[:-1])

    return pa.table(
        {
            "doc_id": chunk["doc_id"][0].values,
            "is_training": chunk["is_training"][0].values,
            "classes": pack_binary_array(classes[token_ids], offsets),
            "n_known": sum_per_document((counts > 0).astype(np.int64)),
            "log_counts": sum_per_document(np.log10(counts + 1)),
            "log_weights": sum_per_document(np.log10(counts + PSEUDO_COUNT)),
        }
    )


def _steps(
    classes: pa.Array, n_classes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, each token's flat index in the class bigram matrix, and text offsets."""
    for row_slice in slice_by_bytes(classes):
        class_ids, offsets = unpack_binary_array(classes[row_slice], np.uint8)
        yield np.roll(class_ids, 1) * np.int64(n_classes) + class_ids, offsets


def _count_class_bigrams(classified_df: DataFrame, n_classes: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_classes * n_classes, np.int64)
        for batch in batches:
            for bigram_ids, _ in _steps(batch["classes"], n_classes):
                counts += np.bincount(bigram_ids, minlength=n_classes * n_classes)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = classified_df.select("classes").mapInArrow(
        count_partition, "cell long, count long"
    )
    bigram_counts = np.zeros((n_classes, n_classes), np.int64)
    for bigram_id, total in partial_counts_df.groupBy("cell").sum("count").collect():
        bigram_counts.flat[bigram_id] = total
    return bigram_counts


def _compute_scores(classified_df: DataFrame, model: ClassModel) -> DataFrame:
    # Empty classes can be skipped because no token is ever assigned to one.
    is_nonempty = model.masses() > 0
    bigram_scores = np.zeros(model.pairs.shape)
    bigram_scores[:, is_nonempty] = np.log10(
        model.transitions()[:, is_nonempty] / model.masses()[is_nonempty]
    )

    @F.arrow_udf("double")
    def sum_bigram_scores(classes: pa.Array) -> pa.Array:
        batches = _steps(classes, len(bigram_scores))
        sums = [
            np.add.reduceat(bigram_scores.take(bigram_ids), offsets[:-1])
            for bigram_ids, offsets in batches
        ]
        return pa.chunked_array(sums, pa.float64()).combine_chunks()

    n_tokens = F.length("classes").cast("long")
    log_normalizer = float(np.log10(model.n_tokens + model.members.sum() + 1))
    return classified_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        "n_known",
        (F.col("log_counts") - n_tokens * log_normalizer).alias("base_score"),
        (F.col("log_weights") + sum_bigram_scores("classes")).alias("score"),
    ).withColumn("perplexity", F.pow(10, -F.col("score") / F.col("n_tokens")))
