"""Learn word classes by exchange clustering (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

Each word moves to the class that maximises the likelihood of the training text under a class bigram
model. This depends only on the classes of its neighbours and the small matrix of class bigram
counts, so tasks can evaluate their words in parallel.

The common words, which define the classes, are reassigned in rounds until convergence. Every other
word is then assigned once against the result, so only the bounded set of common words is collected
to the driver. All counts cover the full training text.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.arrays import (
    pack_binary_array,
    sizes_to_offsets,
    unpack_binary_array,
    offsets_to_run_indices,
)
from estate_analytics.llm.storage import Workspace
from estate_analytics.llm.word_chunks import (
    END_OF_TEXT,
    count_words,
    iter_training_tokens,
)

log = logging.getLogger(__name__)

# END_CLASS is reserved for end-of-text. Words start in RARE_CLASS, and rare words stay there.
END_CLASS, RARE_CLASS = 0, 1
# Entries in the common word list that represent end-of-text and all words outside the list.
_PLACEHOLDER_WORDS = [END_OF_TEXT, " "]
_MAX_COMMON_WORD_LENGTH = 100
_WORDS_PER_BLOCK = 100
_ROUNDS_PER_PASS = 3
_MAX_CELLS_PER_BATCH = 1 << 22
_MIN_GAIN = 1e-6
_MOVE_SCHEMA = "gain double, word long, to long"
_NEIGHBOUR_DTYPE = np.dtype([("word", "<u2"), ("neighbour", "<u2"), ("count", "<i8")])
_CONTEXT_DTYPE = np.dtype([("context", "<u2"), ("count", "<u4")])


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for clustering words into ``classes``.

    The ``common_words`` most frequent words can be reassigned in each of the ``passes``, and other
    words only once. Words with fewer than ``min_count`` occurrences are too sparse to reassign.
    """

    classes: int = 64
    common_words: int = 10_000
    passes: int = 6
    min_count: int = 5

    def __post_init__(self) -> None:
        if not (
            3 <= self.classes <= 2**8
            and 0 < self.common_words <= 2**16 - len(_PLACEHOLDER_WORDS)
        ):
            raise ValueError(
                "there must be 3 to 256 classes and 1 to 65,534 common words"
            )


def cluster_words(
    chunks: DataFrame, config: ClusteringConfig, workspace: Workspace
) -> DataFrame:
    """Return each ``word`` in the training documents with its ``count`` and ``word_class``."""
    ranked_words = (
        count_words(chunks)
        .filter(F.length("word").between(1, _MAX_COMMON_WORD_LENGTH))
        .filter(F.col("count") >= config.min_count)
        .orderBy(F.desc("count"), "word")
    )
    common = pa.array(
        [
            *_PLACEHOLDER_WORDS,
            *(row.word for row in ranked_words.take(config.common_words)),
        ]
    )
    classes, pairs = _cluster_common_words(
        workspace.keep(_build_neighbour_blocks(chunks, common)), len(common), config
    )
    extract_contexts = partial(_extract_contexts, common, classes, config.classes)
    assign_classes = partial(_assign_classes, common, classes, pairs, config.min_count)
    return (
        chunks.select("words", "tokens", "is_training")
        .mapInArrow(extract_contexts, "word string, contexts binary")
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(assign_classes, "word string, count long, word_class int")
    )


def compute_log_likelihood(pairs: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return float(
        _n_log_n_delta(0, pairs).sum() - 2 * _n_log_n_delta(0, pairs.sum(axis=1)).sum()
    )


def compute_exchange_gains(
    contexts: np.ndarray, current_classes: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return the log likelihood gain from moving each word to each class, with other words fixed.

    Each row of ``contexts`` holds a word's preceding class counts, then its following class counts,
    then its self-bigram count. ``pairs`` holds the class bigram counts for the current assignment.
    """
    before, after, self_counts = np.split(
        contexts, [len(pairs), 2 * len(pairs)], axis=1
    )
    is_current = np.arange(len(pairs)) == current_classes[:, None]
    within_class = before + after + self_counts
    word_counts = after.sum(axis=1, keepdims=True) + self_counts
    # Each term first removes the word from its current class.
    insertion_gains = (
        _one_sided_gain(after, before, current_classes, pairs.T)
        + _one_sided_gain(before, after, current_classes, pairs)
        + _n_log_n_delta(pairs.diagonal() - is_current * within_class, within_class)
        - 2 * _n_log_n_delta(pairs.sum(axis=1) - is_current * word_counts, word_counts)
    )
    return insertion_gains - insertion_gains[is_current][:, None]


def _one_sided_gain(
    side_counts: np.ndarray,
    opposite_counts: np.ndarray,
    current_classes: np.ndarray,
    pairs: np.ndarray,
) -> np.ndarray:
    """Return the gain from bigrams between a word's new class and the other classes on one side."""
    word_ids, neighbour_classes = np.nonzero(side_counts)
    entry_ids = np.arange(len(word_ids))
    counts = side_counts[word_ids, neighbour_classes]
    pair_counts = pairs[neighbour_classes]
    pair_counts[entry_ids, current_classes[word_ids]] -= counts
    is_same_class = neighbour_classes == current_classes[word_ids]
    pair_counts[is_same_class] -= opposite_counts[word_ids[is_same_class]]
    pair_counts[entry_ids, neighbour_classes] = 0
    deltas = _n_log_n_delta(pair_counts, counts[:, None])
    deltas[entry_ids, neighbour_classes] = 0
    totals = np.zeros(side_counts.shape)
    unique_word_ids, starts = np.unique(word_ids, return_index=True)
    totals[unique_word_ids] = np.add.reduceat(deltas, starts)
    return totals


def _n_log_n_delta(count: np.ndarray | int, increment: np.ndarray) -> np.ndarray:
    """Return the change in ``n log n``. Numerically stable for counts in the trillions."""
    new_count = np.maximum(count + increment, 1)
    return increment * np.log(new_count) + count * np.log1p(
        increment / np.maximum(count, 1)
    )


def _find_best_moves(
    contexts: np.ndarray, current_classes: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's best class and gain. Ties favour the current class, then the lowest."""
    best_classes = current_classes.copy()
    best_gains = np.zeros(len(current_classes))
    batch_size = _MAX_CELLS_PER_BATCH // pairs.size
    for rows in (
        slice(start, start + batch_size)
        for start in range(0, len(current_classes), batch_size)
    ):
        gains = compute_exchange_gains(contexts[rows], current_classes[rows], pairs)
        gains[:, END_CLASS] = 0
        best_gains[rows] = gains.max(axis=1)
        best_classes[rows] = np.where(
            best_gains[rows] > _MIN_GAIN, gains.argmax(axis=1), current_classes[rows]
        )
    return best_classes, best_gains


def _lookup_common_word_indices(common: pa.Array, words: pa.Array) -> np.ndarray:
    return pc.index_in(words.cast(pa.string()), common).fill_null(RARE_CLASS).to_numpy()


def _build_neighbour_blocks(chunks: DataFrame, common: pa.Array) -> DataFrame:
    """Group common words into blocks with a round (``turn``) and ``before``/``after`` counts."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, token_ids in iter_training_tokens(batches):
            common_ids = _lookup_common_word_indices(common, words).astype(np.uint32)[
                token_ids
            ]
            bigrams, counts = np.unique(
                np.roll(common_ids, 1) << 16 | common_ids, return_counts=True
            )
            yield pa.record_batch({"pair": bigrams.astype(np.int64), "count": counts})

    def pack_block(block: pa.Table) -> pa.Table:
        entries = np.rec.fromarrays(
            [block[name] for name in _NEIGHBOUR_DTYPE.names], dtype=_NEIGHBOUR_DTYPE
        )
        is_after = block["is_after"].to_numpy()
        sides = {
            "before": [entries[~is_after].tobytes()],
            "after": [entries[is_after].tobytes()],
        }
        return pa.table(
            {"turn": [block["block"][0].as_py() % _ROUNDS_PER_PASS], **sides}
        )

    num_blocks = _ROUNDS_PER_PASS * math.ceil(
        len(common) / _WORDS_PER_BLOCK / _ROUNDS_PER_PASS
    )
    first = F.shiftright("pair", 16)
    second = F.col("pair") % 2**16
    is_after = F.col("is_after")
    return (
        chunks.select("words", "tokens", "is_training")
        .mapInArrow(count_bigrams, "pair long, count long")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .withColumn("is_after", F.explode(F.lit([False, True])))
        .withColumn("word", F.when(is_after, first).otherwise(second))
        .withColumns(
            {
                "neighbour": first + second - F.col("word"),
                "block": F.col("word") % num_blocks,
            }
        )
        .drop("pair")
        .groupBy("block")
        .applyInArrow(pack_block, "turn long, before binary, after binary")
    )


def _cluster_common_words(
    blocks: DataFrame, num_words: int, config: ClusteringConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class assignments of the common words and the resulting class bigram counts.

    Moves that help individually can lower the likelihood when applied together. In that case the
    better half is retried, repeatedly if needed, so the likelihood never decreases.
    """
    classes = np.full(num_words, RARE_CLASS)
    classes[: config.classes] = np.arange(min(num_words, config.classes))
    pairs = _count_class_pairs(blocks, classes, config.classes)
    idle_rounds = 0
    for round_index in range(config.passes * _ROUNDS_PER_PASS):
        active_blocks = blocks.filter(F.col("turn") == round_index % _ROUNDS_PER_PASS)
        proposed_moves = active_blocks.mapInArrow(
            partial(_propose_moves, classes, pairs), _MOVE_SCHEMA
        )
        moves = sorted(proposed_moves.collect(), reverse=True)
        while moves:
            trial_classes = classes.copy()
            trial_classes[[move.word for move in moves]] = [move.to for move in moves]
            trial_pairs = _count_class_pairs(blocks, trial_classes, config.classes)
            if compute_log_likelihood(trial_pairs) > compute_log_likelihood(pairs):
                classes, pairs = trial_classes, trial_pairs
                break
            moves = moves[: len(moves) // 2]
        log.info(
            "turn %d moved %d words, likelihood %.6g",
            round_index,
            len(moves),
            compute_log_likelihood(pairs),
        )
        idle_rounds = 0 if moves else idle_rounds + 1
        if idle_rounds == _ROUNDS_PER_PASS:
            break
    return classes, pairs


def _count_class_pairs(blocks: DataFrame, classes: np.ndarray, size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, _ = unpack_binary_array(batch["after"], _NEIGHBOUR_DTYPE)
            flat_indices = (
                classes[entries["word"]] * size + classes[entries["neighbour"]]
            )
            counts = np.bincount(flat_indices, entries["count"], size * size).astype(
                np.float64
            )
            yield pa.record_batch({"counts": [counts.tobytes()]})

    partial_counts = (
        blocks.select("after").mapInArrow(count_partition, "counts binary").collect()
    )
    total = sum(
        (np.frombuffer(row.counts) for row in partial_counts), np.zeros(size * size)
    )
    return total.reshape(size, size)


def _propose_moves(
    classes: np.ndarray, pairs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_classes = len(pairs)
    width = 2 * len(pairs) + 1

    def count_contexts(entries: np.ndarray, columns: np.ndarray) -> np.ndarray:
        flat_indices = entries["word"] * np.int64(width) + columns
        return np.bincount(
            flat_indices, entries["count"], len(classes) * width
        ).reshape(-1, width)

    for batch in batches:
        before, after = (
            unpack_binary_array(batch[side], _NEIGHBOUR_DTYPE)[0]
            for side in ("before", "after")
        )
        before = before[before["word"] != before["neighbour"]]
        is_self_bigram = after["word"] == after["neighbour"]
        after_columns = num_classes + np.where(
            is_self_bigram, num_classes, classes[after["neighbour"]]
        )
        contexts = count_contexts(
            before, classes[before["neighbour"]]
        ) + count_contexts(after, after_columns)
        word_ids = np.setdiff1d(
            np.flatnonzero(contexts.any(axis=1)), range(len(_PLACEHOLDER_WORDS))
        )
        best_classes, gains = _find_best_moves(
            contexts[word_ids], classes[word_ids], pairs
        )
        moves = pa.record_batch({"gain": gains, "word": word_ids, "to": best_classes})
        yield moves.filter(best_classes != classes[word_ids])


def _extract_contexts(
    common: pa.Array, classes: np.ndarray, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's training words with their sparse context counts."""
    width = 2 * size + 1
    for words, token_ids in iter_training_tokens(batches):
        token_classes = classes[_lookup_common_word_indices(common, words)][token_ids]
        row_offsets = token_ids * np.int64(width)
        is_self_bigram = token_ids == np.roll(token_ids, -1)
        before = (row_offsets + np.roll(token_classes, 1))[~np.roll(is_self_bigram, 1)]
        after = (
            row_offsets
            + size
            + np.where(is_self_bigram, size, np.roll(token_classes, -1))
        )
        flat_indices, counts = np.unique(
            np.concatenate([before, after]), return_counts=True
        )
        word_ids, sizes = np.unique(flat_indices // width, return_counts=True)
        entries = np.rec.fromarrays(
            [flat_indices % width, counts], dtype=_CONTEXT_DTYPE
        )
        contexts = pack_binary_array(entries, sizes_to_offsets(sizes))
        yield pa.record_batch({"word": words.take(word_ids), "contexts": contexts})


def _assign_classes(
    common: pa.Array,
    classes: np.ndarray,
    pairs: np.ndarray,
    min_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for words, contexts in _sum_contexts_by_word(batches, 2 * len(pairs) + 1):
        common_ids = _lookup_common_word_indices(common, words)
        counts = contexts[:, len(pairs) :].sum(axis=1)
        word_classes = classes[common_ids]
        can_move = (common_ids == RARE_CLASS) & (counts >= min_count)
        word_classes[can_move], _ = _find_best_moves(
            contexts[can_move], word_classes[can_move], pairs
        )
        columns = {
            "count": counts.astype(np.int64),
            "word_class": word_classes.astype(np.int32),
        }
        yield pa.record_batch({"word": words, **columns})


def _sum_contexts_by_word(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum context counts over input sorted by word, carrying over each batch's last word."""
    pending_word = pa.array([], pa.string())
    pending_contexts = np.zeros((0, width))
    for batch in batches:
        encoded = pa.concat_arrays(
            [pending_word, batch["word"].cast(pa.string())]
        ).dictionary_encode()
        entries, offsets = unpack_binary_array(batch["contexts"], _CONTEXT_DTYPE)
        word_ids = encoded.indices.to_numpy()[len(pending_word) :].astype(np.int64)[
            offsets_to_run_indices(offsets)
        ]
        words = encoded.dictionary
        flat_indices = word_ids * width + entries["context"]
        contexts = np.bincount(
            flat_indices, entries["count"], len(words) * width
        ).reshape(-1, width)
        contexts[: len(pending_word)] += pending_contexts
        pending_word = words[-1:]
        pending_contexts = contexts[-1:]
        yield words[:-1], contexts[:-1]
    yield pending_word, pending_contexts
