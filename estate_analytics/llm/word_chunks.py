"""Store a corpus as dictionary-encoded chunks of documents, with one word dictionary per chunk.

Aggregations and joins then process each word once per chunk instead of once per occurrence. This
avoids hot keys: even a word that makes up a third of the corpus produces only one row per chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.arrays import sizes_to_offsets, rebatch_by_bytes
from estate_analytics.llm.storage import Workspace
from estate_analytics.session import default_settings

# Sentinel token appended to every text. It has index 0 in each dictionary.
END_OF_TEXT = ""
TOKEN_INDEX_DTYPE = np.dtype("<u4")
CHUNK_BYTES = 8 << 20

_FILE_SETTINGS = {
    # By default, Parquet would buffer 100 of these large rows before checking the page size.
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize_chunks(
    documents: DataFrame, is_training: Column, workspace: Workspace, chunk_bytes: int
) -> DataFrame:
    """Materialize one row per ``chunk``, with per-document ``doc_id`` and ``is_training`` arrays.

    ``tokens`` holds packed indices into the ``words`` dictionary, and ``counts`` holds each word's
    frequency in the training documents. Texts are split on ASCII whitespace, and only A-Z are
    lowercased.
    """
    texts = documents.select(
        "doc_id",
        is_training.eqNullSafe(True).alias("is_training"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    schema = f"""
        doc_id array<{texts.schema["doc_id"].dataType.simpleString()}>, is_training array<boolean>,
        tokens binary, words array<string>, counts array<long>
    """
    chunks = texts.mapInArrow(partial(_encode_chunks, chunk_bytes), schema)
    with default_settings(documents.sparkSession, _FILE_SETTINGS):
        return workspace.keep(
            chunks.withColumn("chunk", F.monotonically_increasing_id())
        )


def count_words(chunks: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the training documents."""
    entries = chunks.select("counts", F.posexplode("words").alias("slot", "word"))
    count = F.get("counts", "slot")
    return entries.filter(count > 0).groupBy("word").agg(F.sum(count).alias("count"))


def iter_training_tokens(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield each chunk's dictionary and the dictionary indices of its training tokens.

    The end-of-text token also marks the start of the next text, so the indices can be treated as a
    circular sequence.
    """
    for batch in batches:
        for words, tokens, is_training in zip(
            batch["words"], batch["tokens"], batch["is_training"]
        ):
            indices = np.frombuffer(tokens.as_buffer(), TOKEN_INDEX_DTYPE)
            yield words.values, _filter_training_tokens(indices, is_training.values)


def get_text_offsets(indices: np.ndarray) -> np.ndarray:
    """Return the start offset of each text in ``indices``, followed by the final end offset."""
    return np.concatenate([[0], np.flatnonzero(indices == 0) + 1])


def _filter_training_tokens(indices: np.ndarray, is_training: pa.Array) -> np.ndarray:
    return indices[
        np.repeat(
            is_training.to_numpy(zero_copy_only=False),
            np.diff(get_text_offsets(indices)),
        )
    ]


def _encode_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_single_row(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    for chunk in rebatch_by_bytes(batches, "text", chunk_bytes):
        split_texts = pc.ascii_split_whitespace(pc.ascii_lower(chunk["text"]))
        is_word = pc.binary_length(split_texts.values).to_numpy() > 0
        encoded = split_texts.values.filter(is_word).dictionary_encode()
        ends = sizes_to_offsets(is_word)[split_texts.offsets.to_numpy()[1:]]
        indices = np.insert(encoded.indices.to_numpy() + 1, ends, 0).astype(
            TOKEN_INDEX_DTYPE
        )
        words = pa.concat_arrays(
            [pa.array([END_OF_TEXT]), encoded.dictionary.cast(pa.string())]
        )
        counts = np.bincount(
            _filter_training_tokens(indices, chunk["is_training"]), minlength=len(words)
        )
        yield pa.record_batch(
            {
                "doc_id": to_single_row(chunk["doc_id"]),
                "is_training": to_single_row(chunk["is_training"]),
                "tokens": [indices.tobytes()],
                "words": to_single_row(words),
                "counts": to_single_row(pa.array(counts)),
            }
        )
