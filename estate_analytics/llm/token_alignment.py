"""Align two tokenizers over a corpus, for example to transfer a model to a new vocabulary.

Each text is split into alignment groups at the byte offsets where both tokenizers end a token.
Within a group, every token from tokenizer A is linked to every token from tokenizer B. Aggregated
over the corpus, the link counts show which B ids correspond to each A id.

Each text is tokenized once, and only id pair counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.llm.arrays import (
    pack_binary_array,
    sizes_to_offsets,
    unpack_binary_array,
    rebatch_by_bytes,
    concat_pieces,
)
from estate_analytics.llm.frames import slice_by_bytes
from estate_analytics.llm.spellers import TokenizerFile, open_speller
from estate_analytics.llm.storage import Workspace, materialize
from estate_analytics.llm.token_groups import ID_BITS, AlignedGroups, TokenBatch
from estate_analytics.operators.joins import lookup

_TEXT_BYTES_PER_BATCH = 4 << 20
_ID_BYTES_PER_BATCH = 1 << 16
_SLICES_PER_AGGREGATION = 64
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

TokenWidths = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class DualTokenization:
    """Packed ``a_ids`` and ``b_ids`` per ``doc_id``, plus the byte length of each token id."""

    documents: DataFrame
    widths: TokenWidths


def tokenize_with_both(
    documents: DataFrame, a_path: str | Path, b_path: str | Path
) -> DualTokenization:
    """Encode each text, prefixed with a space, using two byte-level or SentencePiece tokenizers.

    No special tokens are added, and special-token strings are encoded as plain text. A text gets no
    tokens if it is null or empty, or if either tokenizer fails to round-trip its exact bytes. Each
    input row produces one output row, even with a null or duplicate id. Other columns are ignored.
    """
    files = [TokenizerFile.read(path) for path in (a_path, b_path)]
    a_widths, b_widths = (
        pc.binary_length(open_speller(file).spellings).to_numpy() for file in files
    )
    if max(len(a_widths), len(b_widths)) > 2**ID_BITS:
        raise ValueError(f"a vocabulary may have at most {2**ID_BITS} ids")
    text = F.nullif(F.try_validate_utf8(F.col("text").cast("string")), F.lit(""))
    prefixed_text = F.coalesce(F.concat(F.lit(" "), text), F.lit(""))
    encode = partial(
        _encode_batches, documents.sparkSession.sparkContext.broadcast(files)
    )
    schema = f"{_doc_id_ddl(documents)}, a_ids binary, b_ids binary"
    encoded_df = documents.select("doc_id", prefixed_text.alias("text")).mapInArrow(
        encode, schema
    )
    indexed_df = encoded_df.withColumn("serial", F.monotonically_increasing_id())
    return DualTokenization(materialize(indexed_df), (a_widths, b_widths))


def count_links(tokenized: DualTokenization) -> DataFrame:
    """Count the ``documents`` that link each (``a_id``, ``b_id``) pair, including duplicate rows.

    ``is_best`` flags the pair with the highest document count for each A id, including ties.
    """
    partial_counts = tokenized.documents.select("a_ids", "b_ids").mapInArrow(
        partial(_count_token_pairs, tokenized.widths), "pair long, documents long"
    )
    a_id = F.shiftright("pair", ID_BITS)
    b_id = F.col("pair") % 2**ID_BITS
    # Each window partition is bounded by the size of vocabulary B.
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return materialize(
        partial_counts.groupBy(a_id.alias("a_id"), b_id.alias("b_id"))
        .agg(F.sum("documents").alias("documents"))
        .withColumn("is_best", F.col("documents") == max_count)
    )


def align_tokens(
    tokenized: DualTokenization,
    pairs: DataFrame,
    *,
    max_broadcast_pairs: int = 2_000_000,
) -> DataFrame:
    """Return each document's ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``, and link statistics.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens, groups and links. ``pairs`` is
    the output of ``count_links`` for this or another corpus: ``n_best`` counts the links it flags
    as best, and ``count_sum`` sums its document counts over all links. A text without tokens gets
    zero counts and empty groups.

    The ``max_broadcast_pairs`` most frequent pairs are broadcast, and the rest use a shuffle join.
    Time and memory are linear in text length, even if a long text forms a single group.
    """
    pair_key = (F.shiftleft("a_id", ID_BITS) + F.col("b_id")).alias("pair")
    top_pairs = pairs = pairs.select(pair_key, "documents", "is_best")
    documents = tokenized.documents.withColumns(
        {"n_best": F.lit(0), "count_sum": F.lit(0)}
    )
    if pairs.count() > max_broadcast_pairs:
        top_pairs = materialize(
            pairs.orderBy(F.desc("documents"), "pair").limit(max_broadcast_pairs)
        )
        non_broadcast_stats = _sum_non_broadcast_links(
            tokenized, _broadcast_pairs(top_pairs), pairs
        )
        joined_df = tokenized.documents.join(non_broadcast_stats, "serial", "left")
        documents = joined_df.fillna(0, ["n_best", "count_sum"])
    schema = f"{_doc_id_ddl(documents)}, {' long, '.join(_COUNT_COLUMNS)} long, groups string"
    return documents.mapInArrow(
        partial(_summarize_alignments, tokenized.widths, _broadcast_pairs(top_pairs)),
        schema,
    )


@dataclass(frozen=True)
class _PairLookup:
    """Sorted pair keys and their statistics, ending with an all-zero sentinel for unknown pairs."""

    pair: np.ndarray
    documents: np.ndarray
    is_best: np.ndarray

    def places(self, pairs: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.pair[:-1], pairs)
        return np.where(self.pair[indices] == pairs, indices, len(self.pair) - 1)


def _broadcast_pairs(pairs: DataFrame) -> Broadcast[_PairLookup]:
    columns = pairs.toArrow().sort_by("pair").columns
    pair_lookup = _PairLookup(*(np.append(column.to_numpy(), 0) for column in columns))
    return pairs.sparkSession.sparkContext.broadcast(pair_lookup)


def _sum_non_broadcast_links(
    tokenized: DualTokenization, known: Broadcast[_PairLookup], pairs: DataFrame
) -> DataFrame:
    """Aggregate ``n_best`` and ``count_sum`` per ``serial`` for links missing from the broadcast."""
    widths = tokenized.widths

    def iter_non_broadcast_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, groups in _iter_alignment_groups(batches, widths):
            pair_keys, row_indices, link_counts = groups.links()
            columns = {
                "serial": batch["serial"].take(row_indices),
                "pair": pair_keys,
                "times": link_counts,
            }
            is_missing = known.value.documents[known.value.places(pair_keys)] == 0
            yield pa.record_batch(columns).filter(is_missing)

    link_count = F.col("times")
    schema = "serial long, pair long, times long"
    with Workspace(pairs.sparkSession) as workspace:
        links = workspace.keep(
            tokenized.documents.mapInArrow(iter_non_broadcast_links, schema)
        )
        return materialize(
            lookup(links, pairs, ["pair"], row_id="serial")
            .groupBy("serial")
            .agg(
                F.sum(F.when(F.col("is_best"), link_count)).alias("n_best"),
                F.sum(link_count * F.col("documents")).alias("count_sum"),
            )
        )


def _doc_id_ddl(documents: DataFrame) -> str:
    return documents.select(F.col("doc_id").alias("doc_id")).schema.toNullable().toDDL()


def _token_id_dtype(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 2**16 else "<u4"


def _encode_batches(
    files: Broadcast[list[TokenizerFile]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        texts, encodings, is_lossless = batch["text"], [], np.ones(len(batch), bool)
        for tokenizer in map(open_speller, files.value):
            ids, end_offsets = tokenizer.encode(texts)
            decoded = concat_pieces(tokenizer.spellings, ids, np.append(0, end_offsets))
            is_lossless &= pc.equal(decoded, texts.cast(decoded.type)).to_numpy(
                zero_copy_only=False
            )
            encodings.append(
                (
                    ids.astype(_token_id_dtype(len(tokenizer.spellings))),
                    np.diff(end_offsets, prepend=0),
                )
            )
        a_ids, b_ids = (
            pack_binary_array(
                ids[np.repeat(is_lossless, sizes)],
                sizes_to_offsets(sizes * is_lossless),
            )
            for ids, sizes in encodings
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "a_ids": a_ids, "b_ids": b_ids}
        )


def _iter_alignment_groups(
    batches: Iterator[pa.RecordBatch], widths: TokenWidths
) -> Iterator[tuple[pa.RecordBatch, AlignedGroups]]:
    """Yield small slices of each batch together with their alignment groups."""
    for batch in batches:
        for sub_batch in (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch["a_ids"], _ID_BYTES_PER_BATCH)
        ):
            a_tokens, b_tokens = (
                TokenBatch(
                    *unpack_binary_array(
                        sub_batch[column], _token_id_dtype(len(token_widths))
                    ),
                    token_widths,
                )
                for column, token_widths in zip(("a_ids", "b_ids"), widths, strict=True)
            )
            yield sub_batch, AlignedGroups.cut(a_tokens, b_tokens)


def _count_token_pairs(
    widths: TokenWidths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pair_arrays = (
        groups.links().pair for _, groups in _iter_alignment_groups(batches, widths)
    )
    while chunk := list(islice(pair_arrays, _SLICES_PER_AGGREGATION)):
        unique_pairs, document_counts = np.unique(
            np.concatenate(chunk), return_counts=True
        )
        yield pa.record_batch({"pair": unique_pairs, "documents": document_counts})


def _summarize_alignments(
    widths: TokenWidths,
    known: Broadcast[_PairLookup],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, groups in _iter_alignment_groups(batches, widths):
        pair_keys, row_indices, link_counts = groups.links()
        lookup_indices = known.value.places(pair_keys)
        totals = np.array(
            [np.zeros(len(batch), int), batch["n_best"], batch["count_sum"]], np.int64
        )
        weights = (
            1,
            known.value.is_best[lookup_indices],
            known.value.documents[lookup_indices],
        )
        for total, weight in zip(totals, weights, strict=True):
            np.add.at(total, row_indices, link_counts * weight)
        sizes = [np.diff(sequence.bounds) for sequence in (groups.a, groups.b, groups)]
        counts = dict(zip(_COUNT_COLUMNS, [*sizes, *totals], strict=True))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **counts, "groups": groups.as_text()}
        )
