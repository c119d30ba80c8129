"""Quality filtering that rejects repetitive or incompressible text by compression ratio.

The compression ratio of prose depends mostly on its length. A much lower ratio indicates repetitive
text, and a much higher one indicates noise or encoded data. Fixed-size chunks are measured as well
as the full text, since a document that mixes both kinds of content has a normal overall ratio.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from estate_analytics.llm.frames import annotate
from estate_analytics.llm.words import shingle_hashes

# (text length in bytes, min ratio, max ratio), where ratio is compressed / uncompressed size.
PROSE_COMPRESSION_LIMITS = (
    (16, 0.80, 2.00),
    (64, 0.45, 1.30),
    (128, 0.38, 1.10),
    (256, 0.33, 0.95),
    (512, 0.30, 0.82),
    (1024, 0.27, 0.74),
    (4096, 0.22, 0.68),
    (16384, 0.18, 0.64),
    (65536, 0.15, 0.62),
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WIDTH = 8
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, n_chunks long, n_repetitive_chunks long,
    n_incompressible_chunks long, band_verdict string
"""


@dataclass(frozen=True)
class CompressionBands:
    """Accepted Zstandard compression ratios, interpolated between the listed text lengths."""

    limits: Sequence[tuple[int, float, float]] = PROSE_COMPRESSION_LIMITS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3

    @cached_property
    def _curves(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths, min_ratios, max_ratios = np.array(sorted(self.limits)).T
        return np.log(lengths), min_ratios, max_ratios

    def band(self, length: int) -> tuple[float, float]:
        """Return the minimum and maximum accepted ratio for a text of ``length`` bytes."""
        log_lengths, min_ratios, max_ratios = self._curves
        return np.interp(np.log(length), log_lengths, min_ratios), np.interp(
            np.log(length), log_lengths, max_ratios
        )


def assess_quality(
    documents: DataFrame,
    bands: CompressionBands = CompressionBands(),
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add word counts, compression metrics and a ``kept`` flag to each row, without a shuffle.

    ``base_failed`` flags texts with too few words, or with too many words inside repeated 8-grams.
    ``band_verdict`` is ``prose``, ``repetitive``, ``incompressible`` or ``empty``, and only prose
    that passes the base checks is kept. A null or empty text has counts of 0 and a null ratio.
    Each row is evaluated on its text alone, so duplicate rows and null ids need no special
    handling. Time and memory per document are linear in the text length.
    """
    with_metrics = annotate(
        documents, partial(_compute_metrics, bands), _METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("band_verdict") == "prose"),
        }
    )


def _compute_metrics(bands: CompressionBands, texts: list[bytes]) -> Iterator[tuple]:
    compressor = ZstdCompressor(level=bands.level)
    return (
        _compute_word_stats(text) + _compute_compression_stats(text, bands, compressor)
        for text in texts
    )


def _compute_word_stats(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_hashes = shingle_hashes(words, _REPEAT_WIDTH)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return int(np.minimum(np.diff(starts), _REPEAT_WIDTH).sum()) + _REPEAT_WIDTH


def _compute_compression_stats(
    text: bytes, bands: CompressionBands, compressor: ZstdCompressor
) -> tuple:
    if not text:
        return None, 0, 0, 0, "empty"
    chunk_size = bands.chunk_bytes
    # Align the last chunk to the end of the text, allowing overlap, so all chunks are equal in size.
    offsets = (
        [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
        if len(text) > chunk_size
        else []
    )
    chunk_ratios = [
        len(compressor.compress(text[offset : offset + chunk_size])) / chunk_size
        for offset in offsets
    ]
    min_ratio, max_ratio = bands.band(chunk_size)
    n_repetitive = sum(1 for ratio in chunk_ratios if ratio < min_ratio)
    n_incompressible = sum(1 for ratio in chunk_ratios if ratio > max_ratio)

    ratio = len(compressor.compress(text)) / len(text)
    min_ratio, max_ratio = bands.band(len(text))
    if not min_ratio <= ratio <= max_ratio:
        verdict = "repetitive" if ratio < min_ratio else "incompressible"
    elif n_repetitive + n_incompressible > bands.max_odd_chunk_share * len(offsets):
        verdict = "repetitive" if n_repetitive >= n_incompressible else "incompressible"
    else:
        verdict = "prose"
    return ratio, len(offsets), n_repetitive, n_incompressible, verdict
