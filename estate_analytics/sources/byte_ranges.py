"""Split a large CSV or JSON file into records in parallel, by byte range.

Whether a line break or comma is a record boundary depends on all preceding quotes and brackets.
The first pass therefore scans each range twice, assuming it starts outside and then inside quotes.
Prefix sums over these summaries give each range its actual parser state and first record number.
In the second pass, each task emits the records that start in its range, reading ahead to finish
the last one. The records themselves are never shuffled. Both passes read in small blocks, so task
memory scales with the longest record rather than with the range size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators.running_totals import with_total_before
from estate_analytics.sinks.filesystem import to_arrow_uri, resolve_hadoop_path
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Warehouse

MAX_RECORD_BYTES = 64 << 20
_MAX_RANGE_BYTES = 32 << 20
_MIN_RANGE_BYTES = 64 << 10
_BYTES_PER_STEP = 512 << 10
_INITIAL_LOOKAHEAD_BYTES = 4 << 10
_QUOTE, _BACKSLASH, _COMMA, _CR, _LF = b'"\\,\r\n'
_DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_IS_PUNCTUATION = np.array([byte in b"[]{}," for byte in range(256)])
_SCAN_STATS_TYPE = "struct<deepening: long, lowest: long, marks: long>"
_SUMMARY_SCHEMA = (
    f"part long, quotes long, outside {_SCAN_STATS_TYPE}, inside {_SCAN_STATS_TYPE}"
)
_CHUNK_SCHEMA = "number long, piece binary, is_last boolean"


class Scan(NamedTuple):
    """The result of scanning one block of bytes.

    Holds the quote count (``quotes``), the offsets of candidate record boundaries (``marks``),
    their relative nesting depths (``depths``) and the net change in depth (``deepening``).
    """

    quotes: int
    marks: np.ndarray
    depths: np.ndarray
    deepening: int


class _ScanStats(NamedTuple):
    """Net depth change, plus the minimum depth of candidate boundaries and their count there."""

    deepening: int = 0
    lowest: int = 0
    marks: int = 0

    def then(self, scan: Scan) -> _ScanStats:
        """Return these statistics combined with the scan of the next block."""
        min_depth = self.lowest
        boundary_count = self.marks
        depths = self.deepening + scan.depths
        if len(depths) and (not boundary_count or depths.min() < min_depth):
            min_depth, boundary_count = int(depths.min()), 0
        boundary_count += int(np.count_nonzero(depths == min_depth))
        return _ScanStats(self.deepening + scan.deepening, min_depth, boundary_count)


@dataclass(frozen=True)
class Dialect:
    """A file format's ``scan`` function and the nesting ``depth`` of its record boundaries.

    ``scan`` uses the first byte of its input only as lookbehind context.
    """

    scan: Callable[[bytes, bool], Scan]
    depth: int


def _scan_csv(data: bytes, is_quoted: bool) -> Scan:
    """Find record boundaries after unquoted line breaks, skipping empty lines."""
    values = np.frombuffer(data, np.uint8)
    block = values[1:]
    line_starts = np.flatnonzero(values[:-1] == _LF)
    quotes = np.flatnonzero(block == _QUOTE)
    boundaries = _filter_unquoted_offsets(
        line_starts[~np.isin(block[line_starts], (_CR, _LF))], quotes, is_quoted
    )
    return Scan(len(quotes), boundaries, np.zeros_like(boundaries), 0)


def _scan_json(data: bytes, is_quoted: bool) -> Scan:
    """Find unquoted commas and their depths. Those directly in the outer array delimit records."""
    values = np.frombuffer(data.replace(b"\\\\", b"__"), np.uint8)
    block = values[1:]
    quotes = np.flatnonzero((block == _QUOTE) & (values[:-1] != _BACKSLASH))
    token_offsets = _filter_unquoted_offsets(
        np.flatnonzero(_IS_PUNCTUATION[block]), quotes, is_quoted
    )
    deltas = _DEPTH_DELTA[block[token_offsets]]
    is_comma = block[token_offsets] == _COMMA
    return Scan(
        len(quotes),
        token_offsets[is_comma],
        np.cumsum(deltas)[is_comma],
        int(deltas.sum()),
    )


def _filter_unquoted_offsets(
    offsets: np.ndarray, quotes: np.ndarray, is_quoted: bool
) -> np.ndarray:
    return offsets[np.searchsorted(quotes, offsets) % 2 == is_quoted]


CSV = Dialect(_scan_csv, depth=0)
JSON_ARRAY = Dialect(_scan_json, depth=1)


def read_record_chunks(
    spark: SparkSession,
    path: str,
    dialect: Dialect,
    range_bytes: int | None = None,
    longest_record: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Split a file at record boundaries into rows of 0-based ``number``, ``piece``, ``is_last``.

    Concatenating the chunks reproduces the file, separators included. By default there is one
    range per core, capped at 32 MB each. A record exceeding ``longest_record`` bytes, as caused by
    an unclosed quote, fails the read before any task buffers much of the file.
    """
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    size = filesystem.getFileStatus(hadoop_path).getLen()
    cores = spark.sparkContext.defaultParallelism
    range_bytes = range_bytes or min(
        _MAX_RANGE_BYTES, max(_MIN_RANGE_BYTES, math.ceil(size / cores))
    )
    file = _SplitFile(
        to_arrow_uri(spark, path), size, dialect, range_bytes, longest_record
    )
    num_ranges = max(1, math.ceil(size / range_bytes))
    num_tasks = min(num_ranges, max(cores, math.ceil(size / _MAX_RANGE_BYTES)))
    with ScratchDir(spark) as scratch:
        range_ids = spark.range(num_ranges, numPartitions=num_tasks)
        summaries = scratch.keep(range_ids.mapInArrow(file.summarise, _SUMMARY_SCHEMA))
        ranges = Warehouse.at(spark, None).replace(
            "ranges", _resolve_range_states(summaries, dialect, scratch)
        )
    partitioned = ranges.repartitionById(
        num_tasks, (F.col("part") % num_tasks).cast("int")
    )
    return _hide_size_estimate(partitioned).mapInArrow(file.cut, _CHUNK_SCHEMA)


def _hide_size_estimate(ranges: DataFrame) -> DataFrame:
    """Drop size statistics so Spark does not broadcast the file based on the small range table."""
    return ranges.sparkSession.createDataFrame(ranges.rdd, ranges.schema)


def _resolve_range_states(
    summaries: DataFrame, dialect: Dialect, scratch: ScratchDir
) -> DataFrame:
    """Return the ranges in which chunks start, with parser state and ``first`` chunk number."""

    def with_prefix_sum(ranges: DataFrame, name: str, amount: Column) -> DataFrame:
        block = F.shiftright("part", 14)
        return with_total_before(
            ranges, name, amount, keys=[], order_by=["part"], block=block
        )

    is_quoted = F.col("earlier_quotes") % 2 == 1
    stats = F.when(is_quoted, F.col("inside")).otherwise(F.col("outside"))
    ranges = with_prefix_sum(summaries, "earlier_quotes", F.col("quotes")).select(
        "part", is_quoted.alias("is_quoted"), F.inline(F.array(stats))
    )
    ranges = with_prefix_sum(scratch.keep(ranges), "depth", F.col("deepening"))
    boundary_count = F.when(
        F.col("depth") + F.col("lowest") <= dialect.depth, F.col("marks")
    ).otherwise(0)
    ranges = ranges.withColumn(
        "pieces", boundary_count + (F.col("part") == 0).cast("long")
    )
    return with_prefix_sum(ranges.filter(F.col("pieces") > 0), "first", F.col("pieces"))


@dataclass(frozen=True)
class _SplitFile:
    uri: str
    size: int
    dialect: Dialect
    range_bytes: int
    longest_record: int

    def summarise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Summarise each range. Only its minimum-depth candidates can be record boundaries."""

        def summarise_range(range_id: int) -> dict:
            quote_count, stats_by_state = 0, [_ScanStats(), _ScanStats()]
            for data in self._steps(
                file, range_id * self.range_bytes, self._step_lengths(range_id)
            ):
                scans = [
                    self.dialect.scan(data, (quote_count + n) % 2 == 1)
                    for n in range(2)
                ]
                stats_by_state = list(map(_ScanStats.then, stats_by_state, scans))
                quote_count += scans[0].quotes
            outside, inside = (stats._asdict() for stats in stats_by_state)
            return {
                "part": range_id,
                "quotes": quote_count,
                "outside": outside,
                "inside": inside,
            }

        with self._open() as file:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(map(summarise_range, batch["id"].to_pylist()))
                )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with self._open() as file:
            for byte_range in chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                yield from self._cut_range(file, byte_range)

    def _cut_range(
        self, file: pa.NativeFile, byte_range: dict
    ) -> Iterator[pa.RecordBatch]:
        """Yield a range's records block by block, carrying over only the incomplete record."""
        start = byte_range["part"] * self.range_bytes
        first_number = byte_range["first"]
        lengths = self._step_lengths(byte_range["part"])
        blocks = self._stretches(
            file, start, lengths, byte_range["is_quoted"], byte_range["depth"]
        )
        data = b""
        offsets = np.array([] if start else [0], np.int64)
        for block, boundaries in islice(blocks, len(lengths)):
            consumed = int(offsets[-1]) if len(offsets) else len(data)
            if len(offsets) > 1:
                yield self._pieces(data[:consumed], offsets[:-1], first_number, start)
                first_number += len(offsets) - 1
            self._check_length(len(data) - consumed, start + consumed)
            offsets = np.append(offsets[-1:], len(data) + boundaries) - consumed
            data = data[consumed:] + block
            start = start + consumed
        if first_number + len(offsets) != byte_range["first"] + byte_range["pieces"]:
            raise ValueError(
                f"the file is malformed, or has changed, near byte {start}"
            )
        for block, boundaries in blocks:
            data += block[: boundaries[0]] if len(boundaries) else block
            if len(boundaries) or len(data) - offsets[-1] > self.longest_record:
                break
        yield self._pieces(data, offsets, first_number, start)

    def _check_length(self, length: int, start: int) -> None:
        if length > self.longest_record:
            raise ValueError(
                f"a record near byte {start} is too long; is a quote left open?"
            )

    def _pieces(
        self, data: bytes, offsets: np.ndarray, first_number: int, start: int
    ) -> pa.RecordBatch:
        bounds = np.append(offsets, len(data)).astype(np.int32)
        self._check_length(np.diff(bounds).max(), start)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        return pa.record_batch(
            {
                "number": first_number + np.arange(len(offsets)),
                "piece": pa.Array.from_buffers(pa.binary(), len(offsets), buffers),
                "is_last": bounds[1:].astype(np.int64) == self.size - start,
            }
        )

    def _stretches(
        self,
        file: pa.NativeFile,
        start: int,
        lengths: list[int],
        is_quoted: bool,
        depth: int,
    ) -> Iterator[tuple[bytes, np.ndarray]]:
        """Yield a range's blocks, then growing lookahead blocks, each with its record offsets."""
        lookahead_lengths = (_INITIAL_LOOKAHEAD_BYTES << step for step in range(32))
        for data in self._steps(file, start, chain(lengths, lookahead_lengths)):
            scan = self.dialect.scan(data, is_quoted)
            yield data[1:], scan.marks[depth + scan.depths == self.dialect.depth]
            depth += scan.deepening
            is_quoted ^= scan.quotes % 2 == 1

    def _step_lengths(self, range_id: int) -> list[int]:
        length = max(1, min(self.range_bytes, self.size - range_id * self.range_bytes))
        return [
            min(_BYTES_PER_STEP, length - offset)
            for offset in range(0, length, _BYTES_PER_STEP)
        ]

    def _steps(
        self, file: pa.NativeFile, start: int, lengths: Iterable[int]
    ) -> Iterator[bytes]:
        """Read consecutive blocks of the given lengths, stopping at the end of the file."""
        for length in lengths:
            yield self._read(file, start, length)
            start += length
            if start >= self.size:
                return

    def _open(self) -> pa.NativeFile:
        filesystem, path = FileSystem.from_uri(self.uri)
        return filesystem.open_input_file(path)

    def _read(self, file: pa.NativeFile, start: int, length: int) -> bytes:
        """Read a block prefixed with one lookbehind byte, masked if it is an escaped backslash."""
        preceding = b""
        while len(preceding) < min(start, self.longest_record) and not preceding.strip(
            b"\\"
        ):
            lookbehind_length = min(start, 2 * len(preceding) + 64)
            preceding = file.read_at(lookbehind_length, start - lookbehind_length)
        prefix = preceding.replace(b"\\\\", b"__")[-1:] or b"_"
        return prefix + file.read_at(min(length, self.size - start), start)
