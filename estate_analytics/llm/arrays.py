"""Helpers for working with NumPy and Arrow arrays inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from estate_analytics.llm.frames import slice_by_bytes


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` of ``column``. Rows are never split."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max(1, target_bytes // 8)):
            buffered.append(batch[row_slice])
            buffered_bytes += buffered[-1][column].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run into one binary value, which Spark transfers much faster than an array."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    packed: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a packed array. The inverse of ``pack_binary_array``."""
    packed = packed.cast(pa.large_binary())
    _, offset_buffer, data_buffer = packed.buffers()
    byte_offsets = np.frombuffer(offset_buffer, np.int64)[packed.offset :][
        : len(packed) + 1
    ]
    values = np.frombuffer(data_buffer[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def concat_pieces(
    pieces: pa.LargeBinaryArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the pieces selected by each run of indices into one binary value per run."""
    _, offset_buffer, data_buffer = pieces.take(indices).buffers()
    buffers = [
        None,
        pa.py_buffer(np.frombuffer(offset_buffer, np.int64)[offsets]),
        data_buffer,
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
