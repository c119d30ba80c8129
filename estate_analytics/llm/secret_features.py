"""Batch tokenization and feature extraction for the secret tagger.

A token is a run of letters, digits and ``_ - + /``. Its features are its shape, its prefix and
suffix, the surrounding words and punctuation, and the kind of file it appears in.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 20

# Two padding tokens separate consecutive texts, so context features never cross text boundaries.
_PADDING = b"\n\n\n\n\n\n\n\xff\n\xff\n\n\n\n\n\n\n"
_TOKEN_CLASSES = (
    b"abcdef",
    string.ascii_lowercase[6:].encode(),
    b"ABCDEF",
    string.ascii_uppercase[6:].encode(),
    string.digits.encode(),
    b"_-",
    b"+/",
    bytes(range(128, 256)),
)
_GAP_CLASSES = (b"=", b":", b"\"'`", b"\r\n", b" \t", b".", b"@", bytes(range(128)))
_ASSIGNMENT_GAPS = 0b11
_ALPHABETS = (string.ascii_uppercase.encode(), string.digits.encode())
_LENGTH_CLASS = np.searchsorted(
    [3, 6, 8, 12, 16, 20, 28, 40, 64], np.arange(65), side="right"
)
_LOWER_CASE_MASK = 0x2020202020202020
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """Per-token text index (-1 for padding), byte range within that text, and feature column."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


def _build_class_bit_table(classes: tuple[bytes, ...]) -> bytes:
    """Build a translation table from each byte to the bit of its first matching class, or 0."""
    return bytes(
        next((1 << bit for bit, members in enumerate(classes) if byte in members), 0)
        for byte in range(256)
    )


_TOKEN_BITS = _build_class_bit_table(_TOKEN_CLASSES)
_TOKEN_OR_GAP_BITS = bytes(
    token_bit or gap_bit
    for token_bit, gap_bit in zip(_TOKEN_BITS, _build_class_bit_table(_GAP_CLASSES))
)
_ALPHABET_BITS = _build_class_bit_table(_ALPHABETS)


def tokenize(texts: list[bytes]) -> Tokens:
    """Tokenize a batch of texts. Each text's features are independent of the rest of the batch."""
    data = _PADDING.join([b"", *texts, b""])
    in_token = _translate_bytes(data, _TOKEN_BITS) > 0
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    start, end = boundaries[::2], boundaries[1::2]
    class_masks = np.bitwise_or.reduceat(
        _translate_bytes(data, _TOKEN_OR_GAP_BITS), boundaries
    ).astype(np.uint64)
    classes = class_masks[::2]
    gap_after = class_masks[1::2]

    text_lengths = np.array([len(text) for text in texts])
    text_ends = np.cumsum(text_lengths + len(_PADDING))
    text_index = np.searchsorted(text_ends, start).clip(max=len(texts) - 1)
    text_start = (text_ends - text_lengths)[text_index]
    in_text = (start >= text_start) & (start < text_ends[text_index])
    file_kinds = _detect_file_kinds(texts, text_index[in_text], gap_after[in_text])[
        text_index
    ]

    raw_features = _extract_features(data, start, end, classes, gap_after, file_kinds)
    hashed = (
        (value << 4 | i) * _HASH_MULTIPLIER >> 64 - FEATURE_BITS
        for i, value in enumerate(raw_features)
    )
    features = np.array([feature.astype(np.int32) for feature in hashed])
    return Tokens(
        np.where(in_text, text_index, -1),
        start - text_start,
        end - text_start,
        features,
    )


def _translate_bytes(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), np.uint8)


def _detect_file_kinds(
    texts: list[bytes], text_index: np.ndarray, gap_after: np.ndarray
) -> np.ndarray:
    """Return a bitmask per text: bit 0 if it looks like config, bit 1 if it has a private key."""
    assignment_counts = np.bincount(
        text_index, gap_after & _ASSIGNMENT_GAPS > 0, len(texts)
    )
    is_config = 6 * assignment_counts > np.bincount(text_index, minlength=len(texts))
    has_key_block = np.array([b"PRIVATE KEY-----" in text for text in texts])
    return (is_config + 2 * has_key_block).astype(np.uint64)


def _extract_features(
    data: bytes,
    start: np.ndarray,
    end: np.ndarray,
    classes: np.ndarray,
    gap_after: np.ndarray,
    file_kind: np.ndarray,
) -> Iterator[np.ndarray]:
    length = end - start
    length_bin = _LENGTH_CLASS[length.clip(max=64)].astype(np.uint64)
    alphabet = _translate_bytes(data, _ALPHABET_BITS)
    transitions = np.cumsum(alphabet[1:] != alphabet[:-1], dtype=np.int32)
    transition_rate = (
        (6 * (transitions[end - 2] - transitions[start - 1]) // length)
        .clip(max=3)
        .astype(np.uint64)
    )
    # The shape distinguishes lowercase, uppercase and digits, but not hex from non-hex letters.
    shape = (
        ((classes | classes >> 1) & 0b101 | classes >> 3 & 0b10) << 7
        | length_bin << 3
        | transition_rate
    )
    gap_before = np.roll(gap_after, 1)

    byte_windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    unused_bits = (8 * (8 - length).clip(0)).astype(np.uint64)
    prefix = byte_windows[start] >> np.maximum(unused_bits, 32)
    trailing_bytes = (
        (byte_windows[end - 8] | _LOWER_CASE_MASK) << unused_bits >> unused_bits
    )
    word = trailing_bytes & 2**40 - 1
    suffix = trailing_bytes & 2**24 - 1

    yield from (
        classes,
        shape,
        classes << 8 | length_bin,
        prefix,
        prefix << 8 | length_bin,
        word,
    )
    yield from (
        gap_before << 8 | gap_after,
        gap_before << 8 | length_bin,
        file_kind << 10 | shape,
    )
    yield from (
        np.roll(word, 1),
        np.roll(suffix, 1) << 8 | gap_before & _ASSIGNMENT_GAPS,
    )
    yield from (np.roll(word, 2), np.roll(word, -1))
    yield from (
        np.roll(length_bin, 1) << 8 | gap_before,
        np.roll(length_bin, -1) << 8 | gap_after,
    )
