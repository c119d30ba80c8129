"""Encode batches of texts as token ids."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from estate_analytics.llm.frames import slice_by_bytes

_BYTES_PER_CALL = 1 << 16
_WORDS_PER_LINE = 256
_MAX_CACHE_BYTES = 12 << 20
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(0x100)])
_IS_VISIBLE = np.array([0x20 < byte < 0x7F for byte in range(0x100)])


class WordCache:
    """Cache of token ids by word, so that only unseen words are encoded.

    When the cache exceeds ``size`` bytes, it evicts everything except the latest batch of words,
    which includes the common ones. Memory use therefore does not grow with the corpus.
    """

    def __init__(self, size: int = _MAX_CACHE_BYTES):
        self._size = size
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(
        self, encode_fn: Callable[[pa.Array], pa.LargeListArray], words: pa.Array
    ) -> pa.LargeListArray:
        """Return the token ids of each word, encoding cache misses. ``words`` must be distinct."""
        word_indices = pc.index_in(self._words, words)
        cache_rows = np.full(len(words), -1)
        cache_rows[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_rows < 0)):
            cache_rows[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._ids = pa.concat_arrays([self._ids, encode_fn(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        ids = self._ids.take(cache_rows)
        if self._words.nbytes + self._ids.nbytes > self._size:
            self._words, self._ids = words, ids
        return ids


class Encoder:
    """Tokenizer loaded from JSON that never truncates, pads or adds special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._by_words = _supports_word_splitting(self._tokenizer, vocabulary)
        # A byte-level vocabulary represents each byte as one character, except in added tokens.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._is_break = _is_word_or_punctuation_break
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            if set(token.content) & set(".,\n"):
                self._is_break = _is_word_break

    def encode(
        self, texts: pa.Array, cache: WordCache | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text.

        If the tokenizer supports it, texts are split at word boundaries and each distinct word is
        encoded once, or read from ``cache`` if an earlier call to this encoder stored it. The ids
        are identical to those from encoding the whole texts.
        """
        if not self._by_words:
            return self._encode_each(texts)
        encode_words = (
            partial(cache.encode, self._encode_words) if cache else self._encode_words
        )
        return encode_by_words(texts, encode_words, self._is_break)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words concatenated into lines, then split the ids per word by byte length.

        This amortizes the high fixed cost of each tokenizer call.
        """
        data, offsets = _get_buffer_and_offsets(words)
        is_line_start = ~self._is_break(data)[offsets]
        is_line_start[::_WORDS_PER_LINE] = True
        ids, _ = self._encode_each(_split_at_offsets(data, offsets[is_line_start]))
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for batch_slice in slice_by_bytes(texts, _BYTES_PER_CALL):
            batch = texts[batch_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, id_lists))
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return np.concatenate(ids), np.cumsum(lengths)


def encode_by_words(
    texts: pa.Array,
    encode_words: Callable[[pa.Array], pa.LargeListArray],
    is_break: Callable[[pa.Buffer], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into words and encode each distinct word once.

    By default, texts are split before each space that follows a word.
    """
    data, offsets = _get_buffer_and_offsets(texts)
    is_boundary = (is_break or _is_word_break)(data)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = _split_at_offsets(data, word_offsets).dictionary_encode()
    ids = encode_words(words.dictionary).take(words.indices)
    return (
        ids.values.to_numpy(),
        ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets[1:])],
    )


def _supports_word_splitting(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    """Check that tokens preserve the input bytes and a space after a word always starts a token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def _get_buffer_and_offsets(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return a zero-copy buffer of all texts, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _split_at_offsets(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data
    )


def _is_word_break(data: pa.Buffer) -> np.ndarray:
    """Return a mask of the spaces that follow visible ASCII or a code point in U+00C0 to U+07FF.

    The mask has one entry per byte, plus one for the end of the buffer.
    """
    values = np.frombuffer(data, np.uint8)
    lead_byte, prev_byte = values[:-2], values[1:-1]
    is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    is_break = np.zeros(len(values) + 1, bool)
    is_break[2:-1] = is_visible & (values[2:] == 0x20)
    return is_break


def _is_word_or_punctuation_break(data: pa.Buffer) -> np.ndarray:
    """Extend the word break mask with other positions where byte-level tokens always end.

    This reduces the number of distinct words to encode. The extra breaks are before a period or
    comma that follows an ASCII letter, before a newline that follows visible ASCII, and also after
    that newline if the next byte is visible ASCII.
    """
    values = np.frombuffer(data, np.uint8)
    is_break = _is_word_break(data)
    punctuation = 1 + np.flatnonzero(
        (values[1:] == ord(".")) | (values[1:] == ord(","))
    )
    is_break[punctuation[_IS_LETTER[values[punctuation - 1]]]] = True
    newlines = 1 + np.flatnonzero(values[1:-1] == ord("\n"))
    newlines = newlines[_IS_VISIBLE[values[newlines - 1]]]
    is_break[newlines] = True
    is_break[newlines[_IS_VISIBLE[values[newlines + 1]]] + 1] = True
    return is_break
