"""Tokenizer wrappers whose token bytes concatenate back to the space-prefixed input text."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from estate_analytics.llm.arrays import sizes_to_offsets
from estate_analytics.llm.frames import slice_by_bytes
from estate_analytics.llm.tokenizing import Encoder, encode_by_words

_SPACE_MARK = "▁"
_BYTES_PER_CALL = 1 << 16
# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100 up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class TokenizerFile:
    """In-memory contents of a tokenizer file, for executors that cannot access its path."""

    content: bytes
    is_byte_level: bool

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        """Read a ``.json`` file as a byte-level tokenizer and any other as a SentencePiece model."""
        return cls(Path(path).read_bytes(), Path(path).suffix == ".json")


class ByteLevelTokenizer(Encoder):
    """A byte-level tokenizer that encodes special-token strings as plain text."""

    def __init__(self, content: bytes):
        # Avoid oversubscribing the CPU: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__(content.decode())
        self._tokenizer.encode_special_tokens = True
        remapped_bytes = sorted(set(range(0x100)) - set(_VISIBLE_BYTES))
        code_point_to_byte = dict(enumerate(remapped_bytes, 0x100))
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.largest_id + 1)
        )
        token_bytes = [
            token.translate(code_point_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())


class SentencePieceTokenizer:
    """A SentencePiece tokenizer. The leading space is stripped because the model adds it back."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        token_bytes = [
            self._spelling(piece_id) for piece_id in range(self._model.vocab_size())
        ]
        self._by_words = not any(re.search(rb"[^ ] ", token) for token in token_bytes)
        self.spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's end offset."""
        if self._by_words:
            return encode_by_words(texts, self._encode_each)
        ids = self._encode_each(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        # A single space is stripped to an empty string, for which the model adds no leading space.
        space_ids = [self._model.piece_to_id(_SPACE_MARK)]
        id_chunks, lengths = [np.zeros(0, np.uint32)], []
        for chunk in slice_by_bytes(texts, _BYTES_PER_CALL):
            stripped_texts = pc.utf8_slice_codeunits(texts[chunk], 1).to_pylist()
            id_lists = [
                ids or space_ids
                for ids in self._model.encode(stripped_texts, num_threads=1)
            ]
            lengths.extend(map(len, id_lists))
            id_chunks.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.array(lengths)), np.concatenate(id_chunks)
        )

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARK, " ").encode()


@lru_cache(maxsize=2)
def open_speller(file: TokenizerFile) -> ByteLevelTokenizer | SentencePieceTokenizer:
    """Load and cache a tokenizer. Its ``spellings`` array maps each token id to its bytes."""
    return (
        ByteLevelTokenizer(file.content)
        if file.is_byte_level
        else SentencePieceTokenizer(file.content)
    )
