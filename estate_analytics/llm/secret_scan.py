"""Secret detection in text using regular expressions and a conditional random field (CRF).

The regexes match three common credential formats. The CRF tagger uses token shape and context
features to detect what they miss, such as vendor tokens, passwords in URLs and private keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from estate_analytics.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf, decode_tags
from estate_analytics.llm.frames import annotate
from estate_analytics.llm.secret_examples import LabelledExample, generate_examples
from estate_analytics.llm.secret_features import FEATURE_BITS, tokenize

# Secret kind -> (regex, minimum length of its last capture group). Spans cover the whole match.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"

_NUM_GENERATED_EXAMPLES = 2_500
_L2_PENALTY = 0.1
_IMPOSSIBLE_SCORE = -1e6


class SecretTagger:
    """CRF sequence tagger that marks secrets with BIO (begin, inside, outside) tags."""

    def __init__(self, examples: Sequence[LabelledExample] | None = None):
        """Train on short labelled texts, defaulting to 2,500 synthetic examples."""
        examples = examples or generate_examples(_NUM_GENERATED_EXAMPLES)
        tokens = tokenize([example.text.encode() for example in examples])
        is_text_token = tokens.text >= 0
        lengths = np.bincount(tokens.text[is_text_token], minlength=len(examples))
        token_starts = np.split(tokens.start[is_text_token], np.cumsum(lengths)[:-1])
        tags = np.concatenate(list(map(_spans_to_tags, examples, token_starts)))
        self._crf = ChainCrf.fit(
            tokens.features[:, is_text_token], tags, lengths, _L2_PENALTY
        )

    @cached_property
    def _weights(self) -> np.ndarray:
        return self._crf.weight_table(1 << FEATURE_BITS)

    def spans(self, texts: list[bytes]) -> list[list[tuple[int, int]]]:
        """Return the secret spans in each text as end-exclusive code point offsets."""
        tokens = tokenize(texts)
        scores = sum(self._weights.take(feature, axis=0) for feature in tokens.features)
        scores[tokens.text < 0] = _IMPOSSIBLE_SCORE
        tags = decode_tags(scores, self._crf.transitions)
        is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
        first_tokens = np.flatnonzero((tags != OUTSIDE) & ~is_continuation)
        last_tokens = np.flatnonzero((tags != OUTSIDE) & ~np.roll(is_continuation, -1))
        byte_spans = [[] for _ in texts]
        for first, last in zip(first_tokens, last_tokens, strict=True):
            byte_spans[tokens.text[first]].append(
                (tokens.start[first], tokens.end[last])
            )
        return list(map(_to_code_point_spans, texts, byte_spans))


def scan_secrets(documents: DataFrame, tagger: SecretTagger | None = None) -> DataFrame:
    """Add a ``secrets`` array of findings (``kind``, ``start``, ``end``) without a shuffle.

    Offsets are end-exclusive code points. Findings are sorted by start, then by ``PATTERNS`` order.
    Findings of different kinds may overlap, but a ``tagged`` span is dropped if a regex match
    contains it. Null or empty texts have no findings. Rows are scanned independently, so duplicate
    rows get identical findings and the id may be null. Long texts are tagged without chunking, in
    time and memory linear in their length.
    """
    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return annotate(documents, partial(_scan_texts, tagger or SecretTagger()), schema)


def _scan_texts(tagger: SecretTagger, texts: list[bytes]) -> Iterator[tuple]:
    findings_by_row = [[] for _ in texts]
    batch = pa.array(texts, pa.binary())
    for kind, (pattern, min_length) in PATTERNS.items():
        # Prefilter with Arrow: most texts have no match, and it rejects them much faster than ``re``.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(batch, pattern)
        ).to_pylist():
            matches = re.finditer(
                pattern, texts[row].decode(errors="replace"), re.ASCII
            )
            findings_by_row[row] += [
                (kind, *m.span()) for m in matches if len(m[m.lastindex]) >= min_length
            ]
    for regex_findings, tagged_spans in zip(
        findings_by_row, tagger.spans(texts), strict=True
    ):
        yield (_merge_findings(regex_findings, tagged_spans),)


def _merge_findings(
    regex_findings: list[tuple[str, int, int]], tagged_spans: list[tuple[int, int]]
) -> list[tuple]:
    findings, max_end = [], 0
    spans = regex_findings + [(TAGGED, *span) for span in tagged_spans]
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGED or end > max_end:
            findings.append((kind, start, end))
            max_end = max(max_end, end)
    return findings


def _spans_to_tags(example: LabelledExample, token_starts: np.ndarray) -> np.ndarray:
    tags = np.full(len(token_starts), OUTSIDE)
    for span in example.spans:
        start, end = np.searchsorted(
            token_starts, [len(example.text[:offset].encode()) for offset in span]
        )
        tags[start:end] = INSIDE
        tags[start : min(start + 1, end)] = BEGIN
    return tags


def _to_code_point_spans(
    text: bytes, spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    if not spans:
        return []
    code_point_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return list(map(tuple, np.searchsorted(code_point_starts, spans).tolist()))
