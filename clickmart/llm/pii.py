"""Detect and redact PII using regex patterns combined with a character-level BiLSTM-CRF tagger.

The tagger processes every character of every text. It detects what the patterns miss: obfuscated email addresses,
IPv6 addresses, phone numbers without a country code, mistyped card numbers, and consecutive numbers in a list.
"""

import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from clickmart.llm.arrays import lengths_to_offsets, segment_positions, find_runs
from clickmart.llm.batches import whole_text, with_arrow_columns
from clickmart.llm.pii_examples import (
    PASSAGE_CHARS,
    generate_synthetic_examples,
    sample_passages,
)
from clickmart.llm.pii_patterns import PII_KINDS, Span, extract_digits, pattern_spans
from clickmart.llm.tagger import Tagger
from clickmart.llm.viterbi import viterbi_decode

# The model scores overlapping windows. Positions near a window's edge lack context, so use the adjacent window's scores.
WINDOW = 320
OVERLAP = 48
_STRIDE = WINDOW - OVERLAP
_MARGIN = OVERLAP // 2
_WINDOWS_PER_BATCH = 640
_SLICE_BYTES = 2 << 20

# Each character maps to its first UTF-8 byte, with all digits collapsed to "0" and all non-ASCII characters to 128.
_SYMBOLS = bytes(
    ord("0") if chr(byte) in string.digits else min(byte, 128) for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_PADDING = b"\n"
_SYMBOL_CLASSES = (
    string.ascii_letters + "\x80",
    string.digits,
    string.whitespace,
    ".",
    "@[]",
    "+-()",
    ":",
)

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def fit_corpus_tagger(
    docs: DataFrame, max_passages: int = 4000, seed: int = 0, text: str = "text"
) -> Tagger:
    """Train a tagger on synthetic PII inserted into at most `max_passages` short passages sampled from `docs`."""
    return fit_tagger(
        generate_synthetic_examples(
            sample_passages(docs, max_passages, seed, text), 12_000, seed
        ),
        seed=seed,
    )


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    width: int = 8,
    steps: int = 800,
    batch_size: int = 48,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on short texts with labelled `PII_KINDS` spans. Deterministic for the same examples and seed."""
    seq_length = max([PASSAGE_CHARS, *(len(text) for text, _ in examples)]) + 1
    symbols = np.frombuffer(
        b"".join(_symbols(text).ljust(seq_length, _PADDING) for text, _ in examples),
        np.uint8,
    )
    symbols = symbols.reshape(-1, seq_length)
    tags = np.zeros_like(symbols)
    for row, (_, spans) in zip(tags[:, 1:], examples):
        for kind, start, end in spans:
            row[start:end] = PII_KINDS.index(kind) + 1

    class_ids = np.zeros(max(_SYMBOLS) + 1, int)
    for class_id, chars in enumerate(_SYMBOL_CLASSES, 1):
        class_ids[list(map(ord, chars))] = class_id
    rng = np.random.default_rng(seed)
    batches = (
        (symbols[indices].T, tags[indices].T)
        for indices in rng.integers(len(examples), size=(steps, batch_size))
    )
    learning_rates = 0.04 * np.linspace(2, 0.02, steps).clip(max=1)
    return Tagger.untrained(class_ids, len(PII_KINDS) + 1, width, rng).trained(
        batches, learning_rates
    )


def detect_pii(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add `pattern_spans` with the regex matches, and `spans` with those plus the tagger's additional detections.

    Each span has a `kind` and code point offsets `start` and `end` (exclusive). Spans are sorted in `PII_KINDS` order,
    then by start. Null and empty texts have no spans. Rows are processed independently, without a shuffle.
    """

    def detect_batch(texts: pa.Array) -> zip:
        return zip(*_detect_spans(tagger, texts.tolist()))

    return with_arrow_columns(
        docs,
        [whole_text(text)],
        detect_batch,
        f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}",
        _SLICE_BYTES,
    )


def redact_pii(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add `redacted`: the text with each span replaced by a placeholder such as `<EMAIL>`, or null if no PII is found.

    Overlapping spans are replaced by a single placeholder, that of the first span.
    """

    def redact_batch(texts: pa.Array) -> list[list]:
        texts = texts.tolist()
        return [
            [
                _redact_text(text, spans)
                for text, (_, spans) in zip(texts, _detect_spans(tagger, texts))
            ]
        ]

    return with_arrow_columns(
        docs, [whole_text(text)], redact_batch, "redacted string", _SLICE_BYTES
    )


def predict_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Score each text in overlapping windows, Viterbi-decode its best tag sequence, and extract the spans."""
    symbols = [_PADDING * (_MARGIN - 1) + _symbols(text) for text in texts]
    window_cnts = np.array([len(text) // _STRIDE + 1 for text in texts])
    padded_lengths = window_cnts * _STRIDE + OVERLAP
    padded = b"".join(
        part.ljust(length, _PADDING) for part, length in zip(symbols, padded_lengths)
    )
    window_indices = segment_positions(window_cnts)
    window_starts = (
        np.repeat(lengths_to_offsets(padded_lengths)[:-1], window_cnts)
        + window_indices * _STRIDE
    )
    windows = sliding_window_view(np.frombuffer(padded, np.uint8), WINDOW)

    batches = np.array_split(
        window_starts, len(window_starts) // _WINDOWS_PER_BATCH + 1
    )
    scores = (
        tagger.scores(windows[batch].T.copy())[_MARGIN:-_MARGIN] for batch in batches
    )
    path = viterbi_decode(scores, tagger.transitions, window_indices > 0)
    offsets = lengths_to_offsets(window_cnts) * _STRIDE

    spans_by_text = [[] for _ in texts]
    starts, ends, _ = find_runs(path, offsets)
    for start, end, text_idx in zip(
        starts, ends, np.searchsorted(offsets, starts, "right") - 1
    ):
        span_start, text = int(start - offsets[text_idx]), texts[text_idx]
        span = Span(
            PII_KINDS[path[start] - 1],
            span_start,
            span_start + len(text[span_start : end - offsets[text_idx]].rstrip()),
        )
        if _is_plausible(text, span):
            spans_by_text[text_idx].append(span)
    return spans_by_text


def _symbols(text: str) -> bytes:
    return _PADDING + text.encode().translate(_SYMBOLS, _CONTINUATION_BYTES)


def _is_plausible(text: str, span: Span) -> bool:
    """Check that a span does not split a word and meets its kind's minimum format rules, which excludes plain prose."""
    kind, start, end = span
    if any(
        re.fullmatch("[0-9A-Za-z]{2}", text[boundary - 1 : boundary + 1])
        for boundary in (start, end)
    ):
        return False
    value = text[start:end]
    if kind == "email":
        return bool(re.search(r"\w ?(@|[\[(]at[\])]) ?\w", value, re.IGNORECASE))
    if kind == "ip":
        return len(extract_digits(value)) >= 4 and (
            value.count(".") == 3 or value.count(":") >= 3
        )
    return len(extract_digits(value)) in (
        range(13, 20) if kind == "card" else range(9, 16)
    )


def _detect_spans(
    tagger: Tagger, texts: list[str]
) -> list[tuple[list[Span], list[Span]]]:
    """Return (regex spans, all spans) per text. A predicted span is added if it covers a letter or digit the regexes missed."""
    results = []
    for text, predicted_spans in zip(texts, predict_spans(tagger, texts)):
        regex_spans, is_unmatched = pattern_spans(text), np.ones(
            len(text) if predicted_spans else 0, bool
        )
        for _, start, end in regex_spans:
            is_unmatched[start:end] = False
        extra_spans = [
            span
            for span in predicted_spans
            if any(
                is_unmatched[i] and text[i].isalnum()
                for i in range(span.start, span.end)
            )
        ]
        results.append(
            (
                regex_spans,
                sorted(
                    regex_spans + extra_spans,
                    key=lambda span: (PII_KINDS.index(span.kind), span.start),
                ),
            )
        )
    return results


def _redact_text(text: str, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None
