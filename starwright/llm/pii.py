"""Detection and redaction of personally identifiable information (PII).

Regexes with validation checks detect emails, IP addresses, card numbers and phone numbers. The skip-chain
tagger detects free-form entities: names, street addresses and usernames. Each document is tagged
in full and independently, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.values import named
from starwright.llm.batches import Columns, map_column
from starwright.llm.pii_examples import Span, generate_labelled_examples
from starwright.llm.skip_chain import (
    LABELS,
    POSSESSIVE,
    PUNCTUATION,
    SkipChainModel,
    TokenBatch,
)

MAX_TRAINING_TEXTS = 5_000
NUM_SYNTHETIC_TEXTS = 1_000
MIN_CONFIDENCE = 0.8

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The second alternative, where present, consumes runs in which no match can start. This keeps matching linear-time.
_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}

# Necessary conditions for a valid match. Arrow evaluates these much faster than Python runs the full patterns.
_PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"\.[0-9]+\.[0-9]+\.[0-9]",
    "card": "[0-9](?:[ -]?[0-9]){12}",
    "phone": r"\+[0-9]",
}

_TOKEN = re.compile(r"[^\x20\x09-\x0d]+")
_SPAN_SCHEMA = "pii array<struct<kind: string, start: int, end: int>>"


def detect_pii(docs: DataFrame, model: SkipChainModel | None = None) -> DataFrame:
    """Replace ``text`` with ``pii``, an array of (``kind``, ``start``, ``end``) spans in code points, end exclusive.

    Spans are sorted by kind (``PATTERN_KINDS`` first, then the tagger's labels) and then by start. Spans of
    different kinds can overlap. Null or empty texts have no spans. Rows are processed independently, and any
    existing ``pii`` column is dropped. The model defaults to ``starter_tagger``.
    """
    model = model or starter_tagger()
    return map_column(
        docs, "text", lambda texts: [_detect_spans(model, texts)], _SPAN_SCHEMA
    )


def redact_pii(docs: DataFrame, model: SkipChainModel | None = None) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlaps and preserving nulls."""
    model = model or starter_tagger()

    def redact(texts: pa.Array) -> Columns:
        spans = _detect_spans(model, texts)
        redacted = [
            _redact_text(texts[row].as_py(), row_spans)
            for row, row_spans in enumerate(spans)
            if row_spans
        ]
        return [
            pc.replace_with_mask(
                texts, pa.array(map(bool, spans)), pa.array(redacted, texts.type)
            )
        ]

    return map_column(docs, "text", redact, "text string").select(
        *map(named, docs.columns)
    )


def train_tagger(
    labelled_docs: DataFrame, max_texts: int = MAX_TRAINING_TEXTS
) -> SkipChainModel:
    """Train a tagger on up to ``max_texts`` rows of ``text`` and ``pii`` spans, sampled by hash.

    Spans of unsupported kinds and rows with null text are ignored.
    """
    sample = (
        labelled_docs.filter("text IS NOT NULL")
        .orderBy(F.xxhash64("text", "pii"))
        .select("text", "pii")
        .take(max_texts)
    )
    return _fit([(text, spans or []) for text, spans in sample])


@cache
def starter_tagger() -> SkipChainModel:
    """Train a tagger on synthetic examples. It learns common titles, greetings and address formats, not names."""
    return _fit(generate_labelled_examples(NUM_SYNTHETIC_TEXTS))


def _fit(examples: list[tuple[str, list[Span]]]) -> SkipChainModel:
    def get_label_id(token: re.Match, spans: list[Span]) -> int:
        kinds = (
            kind
            for kind, start, end in spans
            if kind in LABELS and start < token.end() and token.start() < end
        )
        return LABELS.index(next(kinds, LABELS[0]))

    labels = [
        get_label_id(token, spans)
        for text, spans in examples
        for token in _TOKEN.finditer(text)
    ]
    if not labels:
        raise ValueError("There are no words to learn from")
    return SkipChainModel.fit(
        pa.array([text for text, _ in examples]), np.array(labels)
    )


def _detect_spans(model: SkipChainModel, texts: pa.Array) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    for kind in PATTERN_KINDS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERNS[kind])
        ).to_pylist():
            matches = _PATTERNS[kind].finditer(texts[row].as_py())
            spans[row] += [
                (kind, *match.span())
                for match in matches
                if match[1] and _is_valid_match(kind, match[1])
            ]

    tokens = TokenBatch(texts, model.lexicon)
    beliefs = model.beliefs(tokens)[1:]
    tagged_indices = np.flatnonzero(beliefs.max(axis=0) >= MIN_CONFIDENCE)
    labels = np.zeros(beliefs.shape[1], np.int8)
    offsets = tokens.words.bounds
    labels[tagged_indices] = beliefs[:, tagged_indices].argmax(axis=0) + 1
    for row in np.unique(tokens.words.text_of(tagged_indices)).tolist():
        row_spans = _labels_to_spans(
            texts[row].as_py(), labels[offsets[row] : offsets[row + 1]]
        )
        spans[row] += [
            (LABELS[label], start, end) for label, start, end in sorted(row_spans)
        ]
    return spans


def _is_valid_match(kind: str, match: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match.split(".")
        )
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _labels_to_spans(text: str, labels: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Merge same-label tokens separated only by spaces into spans, excluding surrounding punctuation."""
    span = None
    for token, label in zip(_TOKEN.finditer(text), labels.tolist()):
        stripped = label and re.sub(POSSESSIVE, "", token[0].strip(PUNCTUATION))
        if not stripped:
            continue
        start = token.start() + token[0].index(stripped)
        if span and span[0] == label and not text[span[2] : start].strip(" "):
            span = (label, span[1], start + len(stripped))
        else:
            if span:
                yield span
            span = (label, start, start + len(stripped))
    if span:
        yield span


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
