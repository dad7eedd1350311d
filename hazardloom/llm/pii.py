"""PII detection: validated regex patterns for fixed formats, and a conditional random field (CRF) for the rest.

The tagger is fitted once on a bounded sample of labelled texts. Each task then processes its own documents, so no
shuffle is needed.
"""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from hazardloom.errors import DataValidationError, require_columns
from hazardloom.llm.batches import map_text_batches, to_python_strings
from hazardloom.llm.crf import Span, SpanTagger, fit_tagger
from hazardloom.llm.pii_examples import generate_training_sentences

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# These patterns scan a long run of digits once instead of rescanning it from each digit, which would be quadratic.
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


def fit_pii_tagger(labelled_df: DataFrame, max_examples: int = 5_000) -> SpanTagger:
    """Fit a tagger on ``text`` and ``spans``, an array of ``kind, start, end`` with offsets in code points.

    At most ``max_examples`` rows, sampled by hash, are collected to the driver. Rows with null text are dropped, and
    null ``spans`` are treated as empty.
    """
    require_columns(labelled_df, "text", "spans")
    examples = labelled_df.select("text", "spans").dropna(subset="text")
    rows = examples.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    spans = [
        [Span(span.kind, span.start, span.end) for span in row.spans or ()]
        for row in rows
    ]
    if not any(spans):
        raise DataValidationError("The labelled texts have no span to learn from.")
    return fit_tagger([row.text for row in rows], spans)


@functools.cache
def starter_tagger() -> SpanTagger:
    """Return the default tagger, fitted on synthetic examples.

    It covers ``PATTERN_KINDS`` plus ``account``, ``address``, ``id_number``, ``name`` and ``secret``.
    """
    return fit_tagger(*zip(*generate_training_sentences(), strict=True))


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + idx % 2), 10))
            for idx, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = value.split(".") if _NUMERIC_PATTERNS[kind].fullmatch(value) else None
        return bool(octets) and all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255 for octet in octets
        )
    if kind == "email":
        return "@" in value
    if kind == "card":
        digits = re.sub("[^0-9]", "", value)
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return any(map(str.isalnum, value))


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by anchoring on ``@``. A left-to-right search would rescan long words many times."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    A match that fails validation is not retried with a shorter span.
    """
    spans = list(_find_emails(text))
    for kind, pattern in _NUMERIC_PATTERNS.items():
        for match in pattern.finditer(text):
            if _is_valid_match(kind, match[0]) and (
                kind != "phone" or 9 <= sum(map(str.isdigit, match[0])) <= 15
            ):
                spans.append(Span(kind, *match.span()))
    return spans


def _find_all_spans(
    texts: pa.Array, tagger: SpanTagger
) -> list[list[tuple[str, int, int, bool]]]:
    spans_by_row = tagger.tag(texts)
    may_match = pc.match_substring_regex(
        texts.cast(pa.large_binary()), "[0-9@]"
    ).to_numpy(zero_copy_only=False)
    candidate_rows = np.flatnonzero(
        may_match | np.fromiter(map(bool, spans_by_row), bool)
    )
    for row, text in zip(
        candidate_rows, to_python_strings(texts.take(candidate_rows)), strict=True
    ):
        pattern_spans, is_covered = find_pattern_spans(text), np.zeros(len(text), bool)
        for span in pattern_spans:
            is_covered[span.start : span.end] = True
        non_overlapping = [
            span
            for span in spans_by_row[row]
            if not is_covered[span.start : span.end].any()
        ]
        tagger_spans = [
            span
            for span in non_overlapping
            if _is_valid_match(span.kind, text[span.start : span.end])
        ]
        spans_by_row[row] = sorted(
            [
                *((*span, True) for span in pattern_spans),
                *((*span, False) for span in tagger_spans),
            ],
            key=_span_sort_key,
        )
    return spans_by_row


def _span_sort_key(span: tuple) -> tuple:
    kind, start, *_ = span
    return (*PATTERN_KINDS, kind).index(kind), kind, start


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in the full text for each row of ``docs``, including duplicate rows.

    Each span has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), and an ``is_pattern`` flag. Pattern
    matches are always kept; tagger spans are added only if they overlap no pattern match. Spans are sorted by kind,
    with ``PATTERN_KINDS`` first, and then by start. Null or empty text yields no spans, and runtime is linear in text
    length. Other columns are ignored, and an empty input returns an empty DataFrame.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(
        tagger or starter_tagger()
    )
    schema = (
        "spans array<struct<kind: string, start: int, end: int, is_pattern: boolean>>"
    )
    return map_text_batches(
        docs,
        ["doc_id"],
        "text",
        lambda texts: (_find_all_spans(texts, broadcast_tagger.value),),
        schema,
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact_personal_data(
    docs: DataFrame, tagger: SpanTagger | None = None
) -> DataFrame:
    """Return ``doc_id, text`` with each ``find_personal_data`` span replaced by a placeholder such as ``[EMAIL]``.

    Null text becomes an empty string.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(
        tagger or starter_tagger()
    )

    def redact_batch(texts: pa.Array) -> tuple:
        return (
            list(
                map(
                    _mask_spans,
                    to_python_strings(texts),
                    _find_all_spans(texts, broadcast_tagger.value),
                )
            ),
        )

    return map_text_batches(docs, ["doc_id"], "text", redact_batch, "text string")
