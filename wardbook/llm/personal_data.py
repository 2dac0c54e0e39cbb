"""Detect and mask PII (emails, IP addresses, card and phone numbers), even when obfuscated.

Detection runs on the original text first. The text then passes through the ``deobfuscation``
transducers. Whenever one of them changes it, detection runs again, and matches are mapped back to
offsets in the original text through the alignments accumulated so far.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardbook.llm import jobs
from wardbook.llm.deobfuscation import TRANSDUCER_CASCADE, OffsetAlignment

OffsetRange = tuple[int, int]
Span = tuple[str, int, int]

SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)

CARD_DIGIT_COUNTS = range(13, 20)
PHONE_DIGIT_COUNTS = range(9, 16)

# These patterns are written to backtrack at most once per character on any input.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every identifier contains at least one of these characters.
_PREFILTER_PATTERN = "[0-9@]"
_STRIP_PUNCTUATION_TABLE = dict.fromkeys(map(ord, "+ ().-"))


def _find_emails(text: str) -> Iterator[OffsetRange]:
    """Find emails by matching each domain, then extending left over the local part."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_ip_addresses(text: str) -> Iterator[OffsetRange]:
    for match in _IP_PATTERN.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield match.span()


def passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _find_card_numbers(text: str) -> Iterator[OffsetRange]:
    for match in _CARD_PATTERN.finditer(text):
        digits = match[0].translate(_STRIP_PUNCTUATION_TABLE)
        if len(digits) in CARD_DIGIT_COUNTS and passes_luhn(digits):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[OffsetRange]:
    for match in _PHONE_PATTERN.finditer(text):
        if len(match[0].translate(_STRIP_PUNCTUATION_TABLE)) in PHONE_DIGIT_COUNTS:
            yield match.span()


DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
PII_KINDS = tuple(DETECTORS)


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII kind.

    A match that fails validation is not retried.
    """
    return [
        (kind, *offsets)
        for kind, detect in DETECTORS.items()
        for offsets in detect(text)
    ]


class _SpanCollector:
    """Collects the PII spans of one text, as offsets into the original text."""

    def __init__(self) -> None:
        self.alignments: list[OffsetAlignment] = []
        self._disguised: dict[Span, bool] = {}

    def search(self, text: str) -> None:
        """Record the identifiers in ``text``, the output of the transducers applied so far."""
        is_rewritten = bool(self.alignments)
        for kind, start, end in find_identifiers(text):
            # Skip prices like "3 @ 4.50", which look like email addresses after deobfuscation.
            if is_rewritten and kind == "email" and not text[end - 2 : end].isalpha():
                continue
            for alignment in reversed(self.alignments):
                start, end = alignment.source_span(start, end)
            self._disguised.setdefault((kind, start, end), is_rewritten)

    def spans(self) -> list[tuple[str, int, int, bool]]:
        """Return all spans except obfuscated ones contained in another span of the same kind."""
        selected = []
        max_end = dict.fromkeys(PII_KINDS, 0)
        for kind, start, end in sorted(
            self._disguised, key=lambda span: (span[1], -span[2])
        ):
            is_obfuscated = self._disguised[kind, start, end]
            if end > max_end[kind] or not is_obfuscated:
                selected.append((kind, start, end, is_obfuscated))
            max_end[kind] = max(max_end[kind], end)
        return sorted(selected, key=lambda span: (PII_KINDS.index(span[0]), span))


def _rows_with(texts: pa.Array, cue: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, cue).to_numpy(zero_copy_only=False)
    )


def find_spans(texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
    """Return each text's ``(kind, start, end, disguised)`` spans, sorted by kind and then start.

    Offsets are in code points. Each step first prefilters the whole column with a regex and skips
    the texts that do not match.
    """
    texts, collectors = list(texts), [_SpanCollector() for _ in texts]
    column = pa.array(texts, pa.large_string())
    for row in _rows_with(column, _PREFILTER_PATTERN):
        collectors[row].search(texts[row])
    for transducer in TRANSDUCER_CASCADE:
        changed_rows = []
        for row in _rows_with(column, transducer.cue):
            text, alignment = transducer.apply(texts[row])
            if text != texts[row]:
                texts[row] = text
                collectors[row].alignments.append(alignment)
                changed_rows.append(row)
        if changed_rows:
            column = pa.array(texts, pa.large_string())
            for row in np.take(
                changed_rows, _rows_with(column.take(changed_rows), _PREFILTER_PATTERN)
            ):
                collectors[row].search(texts[row])
    return [collector.spans() for collector in collectors]


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with each identifier's ``kind``, ``start``, ``end`` and ``disguised``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. ``disguised`` flags
    obfuscated identifiers. Spans are sorted by kind in ``PII_KINDS`` order, then by start and end.
    Spans of different kinds may overlap, as may an obfuscated span and a plain one.

    A null or empty text has no spans. Long texts are searched in full, in linear time and memory.
    All rows are preserved, including duplicates, along with their other columns and any nulls in
    them. An existing ``spans`` column is replaced. Empty input returns no rows. No shuffle occurs.
    """

    def detect_batch(texts: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {"spans": pa.array(find_spans(_decode_texts(texts)), pa.list_(_SPAN_TYPE))}
        )

    return jobs.with_text_metrics(docs, detect_batch, SPANS_SCHEMA)


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each identifier in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans produce one placeholder, taken from the earliest span (the longest on a tie).
    A null text becomes empty. Other edge cases are handled as in ``find_personal_data``.
    """

    def mask_batch(column: pa.Array) -> pa.RecordBatch:
        texts = _decode_texts(column)
        return pa.record_batch(
            {"text": list(map(_mask_spans, texts, find_spans(texts)))}
        )

    return jobs.with_text_metrics(docs, mask_batch, "text string")
