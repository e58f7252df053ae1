"""Detection and masking of e-mail addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Detectors run on the raw text and again after :mod:`cardwatch.llm.disguises` has normalised it. Additional matches from
the second pass are mapped back to offsets in the raw text. No shuffle is required.

Offsets are zero-based code point indices with exclusive ends. Rows are processed independently, so duplicates and rows
without an id are preserved. A null or empty text has no spans. Running time is linear in the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from cardwatch.llm.corpus import to_valid_utf8
from cardwatch.llm.disguises import NormalisedText, deobfuscate

KINDS = ("email", "ip", "card", "phone")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "plain": pa.bool_(),
        }
    )
)

# Match the domain first and then the local part in reverse, to avoid rescanning a long word from every character.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART_REVERSE = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_NUMERIC_RUN = re.compile(r"[+0-9][ ().0-9+-]{6,}")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Standard formats still match when a trailing number makes the greedy match invalid.
_STANDARD_FORMAT_PATTERNS = {
    "card": re.compile(r"\b(?:[0-9]{15,16}|[0-9]{4}(?:-[0-9]{4}){3})\b"),
    "phone": re.compile(r"\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3}[ -]?[0-9]{4}\b"),
}


class Span(NamedTuple):
    """A detected identifier. ``plain`` is true if the first pass found it in the raw text."""

    kind: str
    start: int
    end: int
    plain: bool


def detect_pii(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, with one :class:`Span` per identifier, sorted by start and kind."""

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(text.as_py() or "") for text in texts], _SPANS_TYPE
        )

    return docs.select("doc_id", detect_spans(to_valid_utf8()).alias("spans"))


def mask_pii(text: Column | str) -> Column:
    """Replace each identifier with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. Nulls are preserved."""

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        results = (_mask(text.as_py()) if text.is_valid else None for text in texts)
        return pa.array(results, pa.string(), size=len(texts))

    return mask(to_valid_utf8(text))


def find_pii_spans(text: str) -> list[Span]:
    """Return the spans in the raw text, plus second-pass spans not already covered by spans of the same kind.

    An isolated spelled-out digit or symbol counts as part of an identifier, unless it only extends an already valid one.
    """
    spans = [
        Span(*match, True)
        for match in (
            *_find_emails(text),
            *_find_numeric_identifiers(text, _NUMBER_PATTERNS),
        )
    ]
    covered = {
        (span.kind, position)
        for span in spans
        for position in range(span.start, span.end)
    }

    def add_span(span: Span) -> None:
        covered.update(
            (span.kind, position) for position in range(span.start, span.end)
        )
        spans.append(span)

    normalised, fully_normalised = deobfuscate(text)
    for span in _find_obfuscated_spans(text, normalised):
        if any(
            (span.kind, position) not in covered
            for position in range(span.start, span.end)
        ):
            add_span(span)
    for span in (
        _find_obfuscated_spans(text, fully_normalised) if fully_normalised else ()
    ):
        # With an extra digit, an identifier of any kind may pass the Luhn check by chance.
        kinds = KINDS if span.kind == "card" else [span.kind]
        digit_positions = (
            position
            for position in range(span.start, span.end)
            if text[position].isdigit()
        )
        if any(
            covered.isdisjoint((kind, position) for kind in kinds)
            for position in digit_positions
        ):
            add_span(span)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _find_obfuscated_spans(text: str, normalised: NormalisedText) -> list[Span]:
    matches = list(
        _find_numeric_identifiers(normalised.text, _STANDARD_FORMAT_PATTERNS)
    )
    if normalised.text != text:
        matches = [
            *_find_emails(normalised.text),
            *_find_numeric_identifiers(normalised.text, _NUMBER_PATTERNS),
            *matches,
        ]
    return [
        Span(kind, *normalised.source_span(start, end), False)
        for kind, start, end in matches
    ]


def _mask(text: str) -> str:
    """Replace PII spans with placeholders, merging overlapping spans under the first one's kind."""
    parts, cursor = [], 0
    for span in find_pii_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE.match(text, cursor, domain.start()):
            cursor = domain.end()
            yield "email", local_part.start(), cursor


def _find_numeric_identifiers(
    text: str, patterns: dict[str, re.Pattern]
) -> Iterator[tuple[str, int, int]]:
    for numeric_run in _NUMERIC_RUN.finditer(text):
        for kind, pattern in patterns.items():
            matches = pattern.finditer(text, numeric_run.start(), numeric_run.end() + 1)
            yield from (
                (kind, *match.span()) for match in matches if _is_valid(kind, match[0])
            )


def _is_valid(kind: str, number: str) -> bool:
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in number.split(".")
        )
    digits = [int(character) for character in number if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
