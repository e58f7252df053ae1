"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random
import re

import pytest

from cardwatch.llm import pii
from tests.llm.support import generate_text, table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, candidate: str) -> bool:
    digits = list(map(int, re.findall("[0-9]", candidate)))
    luhn_sum = sum(
        int("0246813579"[digit]) if i % 2 else digit
        for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_plain_spans_match_reference_regexes_on_random_texts():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        "a",
        "b.c",
        *"@.. -+()é😀0",
        "1.",
        "25.",
        "256",
        "007",
        "4111",
        "41118",
    ]
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        matches = [
            (kind, match)
            for kind, pattern in PATTERNS.items()
            for match in re.finditer(pattern, text)
        ]
        expected = [
            (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
        ]
        assert [span[:3] for span in pii.find_pii_spans(text) if span.plain] == sorted(
            expected, key=lambda span: span[1]
        )
        seen_kinds.update(span[0] for span in expected)
    assert seen_kinds == set(pii.KINDS)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo [at] example (dot) org"),
        ("email", "jo dot ray AT mail DOT example dot org"),
        ("email", "jo.ray at example.org"),
        ("email", "jo@example dot org"),
        ("email", "jо＠ex​ample.ﬁt"),
        ("ip", "one nine two dot zero dot 2 dot seven"),
        ("ip", "192[.]0[.]2[.]7"),
        ("card", "four one one one 1111 1111 one one one one"),
        ("card", "４１１１ １１１１ １１１１ ١١١١"),
        ("phone", "plus one five five five zero one zero 0199"),
        ("phone", "+49 drei null fünf fünf fünf eins zwei"),
        ("phone", "plus 1 555 010 0199"),
        ("phone", "plus 15550100199"),
        ("ip", "192.0.2.seven"),
        ("ip", "192.168.1 dot 7"),
        ("card", "4111 1111 1111 111 one"),
    ],
)
def test_obfuscated_identifiers_map_to_original_offsets(kind, disguised):
    prefix = "😀 ﬁrst­, one two: "
    text = f"{prefix}{disguised}, they said."
    assert [
        (span.kind, text[span.start : span.end], span.plain)
        for span in pii.find_pii_spans(text)
    ] == [(kind, disguised, False)]


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at noon. One or two may come.",
        "Find us at example.org",
        "We met at this point in time",
        "at 5 point 3",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert pii.find_pii_spans(text) == []


def test_article_before_number_is_not_parsed_as_digit():
    assert pii.find_pii_spans("un 92.0.2.7") == [("ip", 3, 11, True)]


def test_adjacent_number_word_does_not_suppress_or_extend_span():
    assert pii.find_pii_spans("un 192[.]0[.]2[.]7") == [("ip", 3, 18, False)]
    for number_word in "zero one two three four five six seven eight nine".split():
        assert pii.find_pii_spans(f"+1 555 010 0199 {number_word}") == [
            ("phone", 0, 15, True)
        ]


def test_detects_and_masks_pii_in_edge_case_rows(spark):
    long_prefix = (
        f"{'a' * 200_000}@ {'1' * 200_000} {'1 ' * 100_000}{generate_text(0, 20_000)} "
    )
    rows = [(1, "Write jo@example.org or +1 (555) 010-0199 192.0.2.7.")] * 2
    rows += [(2, None), (3, ""), (None, f"{long_prefix}jo (at) example.org")]
    docs_df = table(spark, rows)
    kinds = [
        (row.doc_id, [span.kind for span in row.spans])
        for row in pii.detect_pii(docs_df).collect()
    ]
    assert kinds == [(1, ["email", "phone", "ip"])] * 2 + [
        (2, []),
        (3, []),
        (None, ["email"]),
    ]
    masked = [text for (text,) in docs_df.select(pii.mask_pii("text")).collect()]
    assert masked == ["Write [EMAIL] or [PHONE] [IP]."] * 2 + [
        None,
        "",
        f"{long_prefix}[EMAIL]",
    ]
    assert pii.detect_pii(table(spark, [])).collect() == []
