"""Text normalisers that deobfuscate identifiers and track character offsets back to the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from copy import copy
from itertools import chain
from typing import NamedTuple

# Maps Cyrillic and Greek letters and typographic punctuation to the ASCII characters they resemble.
HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕАВЕКМНОРСТХ" "αικνορΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–−。",
    "aeopcyxijsABEKMHOPCTX" "aikvopABEZHIKMNOPTYX" "-----.",
)
# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Spelled-out symbols used in email addresses and numbers.
SYMBOL_NAMES = {
    "at": "@",
    "arroba": "@",
    "dot": ".",
    "punkt": ".",
    "point": ".",
    "punto": ".",
    "plus": "+",
    "dash": "-",
}

_WORD_TO_CHARACTER = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | SYMBOL_NAMES
_DIGIT = (
    rf"(?:{'|'.join(name for names in DIGIT_NAMES for name in names.split())}|[0-9]+)\b"
)
_DOT = "|".join(name for name, symbol in SYMBOL_NAMES.items() if symbol == ".")
# Unbracketed "point" is too common in prose to treat as a dot in an email address.
_BARE_DOT = "dot|punkt|punto"

# Accented Latin letters are normal in prose and are left unchanged.
_UNUSUAL_CHARACTER = re.compile(r"[^\x00-\x7fÀ-ɏ]")
_BRACKETED_SYMBOL = re.compile(
    rf"[\[({{<] ?({'|'.join(SYMBOL_NAMES)}|[@.]) ?[\])}}>] ?", re.IGNORECASE
)
_NUMBER = re.compile(
    rf"\b(?:(?:plus )?{_DIGIT}(?:(?: (?:{_DOT}|dash) |[ ().-]{{1,3}}){_DIGIT})+|plus [0-9]+\b)",
    re.IGNORECASE,
)
_NAME_IN_NUMBER = re.compile(r" ?([^\W\d]+) ?")
_AT = re.compile(" (?:at|arroba|@) |@", re.IGNORECASE)
_DOMAIN_LABELS = re.compile(
    rf"(?:[a-z0-9-]{{1,63}}(?: (?:{_BARE_DOT}|\.) |\.)){{1,8}}[a-z]{{2,24}}\b",
    re.IGNORECASE,
)
_SPELLED_DOT = re.compile(rf" (?:{_BARE_DOT}|\.) ", re.IGNORECASE)
_LOCAL_PART = re.compile(rf"(?:[\w.%+-]+ (?:{_BARE_DOT}) )*[\w.%+-]+\Z", re.IGNORECASE)
_MAX_LOCAL_PART_LENGTH = 96


class Edit(NamedTuple):
    """A replacement of the characters in ``[start, end)`` with ``text``."""

    start: int
    end: int
    text: str


def fold_characters(text: str) -> Iterator[Edit]:
    """Yield edits that fold homoglyphs, compatibility forms and digits to ASCII and remove invisible characters."""
    for match in _UNUSUAL_CHARACTER.finditer(text):
        category = unicodedata.category(match[0])
        if category == "Cf":
            yield Edit(*match.span(), "")
        elif category == "Nd":
            yield Edit(*match.span(), str(unicodedata.digit(match[0])))
        elif (
            normalised := unicodedata.normalize("NFKC", match[0]).translate(HOMOGLYPHS)
        ).isascii():
            yield Edit(*match.span(), normalised)


def replace_bracketed_symbols(text: str) -> Iterator[Edit]:
    """Yield edits that replace ``[at]``, ``(dot)``, etc. with the symbol and remove the space on either side."""
    last_end = 0
    for match in _BRACKETED_SYMBOL.finditer(text):
        start = match.start() - text.endswith(" ", last_end, match.start())
        last_end = match.end()
        yield Edit(start, last_end, SYMBOL_NAMES.get(match[1].lower(), match[1]))


def replace_spelled_numbers(text: str) -> Iterator[list[Edit]]:
    """Yield edits that convert spelled-out digits and symbols to characters, as one list per number sequence."""
    for number in _NUMBER.finditer(text):
        if words := list(_NAME_IN_NUMBER.finditer(text, *number.span())):
            yield [
                Edit(*word.span(), _WORD_TO_CHARACTER.get(word[1].lower(), word[0]))
                for word in words
            ]


def deobfuscate_emails(text: str) -> Iterator[Edit]:
    """Yield edits that replace unbracketed "at" and "dot" with symbols in email addresses.

    To avoid false positives such as "Find us at example.com", a spelled-out "at" before an unobfuscated domain is
    replaced only if the preceding word looks like an email local part.
    """
    last_end = 0
    for at in _AT.finditer(text):
        domain = _DOMAIN_LABELS.match(text, at.end())
        local_part = domain and _LOCAL_PART.search(
            text, max(last_end, at.start() - _MAX_LOCAL_PART_LENGTH), at.start()
        )
        if local_part and (
            "@" in at[0]
            or " " in domain[0]
            or re.search(r"\w[._]\w|[^\W\d]\d", local_part[0])
        ):
            yield from (
                Edit(*dot.span(), ".")
                for dot in _SPELLED_DOT.finditer(text, *local_part.span())
            )
            yield Edit(*at.span(), "@")
            yield from (
                Edit(*dot.span(), ".")
                for dot in _SPELLED_DOT.finditer(text, *domain.span())
            )
            last_end = domain.end()


def deobfuscate(source: str) -> tuple[NormalisedText, NormalisedText | None]:
    """Return the deobfuscated text, plus an alternative if any number sequence has exactly one spelled-out word.

    A single "one" next to a number is ambiguous: it may be prose or a digit. The first variant leaves it unchanged,
    and the second converts it.
    """
    folded = NormalisedText(source).edited(fold_characters(source))
    unbracketed = folded.edited(replace_bracketed_symbols(folded.text))

    def build_variant(edit_groups: list[list[Edit]]) -> NormalisedText:
        with_digits = unbracketed.edited(chain.from_iterable(edit_groups))
        return with_digits.edited(deobfuscate_emails(with_digits.text))

    number_edits = list(replace_spelled_numbers(unbracketed.text))
    unambiguous = [edits for edits in number_edits if len(edits) > 1]
    return build_variant(unambiguous), (
        build_variant(number_edits) if len(unambiguous) < len(number_edits) else None
    )


class NormalisedText:
    """Normalised ``text`` together with the offset alignment from each normalisation step."""

    def __init__(self, source: str):
        self.text = source
        self._alignments: tuple[tuple[list[int], list[Edit]], ...] = ()

    def edited(self, edits: Iterable[Edit]) -> NormalisedText:
        if not (edit_list := list(edits)):
            return self
        result = copy(self)
        result._apply(edit_list)
        return result

    def _apply(self, edits: list[Edit]) -> None:
        parts = []
        output_starts = []
        read_pos = 0
        write_pos = 0
        for edit in edits:
            parts += [self.text[read_pos : edit.start], edit.text]
            output_starts.append(write_pos + edit.start - read_pos)
            read_pos = edit.end
            write_pos = output_starts[-1] + len(edit.text)
        self.text = "".join([*parts, self.text[read_pos:]])
        self._alignments += ((output_starts, edits),)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span ``[start, end)`` of the normalised text back to its span in the source text."""
        for alignment in reversed(self._alignments):
            start = _get_source_span(start, *alignment)[0]
            end = _get_source_span(end - 1, *alignment)[1]
        return start, end


def _get_source_span(
    position: int, output_starts: list[int], edits: list[Edit]
) -> tuple[int, int]:
    """Return the input span that produced the character at ``position``, given each edit's offset in the output."""
    edit_index = bisect_right(output_starts, position) - 1
    if edit_index < 0:
        return position, position + 1
    edit = edits[edit_index]
    offset_from_end = position - output_starts[edit_index] - len(edit.text)
    return (
        (edit.start, edit.end)
        if offset_from_end < 0
        else (edit.end + offset_from_end, edit.end + offset_from_end + 1)
    )
