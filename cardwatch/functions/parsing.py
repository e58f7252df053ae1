"""Strict parsers for text fields in incoming files. Each expression evaluates to null for invalid input."""

from __future__ import annotations

from collections.abc import Iterable

from cardwatch.schemas import DATE, MAX_TEXT_LENGTH, MONEY, TIMESTAMP

# Spark's casts are too lenient (padding, missing components, exponents), so validate the format first.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_AMOUNT_PATTERN = r"-?[0-9]{1,16}(,[0-9]{1,2})?"


def _null_unless_matches(expr: str, pattern: str) -> str:
    return rf"if({expr} RLIKE r'\A{pattern}\z', {expr}, NULL)"


def parse_date(expr: str) -> str:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return f"try_cast({_null_unless_matches(expr, _DATE_PATTERN)} AS {DATE})"


def parse_timestamp(expr: str) -> str:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS`` timestamp with up to six fractional digits."""
    return f"try_cast({_null_unless_matches(expr, _TIMESTAMP_PATTERN)} AS {TIMESTAMP})"


def parse_amount(expr: str) -> str:
    """Parse an amount with a decimal comma and no thousands separators: ``12,34`` becomes 12.34."""
    return f"try_cast(replace({_null_unless_matches(expr, _AMOUNT_PATTERN)}, ',', '.') AS {MONEY})"


def parse_filename_date(file_name: str, extension: str) -> str:
    """Parse the first ``_DDMMYYYY`` immediately preceding ``extension``, if it is a valid date."""
    digits = rf"regexp_extract({file_name}, r'_([0-9]{{8}})\Q{extension}\E')"
    return f"try_cast(regexp_replace({digits}, '^(..)(..)(?!0000)(....)', '$3-$2-$1') AS {DATE})"


def any_too_long(exprs: Iterable[str]) -> str:
    """Check whether any string exceeds ``MAX_TEXT_LENGTH`` code points. Never evaluates to null."""
    return f"(({' OR '.join(f'length({expr}) > {MAX_TEXT_LENGTH}' for expr in exprs)}) IS TRUE)"
