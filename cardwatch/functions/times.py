"""Exact arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``)."""

from __future__ import annotations

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def seconds(num_seconds: int) -> str:
    return f"INTERVAL {num_seconds:d} SECONDS"


def within_seconds(start: str, end: str, limit_seconds: int) -> str:
    """Check whether ``end - start`` is at most ``limit_seconds``, without truncation: 3600.9 exceeds 3600."""
    return f"({end} - {start} <= {seconds(limit_seconds)})"


def micros_between(start: str, end: str) -> str:
    return f"(({end} - {start}) DIV INTERVAL 1 MICROSECOND)"


def time_bucket(time: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width bucket containing ``time``, counted from 0001-01-01."""
    return f"(({time} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {seconds(bucket_seconds)})"
