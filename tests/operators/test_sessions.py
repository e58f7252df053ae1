from datetime import timedelta

from cardwatch.operators.sessions import END, START, merge_sessions
from cardwatch.session import create_small_df
from tests.support.compare import to_multiset
from tests.support.rows import NOON


def span(key, start_seconds, end_seconds, event_count=1):
    return (
        key,
        NOON + timedelta(seconds=start_seconds),
        NOON + timedelta(seconds=end_seconds),
        event_count,
    )


def test_merges_sessions_that_overlap_or_are_within_max_gap(spark):
    sessions = [
        span("a", 0, 100),
        span("a", 20, 21),
        span("a", 110, 110),
        span("a", 120.000001, 130),
        span(None, 5, 5),
    ]
    sessions_df = create_small_df(
        spark,
        sessions,
        f"key string, {START} timestamp_ntz, {END} timestamp_ntz, events int",
    )
    merged_df = merge_sessions(sessions_df, "key", 10, {"events": "sum"})
    assert to_multiset(merged_df) == {
        span("a", 0, 110, 3): 1,
        span("a", 120.000001, 130): 1,
        span(None, 5, 5): 1,
    }
