"""Check that sliced window operations match a Python loop over each key's sorted rows, regardless of slice boundaries."""

import random
from collections import Counter, defaultdict

import pytest

from cardwatch.operators.slices import SLICE, SLICE_ROWS_SETTING
from cardwatch.operators.timelines import Timelines
from cardwatch.operators.trailing import TrailingSum, with_trailing_sums
from cardwatch.session import session_settings, create_small_df
from tests.support.compare import to_multiset


def generate_random_rows() -> list[tuple]:
    rng = random.Random(7)
    keys = ["hot"] * 12 + [None] * 6 + ["", "a", "b", "c"]
    rows = [
        (rng.choice(keys), rng.randrange(40), n, rng.choice([None, None, None, -1, 5]))
        for n in range(240)
    ]
    return rows + rng.choices(rows, k=60) + [("hot", 20, 999, 3)] * 100


ROWS = generate_random_rows()


def get_row_histories(rows, descending=False):
    """Yield each row with the preceding rows for the same key, nearest first."""
    history_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3], reverse=descending):
        yield row, history_by_key[row[0]][::-1]
        history_by_key[row[0]].append(row)


@pytest.fixture(
    params=[1, 16, 10_000], ids=["a slice per row", "a few slices", "no slices"]
)
def timelines(spark, request):
    df = create_small_df(spark, ROWS, "key string, second int, id int, value int")
    timestamped_df = df.selectExpr(
        "*", "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, second) AS time"
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: str(request.param)}):
        yield Timelines.of(timestamped_df, "key", ["time", "id"])


@pytest.mark.parametrize("backwards", [False, True])
def test_lag_running_sum_and_forward_fill_cross_slice_boundaries(timelines, backwards):
    result = (
        (timelines.reversed() if backwards else timelines)
        .distinct("value")
        .with_previous(["id"], ["prev", "prev2"])
        .with_running_sums({"place": "1"})
        .with_latest({"latest": "value"})
    )
    expected = Counter()
    for row, history in get_row_histories(set(ROWS), backwards):
        previous_ids = [previous[2] for previous in history] + [None, None]
        values = [
            previous[3] for previous in [row, *history] if previous[3] is not None
        ] + [None]
        expected[
            row[2], previous_ids[0], previous_ids[1], len(history) + 1, values[0]
        ] += 1
    assert (
        to_multiset(result.rows, "id", "prev_id", "prev2_id", "place", "latest")
        == expected
    )


def test_deduplicates_rows_resent_with_different_values(timelines):
    two_versions = timelines.transform(
        lambda df: df.selectExpr("*", "explode(array('old', 'new')) AS version")
    )
    assert to_multiset(two_versions.distinct("version").rows, "id") == Counter(
        row[2] for row in set(ROWS)
    )


def test_collapsed_duplicates_expand_with_correct_lag_values(timelines):
    result_df = (
        timelines.folded(copies=3).with_previous(["id"], ["prev", "prev2"]).unfolded()
    )
    expected = Counter(
        (row[2], *([r[2] for r in history] + [None, None])[:2])
        for row, history in get_row_histories(ROWS)
    )
    assert to_multiset(result_df, "id", "prev_id", "prev2_id") == expected


def test_totals_and_joins_apply_to_all_rows_per_key(spark, timelines):
    labels = {"hot": "busy", "a": "ordinary"}
    labels_df = create_small_df(
        spark, [*labels.items(), (None, "links to nothing")], "key string, label string"
    )
    result = timelines.distinct().with_totals({"size": "count(*)"}).join(labels_df)
    key_counts = Counter(row[0] for row in set(ROWS))
    assert to_multiset(result.rows, "key", "size", "label") == {
        (key, n, labels.get(key)): n for key, n in key_counts.items()
    }


def test_trailing_sums_include_both_window_bounds_and_all_ties(timelines):
    sums = {"rows": TrailingSum("1", 3), "total": TrailingSum("coalesce(value, 0)", 10)}
    result_df = with_trailing_sums(timelines.distinct("value"), sums)

    def get_window_values(row, window_seconds):
        return [
            other[3] or 0
            for other in set(ROWS)
            if other[0] == row[0] and 0 <= row[1] - other[1] <= window_seconds
        ]

    expected = Counter(
        (row[2], len(get_window_values(row, 3)), sum(get_window_values(row, 10)))
        for row in set(ROWS)
    )
    assert to_multiset(result_df, "id", "rows", "total") == expected


def test_hot_key_with_identical_timestamps_is_split_evenly(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "0 AS time", "id"
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: "1000"}):
        timelines = Timelines.of(df, "key", ["time", "id"])
    slice_sizes = to_multiset(timelines.busy, SLICE)
    assert slice_sizes.total() == 30_000
    assert max(slice_sizes.values()) < 2000
    assert timelines.ordinary.count() == 60_000
