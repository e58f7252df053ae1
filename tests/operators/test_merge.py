from collections import Counter

import pytest

from cardwatch.operators.merge import merge_dimension
from cardwatch.schemas import CARDS, DIM_CARDS
from tests.support.compare import to_multiset
from tests.support.rows import TODAY, TOMORROW, YESTERDAY, make_table_df

# Each case is (stored rows, incoming rows, expected rows). The case name is prepended below as the merge key.
CASES = {
    "new": ([], [("a", TODAY, None)], [("a", TODAY, None)]),
    "changed": (
        [("a", YESTERDAY, None)],
        [("b", TODAY, TOMORROW)],
        [("b", YESTERDAY, TOMORROW)],
    ),
    "changed with an older date": (
        [("a", None, TODAY)],
        [("b", None, YESTERDAY)],
        [("b", None, YESTERDAY)],
    ),
    "changed to null": (
        [("a", None, TODAY)],
        [(None, None, None)],
        [(None, None, None)],
    ),
    "changed from null": (
        [(None, None, None)],
        [("a", None, TODAY)],
        [("a", None, TODAY)],
    ),
    "still null": ([(None, None, None)], [(None, None, TODAY)], [(None, None, None)]),
    "only dates differ": (
        [("a", YESTERDAY, None)],
        [("a", TODAY, TODAY)],
        [("a", YESTERDAY, None)],
    ),
    "newest wins": (
        [],
        [("z", None, None), ("y", None, YESTERDAY), ("a", None, TODAY)],
        [("a", None, TODAY)],
    ),
    "tie": (
        [],
        [("a", None, TODAY), ("b", None, TODAY), (None, None, TODAY)],
        [("b", None, TODAY)],
    ),
    "twice": (
        [("a", None, None), ("b", None, None)],
        [("b", None, TODAY)],
        [("b", None, TODAY), ("b", None, None)],
    ),
    "gone": ([("a", None, None)], [], [("a", None, None)]),
    None: ([("a", None, None)], [("a", None, None)] * 2, [("a", None, None)] * 3),
}
STORED, INCOMING, MERGED = (
    [(key, *row) for key, case in CASES.items() for row in case[index]]
    for index in range(3)
)


def run_merge(spark, stored_rows, incoming_rows, **options) -> Counter:
    return to_multiset(
        merge_dimension(
            make_table_df(spark, DIM_CARDS, stored_rows),
            make_table_df(spark, DIM_CARDS, incoming_rows),
            CARDS,
            **options
        )
    )


@pytest.mark.parametrize("delete_missing", [False, True])
def test_merge_inserts_updates_and_deletes(spark, delete_missing):
    expected = Counter(
        row for row in MERGED if not (delete_missing and row[0] == "gone")
    )
    assert run_merge(spark, STORED, INCOMING, delete_missing=delete_missing) == expected


def test_merge_is_idempotent_for_non_null_keys(spark):
    assert run_merge(spark, MERGED, [row for row in INCOMING if row[0]]) == Counter(
        MERGED
    )


def test_trims_only_trailing_spaces_from_card_numbers(spark):
    merged = run_merge(
        spark, [("007 ", "a")], [("007   ", "b"), ("007\t", "c"), (" 007", "d")]
    )
    assert sorted(row[:2] for row in merged.elements()) == [
        (" 007", "d"),
        ("007", "b"),
        ("007\t", "c"),
    ]
