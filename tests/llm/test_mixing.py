from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from cardwatch.llm import mixing
from cardwatch.session import materialize, session_settings, create_small_df
from tests.llm.support import generate_text, table, split_words
from tests.support.compare import get_final_plan

# Source "B" sorts before "a" and is too small for its weight; "a" is a hot key and has one very long document.
ROWS = [
    *[(i, generate_text(i, 10), "en", "B") for i in range(3)],
    *[(i, generate_text(i, 5 + i % 20), "en", "a") for i in range(10, 400)],
    *[(i, generate_text(i, 12), "en", "é") for i in range(400, 450)],
    *[(i, generate_text(i, 12), "en", None) for i in range(500, 640)],
    (700, generate_text(0, 1500), "en", "a"),
    (701, None, None, "a"),
    (702, " \t\n", None, "a"),
    (None, "no id at all", None, "é"),
    *[(703, "sent twice", None, None)] * 2,
]
SCHEDULES = dict(zip(["B", "a", "é", None], mixing.SHARPENING_SCHEDULES * 2))


@pytest.fixture(scope="module")
def plan(spark):
    sizes_df = mixing.compute_document_sizes(table(spark, ROWS))
    return materialize(
        mixing.plan_mix(sizes_df, mixing.assign_schedules_round_robin(sizes_df)), "plan"
    )


def compute_capped_targets(sizes: dict) -> dict:
    weights, capped = {source: np.mean(SCHEDULES[source]) for source in sizes}, set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        words_per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source
            for source in sizes.keys() - capped
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: min(3 * sizes[source], words_per_weight * weights[source])
                for source in sizes
            }
        capped |= over_cap


def test_each_source_is_within_half_a_document_of_capped_target(plan):
    source_sizes = Counter()
    for _, text, _, source in ROWS:
        source_sizes[source] += len(split_words(text))
    rows = plan.collect()
    assert sum(row.copies for row in rows) == len(ROWS)
    for source, target in compute_capped_targets(source_sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        sampled_size = sum(
            row.size * row.copies * len(row.positions) for row in source_rows
        )
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        epochs = {len(row.positions) for row in source_rows if row.size}
        assert max(epochs) <= min(min(epochs) + 1, 3)
    assert not any(row.positions for row in rows if row.size == 0)


def test_positions_follow_schedule_integral(plan):
    rows = plan.where("source IS NULL").collect()
    for progress in (0.2, 0.5, 0.8):
        start_weight, _, end_weight = SCHEDULES[None]
        expected_fraction = (
            start_weight * progress + (end_weight - start_weight) * progress**2 / 2
        ) / 5
        cumulative_size = sum(
            row.size * row.copies
            for row in rows
            for position in row.positions
            if position < progress
        )
        assert abs(cumulative_size - expected_fraction * rows[0].target) <= 6.001


def test_mix_orders_documents_by_position_and_preserves_schema(spark, plan):
    docs_df = table(spark, ROWS)
    samples = [
        (position, row.key, row.doc_id)
        for row in plan.collect()
        for position in row.positions * row.copies
    ]
    mixed_df = mixing.apply_mix_plan(docs_df, plan)
    assert mixed_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for *_, doc_id in sorted(samples)
    ]


def test_skips_unscheduled_sources_and_delays_late_starting_source(spark):
    sizes_df = mixing.compute_document_sizes(table(spark, ROWS))
    late_schedule_df = create_small_df(
        spark, [("é", [0.0, 0.0, 1.0])], "source string, weights array<double>"
    )
    samples = [
        (row.source, position)
        for row in mixing.plan_mix(sizes_df, late_schedule_df).collect()
        for position in row.positions
    ]
    assert len(samples) == 3 * 51
    assert all(source == "é" and 0.5 < position < 1 for source, position in samples)


def test_handles_empty_input(spark):
    sizes_df = mixing.compute_document_sizes(table(spark, []))
    assert (
        mixing.plan_mix(
            sizes_df, mixing.assign_schedules_round_robin(sizes_df)
        ).collect()
        == []
    )


@pytest.mark.parametrize("scale", [1e-20, 1e20])
def test_capped_targets_for_many_sources_are_independent_of_weight_scale(spark, scale):
    source_sizes = {f"site{i:04}": 1 + i**3 % 997 // (1 + i % 7) for i in range(2000)}
    rows = [
        (doc_id, "word " * size, None, source)
        for doc_id, (source, size) in enumerate(source_sizes.items())
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sizes_df = mixing.compute_document_sizes(table(spark, rows))
        schedules_df = mixing.assign_schedules_round_robin(
            sizes_df, np.array(mixing.SHARPENING_SCHEDULES) * scale
        )
        assert "windowspecdefinition(source" not in get_final_plan(schedules_df)
        targets = dict(
            mixing.plan_mix(sizes_df, schedules_df).select("source", "target").collect()
        )
    weights = dict(zip(source_sizes, cycle([5, 2, 1])))
    words_per_weight = max(targets[source] / weights[source] for source in source_sizes)
    assert targets == pytest.approx(
        {
            source: min(3 * source_sizes[source], words_per_weight * weights[source])
            for source in source_sizes
        }
    )
    assert sum(targets.values()) == pytest.approx(sum(source_sizes.values()))
