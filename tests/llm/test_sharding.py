import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np

from cardwatch.llm import sharding
from cardwatch.llm.totals import with_exclusive_prefix_sums
from cardwatch.session import session_settings, create_small_df
from tests.llm.support import generate_text, table


def compute_min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    """Compute the minimum size of the largest shard by dynamic programming over all contiguous splits."""
    prefix_sums = min_capacities = np.array([0, *accumulate(sizes)])
    for _ in range(num_shards - 1):
        min_capacities = np.array(
            [
                np.maximum(min_capacities[: i + 1], end - prefix_sums[: i + 1]).min()
                for i, end in enumerate(prefix_sums)
            ]
        )
    return min_capacities[-1]


def test_shards_are_contiguous_optimal_and_colocate_duplicates(spark):
    rows = [
        (doc_id, generate_text(doc_id % 150, 1 + doc_id % 150 % 40))
        for doc_id in range(400)
    ]
    rows += [
        (400, None),
        (401, ""),
        (402, generate_text(0, 1000)),
        rows[7],
        (None, "😀 without an id"),
    ]
    assignments = sorted(
        sharding.assign_shards(table(spark, rows), 5).collect(),
        key=lambda row: (row.shard, row.slot),
    )

    groups = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        content = (text or "").encode()
        groups.setdefault(content, []).append(
            (doc_id, len(content) + 1, zlib.crc32(content))
        )
    assert [row[:3] for row in assignments] == [
        member for members in groups.values() for member in members
    ]
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(groups)

    shard_sizes = Counter()
    for shard, members in groupby(assignments, key=lambda row: row.shard):
        for slot, row in enumerate(members):
            assert (row.slot, row.offset) == (slot, shard_sizes[shard])
            shard_sizes[shard] += row.size
    assert set(shard_sizes) == set(range(5))
    assert max(shard_sizes.values()) == compute_min_shard_capacity(
        [sum(size for _, size, _ in group) for group in groups.values()], 5
    )


def test_boundary_search_is_exact_across_multiple_refinements(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ZOOM_BITS", 4)
    monkeypatch.setattr(sharding, "NEIGHBOURS", 1)
    rng = random.Random(0)
    sizes = [int(rng.paretovariate(1.3) * 10) for _ in range(3000)]
    boundaries = sharding.find_minimax_cuts(
        create_small_df(spark, [(end,) for end in accumulate(sizes)], "end long"), 8
    )
    assert set(boundaries) <= set(accumulate(sizes)) and boundaries[-1] == sum(sizes)
    assert np.diff([0, *boundaries]).max() == compute_min_shard_capacity(sizes, 8)


def test_skewed_group_sizes_leave_no_shard_empty(spark):
    sizes = [*[10] * 100, 1000, *[10] * 100]
    boundaries = sharding.find_minimax_cuts(
        create_small_df(spark, [(end,) for end in accumulate(sizes)], "end long"), 8
    )
    assert sorted(np.diff([0, *boundaries])) == [*[250] * 6, 500, 1000]


def test_prefix_sums_for_hot_key_span_range_partitions(spark):
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, id % 2, NULL) AS kind")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = with_exclusive_prefix_sums(
            df, ["kind"], ["id"], {"before": "id"}
        ).collect()
    assert len(actual) == 300
    assert all(
        row.before
        == sum(
            row_id for row_id, kind, _ in actual if kind == row.kind and row_id < row.id
        )
        for row in actual
    )


def test_handles_empty_input(spark):
    assert sharding.assign_shards(table(spark, []), 8).collect() == []
