import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from cardwatch.llm import jaccard
from cardwatch.llm.chosen_path import SearchConfig
from cardwatch.llm.links import with_tile
from cardwatch.llm.shingles import build_shingle_sets
from tests.llm.support import (
    find_connected_components,
    generate_text,
    table,
    split_words,
)


def edited(text: str, seed, n_edits: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


SLIDING_WINDOW_WORDS = split_words(generate_text("chain", 400))
ROWS = [
    *enumerate(
        [
            *[generate_text(i) for i in range(30)],
            # Many variants of one text, from almost identical to well below the similarity threshold.
            *[edited(generate_text("mass", 300), i, i % 9) for i in range(90)],
            # Sliding windows, each similar only to its neighbours.
            *[
                " ".join(SLIDING_WINDOW_WORDS[start : start + 200])
                for start in range(0, 200, 15)
            ],
            # A shared passage alone does not make documents near-duplicates.
            *[
                generate_text("passage", 60) + " " + generate_text(i, 60)
                for i in range(100, 140)
            ],
            # One pair with a Jaccard similarity of exactly 0.8, and one just below.
            *[
                generate_text("tie", 84),
                generate_text("tie", 104),
                generate_text("below", 83),
                generate_text("below", 104),
            ],
            *[
                generate_text("long", 30_000),
                edited(generate_text("long", 30_000), 0, 100),
                generate_text("long", 15_000),
            ],
            *["too short", "Too  SHORT\n", "too short too", "", "", None, None, " "],
        ]
    ),
    (0, generate_text(0)),
    (None, generate_text(1)),
]


def get_shingles(text) -> set:
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(rows) -> dict:
    shingles = {
        doc_id: get_shingles(text)
        for doc_id, text in rows
        if doc_id is not None and split_words(text)
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    pairs = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return find_connected_components([doc_id for doc_id, _ in rows], pairs)


@pytest.fixture(scope="module")
def expected():
    return brute_force_clusters(ROWS)


@pytest.mark.parametrize("few_blocks", [0, 1000])
def test_links_and_clusters_match_brute_force_with_recursion_and_tiling(
    spark, expected, monkeypatch, few_blocks
):
    monkeypatch.setattr(jaccard, "FEW_BLOCKS", few_blocks)
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 3000)
    actual = jaccard.cluster_near_duplicates(
        table(spark, ROWS), search=SearchConfig(small_bucket=6, max_depth=3)
    ).collect()
    assert Counter(actual) == Counter(
        (doc_id, *expected[doc_id], expected[doc_id][1] == doc_id) for doc_id, _ in ROWS
    )


def test_long_chain_compares_only_neighbours_despite_shared_passage(spark, monkeypatch):
    passage = generate_text("header", 40)
    chain_words = split_words(generate_text("long chain", 4000))
    rows = [
        (doc_id, " ".join([passage, *chain_words[10 * doc_id : 10 * doc_id + 120]]))
        for doc_id in range(300)
    ]
    tiled_row_counts = []

    def spy_with_tile(paired_df):
        tiled_row_counts.append(paired_df.count())
        return with_tile(paired_df)

    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 1000)
    monkeypatch.setattr(jaccard, "with_tile", spy_with_tile)
    actual = jaccard.cluster_near_duplicates(table(spark, rows)).collect()
    assert {
        row.doc_id: (row.n_links, row.class_id) for row in actual
    } == brute_force_clusters(rows)
    assert {row.class_id for row in actual} == {0}
    # The chain spans over a hundred blocks, so this bound rules out an all-pairs comparison.
    assert tiled_row_counts[0] < 25 * len(rows)


def test_keeps_one_document_per_cluster(spark, expected):
    expected_df = table(spark, [row for row in ROWS if expected[row[0]][1] == row[0]])
    assert Counter(
        jaccard.drop_near_duplicates(table(spark, ROWS)).collect()
    ) == Counter(expected_df.collect())


def test_shingles_do_not_cross_document_boundaries():
    texts = ["a b c d e a b c d e f", None, "a b", "", "c d e"]
    assert list(map(len, build_shingle_sets(pa.array(texts), 5))) == [
        len(get_shingles(text)) for text in texts
    ]
    assert list(map(len, build_shingle_sets(pa.array([None, ""], pa.string()), 5))) == [
        0,
        0,
    ]


def test_higher_recall_requires_more_runs():
    assert SearchConfig(recall=0.9).runs < SearchConfig(recall=0.999).runs < 20


def test_handles_empty_input(spark):
    assert jaccard.drop_near_duplicates(table(spark, [])).collect() == []
