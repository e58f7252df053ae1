import random
from collections import Counter
from itertools import combinations

import pytest

from cardwatch.operators.similar_texts import find_similar_pairs
from cardwatch.session import create_small_df
from tests.support.brute_force import edit_distance
from tests.support.compare import to_multiset


def generate_misspelled_texts() -> list[str]:
    """Generate variants of random strings of length 0 to 16, each with up to three random edits."""
    rng = random.Random(5)
    alphabet = "abя😀"
    texts = set()
    for length in range(17):
        original = "".join(rng.choices(alphabet, k=length))
        for _ in range(14):
            text = original
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(text) + 1)
                text = (
                    text[:position]
                    + rng.choice(["", *alphabet])
                    + text[position + rng.randrange(2) :]
                )
            texts.add(text)
    return sorted(texts, key=lambda text: (len(text), text))


@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_finds_exactly_the_pairs_within_edit_distance_two(spark, crowded):
    texts = generate_misspelled_texts()
    unmatched_rows = [(2, texts[-1] + "a"), (None, "a"), (None, "b"), (1, None)]
    df = create_small_df(
        spark,
        [*[(1, text) for text in texts * 2], *unmatched_rows],
        "block int, name string",
    )
    distances = [
        (1, a, b, edit_distance(a, b))
        for a, b in combinations(texts, 2)
        if len(b) - len(a) <= 2
    ]
    assert to_multiset(find_similar_pairs(df, "block", "name", crowded)) == Counter(
        row for row in distances if row[3] <= 2
    )
