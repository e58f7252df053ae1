import math
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import embeddings
from cardwatch.llm.quantiser import HammingIndex, cosine_similarities
from cardwatch.session import materialize
from tests.llm.support import find_connected_components, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def rotate_vectors(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * unit).sum(axis=1, keepdims=True) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_links_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(100, 32))
    dense_cluster = rotate_vectors(np.repeat(base[:1], 120, axis=0), 0.99, rng)
    parts = [
        base,
        rotate_vectors(base[:40], 0.97, rng),
        rotate_vectors(base[40:], 0.92, rng),
        dense_cluster,
        base[50:55],
        3 * base[50:52],
    ]
    matrix = np.vstack(parts).astype(np.float32).astype(float)
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(matrix.tolist())]
    pairs = np.argwhere(
        np.triu(cosine_similarities(matrix, matrix) >= 0.93, 1)
    ).tolist()

    first_vector = rows[0][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None, *first_vector[1:]],
        [math.nan, *first_vector[1:]],
        [math.inf, *first_vector[1:]],
    ]
    rows += [(1000 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (2000, first_vector, 2),
        (2001, first_vector, None),
        (2002, first_vector, None),
        (None, first_vector, 1),
        rows[3],
    ]
    rows += [
        (3000, first_vector[:8], 1),
        (3001, [2 * value for value in first_vector[:8]], 1),
    ]
    expected = find_connected_components(
        [row[0] for row in rows], [*pairs, (3000, 3001)]
    )

    vectors_df = table(spark, rows, EMBEDDINGS_SCHEMA)
    result_df = materialize(embeddings.near_duplicates(vectors_df), "found")
    assert Counter(result_df.collect()) == Counter(
        (vec_id, *expected[vec_id], expected[vec_id][1] == vec_id)
        for vec_id, *_ in rows
    )
    assert embeddings.measure_recall(vectors_df, result_df) == 1


def test_links_longer_vectors_that_match_only_in_extra_dimensions(spark):
    rng = np.random.default_rng(2)
    vectors, pairs = rng.normal(size=(400, 32)).tolist(), []
    for dim, n_pairs in ((256, 80), (300, 2)):
        for tail in rng.normal(size=(n_pairs, dim - 32)):
            head = 0.3 * rng.normal(size=32)
            pairs.append((len(vectors), len(vectors) + 1))
            vectors += [np.append(head, tail).tolist(), np.append(-head, tail).tolist()]
    expected = find_connected_components(range(len(vectors)), pairs)
    result_df = embeddings.near_duplicates(
        table(
            spark,
            [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)],
            EMBEDDINGS_SCHEMA,
        )
    )
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in result_df.collect()
    } == expected


def test_recall_holds_for_second_common_embedding_size(spark):
    rng = np.random.default_rng(3)
    heads = 0.3 * rng.normal(size=(400, 16))
    tails = rng.normal(size=(400, 112))
    long_vectors = np.block([[heads, tails], [-heads, tails]]).tolist()
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(
            long_vectors + rng.normal(size=(1000, 16)).tolist()
        )
    ]
    result_df = embeddings.near_duplicates(table(spark, rows, EMBEDDINGS_SCHEMA))
    assert (
        result_df.where(
            "vec_id < 800 AND n_links = 1 AND component_id = vec_id % 400"
        ).count()
        >= 0.99 * 800
    )


@pytest.mark.parametrize(("width", "offset"), [(64, 0), (64, 1), (300, 0)])
def test_binary_codes_are_balanced_and_retrieve_unseen_pairs_at_threshold(
    width, offset
):
    rng = np.random.default_rng(1)
    sample, unseen = rng.normal(size=(2, 1000, width)) + offset
    index = HammingIndex.fit(sample, 0.93, recall=0.99, key_bits=12)
    bits = index.bits(unseen)
    rotated_bits = index.bits(rotate_vectors(unseen, 0.93, rng))
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.12
    is_retrieved = (index.keys(bits) == index.keys(rotated_bits)).any(axis=1) & (
        (bits != rotated_bits).sum(axis=1) <= index.radius
    )
    assert is_retrieved.mean() > 0.97


def test_handles_empty_input(spark):
    assert (
        embeddings.near_duplicates(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )
