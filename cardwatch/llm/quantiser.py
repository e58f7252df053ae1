"""Binary codes from iterative quantisation (ITQ), and multi-index hash tables for finding similar codes.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing" (2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa

from cardwatch.llm.batches import from_list_array, offsets_to_parent_indices

CODE_BITS = 256
ROTATION_STEPS = 30
PROBES = 4000
MAX_TABLES = 128


def as_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return one row per vector, truncated or zero-padded to ``dim`` and scaled exactly so squares don't overflow."""
    offsets, values = from_list_array(vectors)
    rows = offsets_to_parent_indices(offsets)
    columns = np.arange(len(values)) - offsets[rows]
    matrix = np.zeros((len(vectors), dim))
    matrix[rows[columns < dim], columns[columns < dim]] = values[columns < dim]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


@dataclass(frozen=True)
class HammingIndex:
    """Encodes vectors as binary codes. Each row of ``tables`` lists the bits that make up one hash table's key.

    Two codes are a candidate pair if they share a key and their Hamming distance is at most ``radius``.
    """

    mean: np.ndarray
    projection: np.ndarray
    tables: np.ndarray | None = None
    radius: int = CODE_BITS

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        threshold: float,
        recall: float,
        key_bits: int,
        seed: int = 0,
    ) -> HammingIndex:
        """Fit the projection, then add tables until they reach ``recall`` on synthetic pairs at the cosine threshold.

        Keys are shortened if ``MAX_TABLES`` tables with keys of ``key_bits`` bits are not enough.
        """
        rng = np.random.default_rng(seed)
        sample = _l2_normalise(sample)
        # The rotation moves training points away from the hyperplanes, so recall must be estimated on held-out points.
        train = sample[: (len(sample) + 1) // 2]
        held_out = sample[len(sample) // 2 :]
        mean = train.sum(axis=0) / (len(train) + 1)
        index = cls(mean, _fit_itq_projection(train - mean, rng))
        anchors, neighbours = _sample_pairs_at_cosine(threshold, held_out, rng)
        flips = index.bits(anchors) != index.bits(neighbours)
        radius = math.ceil(np.quantile(flips.sum(axis=1), 1 - (1 - recall) / 10))
        for n_bits in range(key_bits, 0, -1):
            tables = np.array(list(islice(_iter_bit_subsets(n_bits, rng), MAX_TABLES)))
            matched = np.logical_or.accumulate(~flips[:, tables].any(axis=2), axis=1)
            meets_recall = (matched & (flips.sum(axis=1) <= radius)[:, None]).mean(
                axis=0
            ) >= recall
            if meets_recall.any():
                return replace(
                    index, tables=tables[: meets_recall.argmax() + 1], radius=radius
                )
        return replace(index, tables=np.empty((1, 0), int))

    @classmethod
    def exhaustive(cls, dim: int) -> HammingIndex:
        """Return an index that treats every pair as a candidate."""
        return cls(np.zeros(dim), np.zeros((dim, CODE_BITS)), np.empty((1, 0), int))

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (_l2_normalise(vectors) - self.mean) @ self.projection > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Return the bucket keys of each code, with one column per table."""
        return bits[:, self.tables] @ (1 << np.arange(self.tables.shape[1]))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _fit_itq_projection(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit PCA axes and rotate them to minimise quantisation error. Low-dimensional vectors use several rotations."""
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :CODE_BITS]
    projected, dim = centred @ axes, axes.shape[1]
    rotations = []
    for _ in range(math.ceil(CODE_BITS / dim)):
        rotation = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(
                projected.T @ np.sign(projected @ rotation) + 1e-6 * rotation
            )
            rotation = u @ vt
        rotations.append(rotation)
    return axes @ np.hstack(rotations)[:, :CODE_BITS]


def _sample_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to the given cosine, along directions in which the sample varies."""
    anchors, left, right = sample[rng.integers(len(sample), size=(3, PROBES))]
    direction = left - right + 1e-3 * rng.normal(size=anchors.shape)
    orthogonal = _l2_normalise(
        direction - (direction * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _iter_bit_subsets(n_bits: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Yield disjoint subsets of bit positions, reshuffling and splitting again whenever they are exhausted."""
    while True:
        yield from rng.permutation(CODE_BITS)[: CODE_BITS // n_bits * n_bits].reshape(
            -1, n_bits
        )
