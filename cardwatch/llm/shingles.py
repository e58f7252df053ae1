"""Compute word shingle sets, MinHash signatures and intersection sizes for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwatch.llm.batches import (
    hash_texts,
    offsets_to_parent_indices,
    mix_bits,
    split_words,
)

SKETCH_SIZE = 128
_BLOCK_SIZE = 1024
_HASH_MULTIPLIERS = mix_bits(
    np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)
) | np.uint64(1)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's case-insensitive shingles of ``shingle_size`` words.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    word_hashes = hash_texts(pc.utf8_lower(words.distinct)).take(words.codes)
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], shingle_size), 0)
    window_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        window_hashes *= _HASH_MULTIPLIERS[0]
        window_hashes += padded[shift : shift + len(window_hashes)]
    shingles = mix_bits(window_hashes)
    word_counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + shingle_size * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [_distinct(shingles[start:end]) for start, end in zip(starts, ends)]


def compute_minhash(shingles: np.ndarray) -> np.ndarray:
    """Return the set's MinHash signature: the minimum under each hash function, truncated to 32 bits.

    The fraction of matching entries in two signatures estimates the Jaccard similarity of their sets.
    """
    minima = np.full(SKETCH_SIZE, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), _BLOCK_SIZE):
        np.minimum(
            minima,
            np.multiply.outer(
                _HASH_MULTIPLIERS, shingles[start : start + _BLOCK_SIZE]
            ).min(axis=1),
            out=minima,
        )
    return minima.astype(np.int32)


def count_intersections(
    offsets: np.ndarray, elements: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by ``left`` and ``right``.

    The sets are concatenated in ``elements`` and delimited by ``offsets``.
    """
    _, columns, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = counts[columns] > 1
    rows = offsets_to_parent_indices(offsets)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[columns[is_shared]]
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, int((counts > 1).sum()), _BLOCK_SIZE):
        in_block = (columns >= start) & (columns < start + _BLOCK_SIZE)
        incidence = np.zeros((len(offsets) - 1, _BLOCK_SIZE), np.float32)
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
