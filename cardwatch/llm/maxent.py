"""Numerical routines for a hashed maximum-entropy language model, applied to one batch of tokens at a time.

The softmax is hierarchical: it predicts a class, then a slot within that class, then successively smaller ranges of
the slot until one word is left. Each context feature hashes to one row of weights per node on that path, and the row
has a weight for each branch. Weights are offsets from the unigram model, so an all-zero table equals that model.
See Goodman, "Classes for Fast Maximum Entropy Training" (2001).

Scoring normalises each softmax exactly. Training uses noise-contrastive estimation (Mnih and Teh, 2012), which
contrasts each target branch with one sampled from the unigram model and so updates only two weights per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cardwatch.llm.batches import hash_texts, lengths_to_offsets, mix_bits, split_words

# Words never contain spaces, so none can collide with this token.
END = "end of text"
WIDTH = 16
SLOTS = WIDTH * WIDTH
# Lags of the context words in each feature: a bigram, a trigram and a skip-gram.
CONTEXTS = ((1,), (1, 2), (2,))
BATCH_TOKENS = 2048
LEARNING_RATE = 0.1
# Chunk size that keeps the token hashes in the CPU cache between steps.
_CACHED_TOKENS = 8192


class Tokens(NamedTuple):
    """The tokens of several texts as 64-bit hashes: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def tokenise(texts: pa.Array) -> Tokens:
    """Split each text into ASCII-lowercased words and append ``END``, which is the last of the distinct tokens."""
    words = split_words(pc.ascii_lower(texts))
    distinct = np.concatenate(
        [hash_texts(words.distinct), hash_texts(pa.array([END]))]
    ).view(np.int64)
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return Tokens(distinct, codes, words.offsets + np.arange(len(words.offsets)))


class TreeLevel(NamedTuple):
    """One level of the tree: the indices of the active tokens (``at``), with each one's node and ``chosen`` branch.

    Branch ``b`` of node ``n`` covers the ranks from ``edges[n, b]`` up to ``edges[n, b + 1]``.
    """

    at: np.ndarray
    nodes: np.ndarray
    chosen: np.ndarray
    edges: np.ndarray


class VocabularyTree:
    """A tree with one leaf per word, ordered by frequency rank, and a final leaf for the unknown word.

    Frequencies are run-length encoded in descending order: ``n_words[i]`` words occur ``counts[i]`` times each. Nodes
    are computed from the runs, so no word list is needed. ``n`` tokens produce fewer than ``sqrt(2 * n)`` runs.
    """

    def __init__(self, counts: np.ndarray, n_words: np.ndarray):
        self._counts = np.append(counts, 0)
        n_words = np.append(n_words, 1)
        self._ranks, self._mass = lengths_to_offsets(n_words), lengths_to_offsets(
            n_words * (self._counts + 1)
        )
        self.unknown = int(self._ranks[-2])
        # Half the slots hold one word each and the rest have roughly equal mass, so frequent words get short paths.
        head_edges = np.minimum(np.arange(SLOTS // 2 + 1), self.unknown + 1)
        tail_mass = np.linspace(
            self._mass_ahead(head_edges[-1]), self._mass[-1], SLOTS // 2 + 1
        )[1:]
        self._slots = np.append(
            head_edges,
            np.rint(np.interp(tail_mass, self._mass, self._ranks)).astype(np.int64),
        )

    def counts(self, ranks: np.ndarray) -> np.ndarray:
        return self._counts[np.searchsorted(self._ranks, ranks, "right") - 1]

    def shares(self, edges: np.ndarray) -> np.ndarray:
        """Return each node's unigram branch probabilities, with add-one smoothing."""
        mass = self._mass_ahead(edges)
        return (np.diff(mass) / np.maximum(mass[:, -1:] - mass[:, :1], 1)).astype(
            np.float32
        )

    def levels(self, token_ranks: np.ndarray) -> Iterator[TreeLevel]:
        """Yield the root-to-leaf paths of the given ranks, one level at a time."""
        codes, ranks = pd.factorize(token_ranks, sort=True)
        indices = np.arange(len(token_ranks))
        branches = np.arange(WIDTH + 1)
        slots = np.searchsorted(self._slots, ranks, "right") - 1
        classes = (slots // WIDTH).take(codes)
        yield TreeLevel(
            indices, np.zeros_like(indices), classes, self._slots[None, ::WIDTH]
        )
        yield TreeLevel(
            indices,
            classes,
            (slots % WIDTH).take(codes),
            self._slots[WIDTH * branches[:-1, None] + branches],
        )
        start, end = self._slots[slots], self._slots[slots + 1]
        while (is_internal := end - start > 1).any():
            active = np.flatnonzero(is_internal.take(codes))
            indices = indices.take(active)
            codes = (np.cumsum(is_internal) - 1).take(codes.take(active))
            ranks, start, end = (
                np.compress(is_internal, values) for values in (ranks, start, end)
            )
            span = (end - start + WIDTH - 1) // WIDTH
            chosen = (ranks - start) // span
            # The ranks are sorted, so those in the same node are contiguous.
            is_node_start = np.diff(start, prepend=-1) != 0
            first_idx = np.flatnonzero(is_node_start)
            nodes = np.cumsum(is_node_start) - 1
            edges = np.minimum(
                start[first_idx, None] + span[first_idx, None] * branches,
                end[first_idx, None],
            )
            yield TreeLevel(indices, nodes.take(codes), chosen.take(codes), edges)
            start = start + chosen * span
            end = np.minimum(start + span, end)

    def _mass_ahead(self, ranks: np.ndarray) -> np.ndarray:
        return np.interp(ranks, self._ranks, self._mass)


def with_contexts(ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the n-gram matrix: ranks in row 0, and in row ``k`` the rank at lag ``k`` plus 1 (0 before the text)."""
    previous = np.roll(ranks, 1) + 1
    previous[offsets[:-1]] = 0
    return np.stack([ranks, previous, np.where(previous == 0, 0, np.roll(previous, 1))])


def allocate_weights(n_rows: int) -> np.ndarray:
    """Allocate uninitialised :class:`HierarchicalSoftmax` weights, aligned so that each row fits one cache line."""
    buffer = np.empty((len(CONTEXTS) * n_rows + 1) * WIDTH, np.float32)
    offset = -(buffer.ctypes.data // buffer.itemsize) % WIDTH
    return buffer[offset : offset - WIDTH].reshape(len(CONTEXTS), n_rows, WIDTH)


class HierarchicalSoftmax:
    """A hierarchical softmax model whose ``weights`` hold one table for each of ``CONTEXTS``.

    Each table's row count must be a power of two. Tokens are passed as ``ngrams``, the columns of :func:`with_contexts`.
    """

    def __init__(self, tree: VocabularyTree, weights: np.ndarray):
        self.weights = weights
        self._tree = tree

    def gains(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each token's log10 likelihood ratio between this model and the unigram model.

        Duplicate n-grams are scored only once.
        """
        codes, unique_indices = _distinct_columns(ngrams)
        return self._gains(ngrams.take(unique_indices, axis=1)).take(codes)

    def _gains(self, ngrams: np.ndarray) -> np.ndarray:
        gains = np.zeros(ngrams.shape[1])
        ones = np.ones(WIDTH, np.float32)
        table = self.weights.reshape(-1, WIDTH)
        row_offsets = np.arange(0, BATCH_TOKENS * WIDTH, WIDTH)
        for level, priors, batches in self._decisions(ngrams):
            target_logits, normalisers = np.empty((2, len(level.at)), np.float32)
            for batch, rows in batches:
                logits = table.take(rows[0], axis=0)
                for feature_rows in rows[1:]:
                    logits += table.take(feature_rows, axis=0)
                target_logits[batch] = logits.take(
                    row_offsets[: len(logits)] + level.chosen[batch]
                )
                scores = np.exp(logits, out=logits)
                scores *= priors.take(level.nodes[batch], axis=0)
                normalisers[batch] = scores @ ones
            gains[level.at] += target_logits - np.log(normalisers)
        return gains / np.log(10)

    def learn(self, ngrams: np.ndarray, rng: np.random.Generator) -> None:
        """Take one gradient step per batch of tokens and level of the tree.

        If a batch updates the same weight several times, only the last update applies. This doesn't change the
        optimum, and stops a text that repeats one word a thousand times from making the weight overshoot.
        """
        flat_weights = self.weights.reshape(-1)
        labels = np.tile(np.float32([1, 0]), BATCH_TOKENS)
        for level, priors, batches in self._decisions(ngrams):
            cdf = (priors @ np.triu(np.ones((WIDTH, WIDTH), np.float32))).reshape(-1)
            for batch, rows in batches:
                targets = level.chosen[batch]
                negatives = _sample_branches(cdf, level.nodes[batch], rng)
                indices = np.empty((len(rows), 2 * len(targets)), np.intp)
                rows *= WIDTH
                np.add(rows, targets, out=indices[:, 0::2])
                np.add(rows, negatives, out=indices[:, 1::2])
                weights = flat_weights.take(indices)
                gradient = labels[: indices.shape[1]] - 1 / (
                    1 + np.exp(-weights.sum(axis=0))
                )
                gradient[1::2] += gradient[0::2] * (targets == negatives)
                weights += LEARNING_RATE * gradient
                flat_weights[indices.reshape(-1)] = weights.reshape(-1)

    def _decisions(
        self, ngrams: np.ndarray
    ) -> Iterator[tuple[TreeLevel, np.ndarray, Iterator[tuple[slice, np.ndarray]]]]:
        """Yield each level, its unigram branch probabilities, and its token batches with their weight row indices."""
        features = _hash_contexts(ngrams)
        n_rows = self.weights.shape[1]
        table_offsets = n_rows * np.arange(len(CONTEXTS))[:, None]
        shift = np.uint64(65 - n_rows.bit_length())

        def iter_batches(
            depth: int, level: TreeLevel
        ) -> Iterator[tuple[slice, np.ndarray]]:
            multipliers = mix_bits(
                (level.edges[:, 0] << 5 | depth + 1).astype(np.uint64)
            ) | np.uint64(1)
            for start in range(0, len(level.at), BATCH_TOKENS):
                batch = slice(start, start + BATCH_TOKENS)
                hashes = (
                    features[:, batch]
                    if len(level.at) == ngrams.shape[1]
                    else features.take(level.at[batch], axis=1)
                )
                yield batch, (
                    hashes * multipliers.take(level.nodes[batch]) >> shift
                ).view(np.int64) + table_offsets

        for depth, level in enumerate(self._tree.levels(ngrams[0])):
            yield level, self._tree.shares(level.edges), iter_batches(depth, level)


def _distinct_columns(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorise the columns, returning a code for each column and one representative column index for each code."""
    codes = np.zeros(ngrams.shape[1], np.int64)
    bound = 1
    for row in ngrams:
        radix = int(row.max(initial=0)) + 1
        if bound * radix >= 2**63:
            codes, bound = pd.factorize(codes)[0], len(codes)
        codes = codes * radix + row.astype(np.int64)
        bound = bound * radix
    # Bit mixing is bijective, so it keeps values distinct while reducing hash table collisions.
    codes, distinct = pd.factorize(mix_bits(codes.view(np.uint64)))
    unique_indices = np.empty(len(distinct), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def _sample_branches(
    cdf: np.ndarray, nodes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample one branch per node by binary search in ``cdf``, each node's cumulative branch probabilities."""
    samples = rng.random(len(nodes), np.float32)
    indices = nodes * WIDTH
    step = WIDTH
    while step := step // 2:
        indices += (cdf[step - 1 :].take(indices) <= samples) * step
    return indices & WIDTH - 1


def _hash_contexts(ngrams: np.ndarray) -> np.ndarray:
    """Return one row of feature hashes for each of ``CONTEXTS``."""
    features = np.ones((len(CONTEXTS), ngrams.shape[1]), np.uint64)
    for start in range(0, ngrams.shape[1], _CACHED_TOKENS):
        chunk = slice(start, start + _CACHED_TOKENS)
        for i, context in enumerate(CONTEXTS):
            for lag in context:
                features[i, chunk] = mix_bits(
                    features[i, chunk] + ngrams[lag, chunk].astype(np.uint64)
                )
    return features
