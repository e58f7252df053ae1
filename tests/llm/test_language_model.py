import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardwatch.llm import language_model, maxent
from tests.llm.support import generate_text, table, split_words
from tests.support.metrics import costs

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_markov_text(seed, n_steps=200) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, states = random.Random(seed), [0]
    for _ in range(n_steps):
        states.append((states[-1] * 2 + rng.randrange(2)) % 61)
    return " ".join(f"w{state}" for state in states)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, "W1 É é\tw1 w2 "),
    (902, "W1 É é\tw1 w2 "),
    (None, "end of text"),
]
TRAINING_ROWS = [
    *[(i, generate_markov_text(i)) for i in range(300)],
    (800, generate_markov_text(800, 50_000)),
    *EDGE_CASE_ROWS,
]


def tokens(text) -> list:
    return [*split_words((text or "").translate(ASCII_LOWERCASE_TABLE)), None]


@pytest.fixture(scope="module")
def model(spark):
    return language_model.train(
        table(spark, TRAINING_ROWS).repartition(2), table_bits=14, lexicon_size=50
    )


def test_counts_and_base_scores_are_exact_when_vocabulary_exceeds_lexicon(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    texts = dict(rows := [*TRAINING_ROWS, (903, "never seen w5")])
    scored = language_model.score(table(spark, rows), model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        token_counts = [counts[token] for token in tokens(texts[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        expected = sum(
            math.log10((count + 1) / (model.n_tokens + len(counts) + 1))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(expected, rel=1e-10)
        assert -math.inf < row.score < 0


def test_holdout_text_scores_above_baseline_and_shuffled_text_below(spark, model):
    text = generate_markov_text("held out")
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 201))
    original_row, shuffled_row = sorted(
        language_model.score(
            table(spark, [(0, text), (1, shuffled_text)]), model
        ).collect()
    )
    assert original_row.score > 0.6 * original_row.base_score
    assert shuffled_row.score < shuffled_row.base_score


@pytest.mark.parametrize("n_words", [3, 401, 30_000])
def test_conditional_probabilities_sum_to_one(n_words):
    counts = np.arange(n_words, 0, -1)
    weights = (
        np.random.default_rng(0)
        .normal(size=(len(maxent.CONTEXTS), 256, maxent.WIDTH))
        .astype(np.float32)
    )
    softmax = maxent.HierarchicalSoftmax(
        maxent.VocabularyTree(counts, np.ones_like(counts)), weights
    )
    ngrams = np.array([(rank, 3, 2) for rank in range(n_words + 1)]).T
    base_probs = (np.append(counts, 0) + 1) / (counts.sum() + len(counts) + 1)
    assert base_probs @ 10 ** softmax.gains(ngrams) == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("n_words", [500, 2**23])
def test_ngrams_are_deduplicated_before_tree_traversal(monkeypatch, n_words):
    rng = np.random.default_rng(0)
    tree = maxent.VocabularyTree(np.array([2]), np.array([n_words]))
    softmax = maxent.HierarchicalSoftmax(
        tree,
        rng.normal(size=(len(maxent.CONTEXTS), 256, maxent.WIDTH)).astype(np.float32),
    )
    ngrams = np.array([0, 1, n_words], np.uint32)[np.indices((3, 3, 3)).reshape(3, -1)]
    unbatched_gains = np.concatenate(
        [softmax.gains(ngram[:, None]) for ngram in ngrams.T]
    )
    indices = rng.integers(27, size=5000)
    batch_sizes = []
    original_levels = tree.levels
    monkeypatch.setattr(
        tree,
        "levels",
        lambda ranks: batch_sizes.append(len(ranks)) or original_levels(ranks),
    )
    assert softmax.gains(ngrams[:, indices]) == pytest.approx(
        unbatched_gains[indices], abs=1e-5
    )
    assert batch_sizes == [27]


def test_context_distinguishes_thousands_of_equally_rare_words(spark):
    pairs = [f"a{i} b{i}" for i in range(3000)]
    rows = [
        (seed, " ".join(random.Random(seed).sample(pairs, len(pairs))))
        for seed in range(30)
    ]
    trained_model = language_model.train(table(spark, rows), lexicon_size=1000)
    weights = np.zeros(
        (len(maxent.CONTEXTS), trained_model.grid.shard_rows, maxent.WIDTH), np.float32
    )
    for block, data in trained_model.weights.collect():
        weights.reshape(-1, language_model.BLOCK_ROWS * maxent.WIDTH)[block] = (
            np.frombuffer(data, np.float16)
        )
    ranks = dict(trained_model.vocabulary.counts.select("token", "rank").collect())
    tokenised = maxent.tokenise(pa.array(pairs))
    ngrams = maxent.with_contexts(
        np.array([ranks[token] for token in tokenised.distinct])[tokenised.codes],
        tokenised.offsets,
    )[:, 1::3]
    softmax = maxent.HierarchicalSoftmax(trained_model.vocabulary.tree, weights)
    correct_gains = softmax.gains(ngrams)
    mismatched_gains = softmax.gains(np.vstack([np.roll(ngrams[0], -1), ngrams[1:]]))
    assert (correct_gains > mismatched_gains).mean() > 0.99
    assert (correct_gains > mismatched_gains + 1).mean() > 0.95


def test_weight_table_grows_with_corpus_size(spark, model):
    larger_model = language_model.train(
        table(spark, [(i, generate_text(i, 3000)) for i in range(100)]), table_bits=14
    )
    assert (
        larger_model.weights.count() * language_model.BLOCK_ROWS
        == larger_model.grid.n_rows
        > model.grid.n_rows
    )
    assert (
        larger_model.grid.stripes**2 * 2**14 * language_model.CONTEXTS_PER_ROW
        >= larger_model.n_tokens
    )
    assert (
        larger_model.grid.stripes * 2**14 * language_model.CONTEXTS_PER_ROW
        >= larger_model.n_distinct
    )


def test_scores_are_unchanged_when_tile_is_split_across_tasks(
    spark, model, monkeypatch
):
    docs_df = table(spark, [(i, generate_markov_text(i)) for i in range(20)])
    expected_scores = [
        row.score for row in sorted(language_model.score(docs_df, model).collect())
    ]
    monkeypatch.setattr(language_model, "TASK_TOKENS", 500)
    actual_scores = [
        row.score
        for row in sorted(language_model.score(docs_df.repartition(3), model).collect())
    ]
    assert actual_scores == pytest.approx(expected_scores, rel=1e-5)


def test_scoring_does_not_shuffle_weights(spark, model):
    with costs(spark) as metrics:
        assert (
            len(
                language_model.score(
                    table(spark, [(0, generate_markov_text(0))]), model
                ).collect()
            )
            == 1
        )
    assert metrics.shuffled_bytes < 30_000


def test_model_is_independent_of_batches_per_task(spark, model, monkeypatch):
    docs_df = table(spark, [(i, generate_markov_text(i)) for i in range(20)])
    expected_scores = [
        row.score for row in sorted(language_model.score(docs_df, model).collect())
    ]
    monkeypatch.setattr(language_model, "LOTS_PER_TASK", 1)
    retrained_model = language_model.train(
        table(spark, TRAINING_ROWS).repartition(2), table_bits=14, lexicon_size=50
    )
    assert [
        row.score
        for row in sorted(language_model.score(docs_df, retrained_model).collect())
    ] == pytest.approx(expected_scores, 1e-3)


def test_handles_empty_input(spark):
    empty_model = language_model.train(table(spark, []), table_bits=8, passes=1)
    assert language_model.score(table(spark, []), empty_model).collect() == []
    assert language_model.score(table(spark, [(1, "a b")]), empty_model).collect() == [
        (1, 3, 0, 0, 0)
    ]
