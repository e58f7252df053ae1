from collections import Counter

import numpy as np
import pyarrow as pa

from cardwatch.llm import chains, toxicity
from tests.llm.support import generate_text, table

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def get_true_labels(doc_id: int) -> tuple:
    return (
        int(doc_id % 5 == 0),
        int(doc_id % 7 == 0),
        int(doc_id % 5 == 0 or doc_id % 7 == 0),
    )


def text(doc_id: int) -> str:
    """Generate a document with placeholder words for insults and threats."""
    insult, threat, _ = get_true_labels(doc_id)
    return (
        generate_text(doc_id, 30)
        + f" Blorgish{'aeiou'[doc_id % 3]}!" * insult
        + " zapzap you" * threat
    )


def test_classifies_held_out_documents_in_every_category(spark):
    edge_cases = [
        (1000, None),
        (1001, ""),
        (1002, generate_text(0, 50_000)),
        (None, "no id"),
        (1, text(1)),
    ]
    rows = [*((doc_id, text(doc_id)) for doc_id in range(600)), *edge_cases]
    labels = [(doc_id, *get_true_labels(doc_id)) for doc_id in range(400)]
    labels += [(1000, 0, None, 0), (1001,), (None, 1, 1, 1), (5000, 1, 1, 1)]
    docs_df = table(spark, rows)
    model = toxicity.train(
        docs_df, table(spark, labels, LABELS_SCHEMA), CATEGORIES, max_rows=350
    )
    predictions = Counter(
        (row.doc_id, *(int(p > 0.5) for p in row[1:]))
        for row in toxicity.score(docs_df, model).collect()
    )
    assert predictions == Counter(
        (doc_id, *(get_true_labels(doc_id) if doc_id in range(600) else (0, 0, 0)))
        for doc_id, _ in rows
    )


def test_classifier_chain_trains_on_out_of_fold_predictions():
    """Each marker token occurs in five rows. The second category duplicates the first but is labeled in only one of the five."""
    row_ids = np.arange(600)
    first_labels = (row_ids // 5 % 6 == 0).astype(float)
    labels = np.column_stack(
        [first_labels, np.where(row_ids % 5 == 0, first_labels, np.nan)]
    )
    features = toxicity.extract_text_features(
        pa.array([f"{row_id // 5}x" for row_id in row_ids])
    )

    shared_marker_chain = chains.fit_chain(features, labels, folds=row_ids % 5)
    assert len(shared_marker_chain[1].features) == 0
    assert (
        (chains.predict_chain_probabilities(shared_marker_chain, features)[:, 1] > 0.5)
        == first_labels
    ).all()

    disjoint_marker_chain = chains.fit_chain(features, labels, folds=row_ids // 30 % 5)
    assert (
        chains.predict_chain_probabilities(disjoint_marker_chain, features)[:, 1] < 0.5
    ).all()


def test_handles_empty_input(spark):
    empty_model = toxicity.train(
        table(spark, []), table(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert toxicity.score(table(spark, []), empty_model).collect() == []
    assert toxicity.score(table(spark, [(1, None)]), empty_model).collect() == [
        (1, 0.5, 0.5, 0.5)
    ]
