"""Score documents for toxicity categories with a classifier chain.

Features are hashed words (lowercased, with surrounding punctuation stripped), word prefixes (which generalize across
inflections), punctuation patterns, and consecutive repeated words. The chain is fitted on a bounded sample of labelled
documents and then scores every document map-side, without a shuffle.

Null or empty text has no features, so its probabilities come from the models' biases. A null label excludes its row
from that category's model only. Labels with a null id or no matching document are ignored. Identical texts are
deduplicated into one training row, positive if any duplicate is, to prevent leakage across folds. With no labels, every
probability is 0.5. Scoring preserves duplicate rows and rows with null ids, and never truncates text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from cardwatch.llm.batches import (
    to_list_array,
    from_list_array,
    hash_texts,
    split_words,
    text_chunks,
)
from cardwatch.llm.chains import (
    FEATURE_BITS,
    ChainLink,
    SparseRows,
    predict_chain_probabilities,
    fit_chain,
)
from cardwatch.llm.corpus import broadcast_if_small, to_valid_utf8
from cardwatch.session import materialize

MAX_TRAINING_ROWS = 12_000
PREFIX_LENGTHS = (5, 7)
PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"
# Feature values are normalized by the square root of text length, so an isolated word in a long text has little weight.
# One occurrence in TYPICAL_WORDS has value 1, and PADDING_WORDS prevents inflated values in very short texts.
TYPICAL_WORDS = 300
PADDING_WORDS = 100
_REPETITION_FEATURE = 0


@dataclass(frozen=True)
class ToxicityModel:
    categories: tuple[str, ...]
    chain: tuple[ChainLink, ...]


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    n_folds: int = 4,
) -> ToxicityModel:
    """Fit a classifier chain over ``categories``, the binary columns of ``labels``, in the given order.

    Training uses at most ``max_rows`` labelled documents, sampled by a hash of ``doc_id``.
    """
    label_cols = [f"label{index}" for index in range(len(categories))]
    label_aggs = [
        F.max(col(category).cast("double")).alias(name)
        for category, name in zip(categories, label_cols)
    ]
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(*label_aggs)
        .dropna(subset="doc_id")
        .dropna("all", subset=label_cols)
    )
    sample = materialize(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows), "labels"
    )
    texts = docs.select("doc_id", to_valid_utf8()).join(
        broadcast_if_small(sample), "doc_id"
    )

    def add_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            offsets, features, values = extract_text_features(chunk["text"])
            labelled = chunk.drop_columns("text").append_column(
                "features", to_list_array(offsets, features)
            )
            yield labelled.append_column("values", to_list_array(offsets, values))

    schema = f"digest long, {' double, '.join(label_cols)} double, features array<int>, values array<float>"
    featurized = texts.select(
        xxhash64("text").alias("digest"), *label_cols, "text"
    ).mapInArrow(add_features, schema)
    dedup_aggs = [
        *(f"max({name}) AS {name}" for name in label_cols),
        "first(features) AS features",
        "first(values) AS values",
    ]
    train_set = (
        featurized.groupBy("digest")
        .agg(*map(expr, dedup_aggs))
        .toArrow()
        .sort_by("digest")
    )

    offsets, features = from_list_array(train_set["features"].combine_chunks())
    matrix = SparseRows(
        offsets, features, from_list_array(train_set["values"].combine_chunks())[1]
    )
    targets = np.column_stack([train_set[name].to_numpy() for name in label_cols])
    return ToxicityModel(
        tuple(categories),
        tuple(fit_chain(matrix, targets, train_set["digest"].to_numpy() % n_folds)),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``p_<category>`` probability column for each category."""
    prob_cols = [f"p_{category}" for category in model.categories]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_mask = np.zeros(2**FEATURE_BITS, bool)
        feature_mask[np.concatenate([link.features for link in model.chain])] = True
        for chunk in text_chunks(batches):
            probabilities = predict_chain_probabilities(
                model.chain, extract_text_features(chunk["text"], feature_mask)
            )
            yield pa.record_batch(
                [chunk["doc_id"], *probabilities.T], ["doc_id", *prob_cols]
            )

    fields = [
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}",
        *(f"`{name}` double" for name in prob_cols),
    ]
    return docs.select("doc_id", to_valid_utf8()).mapInArrow(
        score_batches, ", ".join(fields)
    )


def extract_text_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> SparseRows:
    """Return one sparse feature row per text, computing only the hashed features in ``feature_mask`` if given."""
    words = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, PUNCTUATION))
    punctuated = pc.if_else(pc.utf8_is_alnum(words.distinct), "", words.distinct)
    derived_forms = [
        pc.utf8_slice_codeunits(normalized, 0, length) for length in PREFIX_LENGTHS
    ]
    derived_forms.append(pc.replace_substring_regex(punctuated, r"[\pL\pN]+", " "))
    encoded = map(pc.dictionary_encode, derived_forms)
    hashes = [
        hash_texts(normalized),
        *(hash_texts(form.dictionary)[form.indices.to_numpy()] for form in encoded),
    ]

    row_keys = words.owners << FEATURE_BITS
    keys = [
        row_keys[1:][
            (words.codes[1:] == words.codes[:-1]) & (row_keys[1:] == row_keys[:-1])
        ]
        | _REPETITION_FEATURE
    ]
    for feature_type, form_hashes in enumerate(hashes):
        features = (
            (form_hashes + np.uint64(feature_type)) % np.uint64(2**FEATURE_BITS)
        ).astype(np.int64)
        selected = (
            slice(None)
            if feature_mask is None
            else np.flatnonzero(feature_mask[features].take(words.codes))
        )
        keys.append(row_keys[selected] | features.take(words.codes[selected]))
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)

    scales = np.sqrt(
        (TYPICAL_WORDS + PADDING_WORDS) / (np.diff(words.offsets) + PADDING_WORDS)
    )
    values = (1 + np.log(counts)) * scales[unique_keys >> FEATURE_BITS]
    offsets = np.searchsorted(unique_keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return SparseRows(
        offsets,
        (unique_keys % 2**FEATURE_BITS).astype(np.int32),
        values.astype(np.float32),
    )
