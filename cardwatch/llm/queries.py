"""Queries that run each operator with production parameters on a folder of Parquet tables and return compact results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    get,
    lit,
    sha2,
    size,
    transform,
)

from cardwatch.llm import (
    bpe,
    chats,
    embeddings,
    jaccard,
    language_model,
    mixing,
    pii,
    quality,
    sharding,
    toxicity,
)

SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count (``taken``) and positions, with round-robin source weights 5, 2, 1."""
    sizes = mixing.compute_document_sizes(read_table(spark, folder))
    plan = mixing.plan_mix(sizes, mixing.assign_schedules_round_robin(sizes))
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "key").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "positions",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, its ``kept`` flag, and the signals that are ``outliers`` in its group."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.evaluate_quality(read_table(spark, folder)).select(
        "doc_id", *metric_columns, "base_failed", "kept", "outliers"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return bpe.round_trip(read_table(spark, folder), bpe.Vocabulary.load()).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the six sevenths that are not ``held_out``."""
    docs = read_table(spark, folder)
    held_out = expr("crc32(binary(string(doc_id))) % 7 <=> 2")
    model = language_model.train(docs.where(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def reply_ordered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as a chat in reply order, with quoted text removed."""
    return chats.format_chats(
        chats.thread_messages(read_table(spark, folder, "conversations"))
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at Jaccard similarity 0.8 on five-word shingles."""
    return jaccard.cluster_near_duplicates(read_table(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``toxic`` flag and the classifier chain's probabilities for the two labels."""
    docs = read_table(spark, folder)
    labels = read_table(spark, folder, "labels").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    scores = toxicity.score(docs, toxicity.train(docs, labels, ["junk", "toxic"]))
    return scores.selectExpr("doc_id", "p_toxic > 0.5 AS toxic", "p_toxic", "p_junk")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's connected component and edge count, at cosine similarity 0.93 within its label."""
    return embeddings.near_duplicates(read_table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, plus the ``spans`` of all detected PII."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: span["plain"])
    return pii.detect_pii(read_table(spark, folder)).select(
        "doc_id",
        *map(count_spans, pii.KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def minimax_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in one of eight byte-balanced shards, co-locating identical texts."""
    return sharding.assign_shards(read_table(spark, folder), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "offset",
    )
