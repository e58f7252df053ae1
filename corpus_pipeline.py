"""Convert raw documents to token ids in training order.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns. See each
operator's docstring for how it handles nulls, empty text and duplicate rows.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cardwatch.llm import bpe, jaccard, mixing, pii, quality
from cardwatch.llm.queries import read_table
from cardwatch.session import build_session, materialize_result, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers for their source."""
    return quality.filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return jaccard.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return docs.withColumn("text", pii.mask_pii("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights of 5, 2 and 1, assigned round-robin, and sort them into training order."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.apply_mix_plan(
        docs, mixing.plan_mix(sizes, mixing.assign_schedules_round_robin(sizes))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``position`` in training order, ``n_tokens`` and ``token_ids``."""
    return bpe.encode(
        mixing.with_stored_positions(docs),
        bpe.Vocabulary.load(),
        keep=["doc_id", "position"],
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids as Parquet"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with scratch_tables(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
