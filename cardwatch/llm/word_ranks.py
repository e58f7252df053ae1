"""Rank all tokens in a corpus by frequency and encode texts as sequences of ranks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, posexplode

from cardwatch.llm.batches import to_list_array, lengths_to_offsets, text_chunks
from cardwatch.llm.maxent import VocabularyTree, tokenise
from cardwatch.llm.totals import with_exclusive_prefix_sums
from cardwatch.operators.joins import skew_join
from cardwatch.session import materialize, materialize_result

COUNT_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class Vocabulary:
    """A frequency-ranked vocabulary.

    ``counts`` holds every ``token`` with its ``count`` and ``rank``. ``lexicon`` lists the top tokens in rank order.
    """

    counts: DataFrame
    n_tokens: int
    lexicon: pd.Index
    tree: VocabularyTree

    @classmethod
    def count(cls, docs: DataFrame, lexicon_size: int) -> Vocabulary:
        def rank_tokens() -> DataFrame:
            partial_counts = docs.select("text").mapInArrow(
                _count_tokens, "token long, count long"
            )
            totals = materialize(
                partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
                "token-counts",
            )
            with_sort_key = totals.withColumn("rarity", -col("count"))
            return with_exclusive_prefix_sums(
                with_sort_key, [], ["rarity", "token"], {"rank": "1"}
            ).drop("rarity")

        counts = materialize_result(docs.sparkSession, rank_tokens, "token-ranks")
        histogram = (
            counts.groupBy("count")
            .agg(F.count("*").alias("n_words"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        freqs = histogram["count"].to_numpy()
        n_words = histogram["n_words"].to_numpy()
        frequent = counts.where(col("rank") < lexicon_size).toArrow().sort_by("rank")
        return cls(
            counts,
            int(freqs @ n_words),
            pd.Index(frequent["token"].to_numpy()),
            VocabularyTree(freqs, n_words),
        )

    @property
    def rank_type(self) -> np.dtype:
        """An integer dtype wide enough for any rank and for the index of a text within its chunk."""
        return np.promote_types(np.uint32, np.min_scalar_type(self.tree.unknown + 1))

    def ranked_chunks(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``chunk`` of texts, with the packed ``ranks`` of its tokens.

        ``doc_id``, ``n_tokens``, ``n_known`` and ``log_counts`` (the sum of log10(count + 1)) have one entry per text.
        """
        lexicon = self.lexicon
        tree = self.tree
        rank_type = self.rank_type
        doc_fields = f"doc_id array<{docs.schema['doc_id'].dataType.simpleString()}>, n_tokens array<long>"

        def index_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                tokens = tokenise(chunk["text"])
                indices = lexicon.get_indexer(tokens.distinct)
                rare = np.flatnonzero(indices < 0)
                indices[rare] = len(lexicon) + np.arange(len(rare))
                list_cols = _to_single_row(
                    doc_id=chunk["doc_id"],
                    n_tokens=np.diff(tokens.offsets),
                    rare=tokens.distinct[rare],
                )
                yield pa.record_batch(
                    {
                        **list_cols,
                        "places": [
                            indices.astype(np.uint32).take(tokens.codes).tobytes()
                        ],
                    }
                )

        def resolve_ranks(chunk: pa.Table, rare_ranks: pa.Table) -> pa.Table:
            ranks = np.append(
                np.arange(len(lexicon)), np.full(len(chunk["rare"][0]), tree.unknown)
            )
            ranks[len(lexicon) + rare_ranks["place"].to_numpy()] = rare_ranks[
                "rank"
            ].to_numpy()
            indices = np.frombuffer(chunk["places"][0].as_buffer(), np.uint32)
            counts = tree.counts(ranks)
            starts = lengths_to_offsets(chunk["n_tokens"][0].values.to_numpy())[:-1]
            doc_stats = _to_single_row(
                n_known=np.add.reduceat(
                    (counts > 0).take(indices), starts, dtype=np.int64
                ),
                log_counts=np.add.reduceat(
                    np.log10(counts + 1.0).take(indices), starts
                ),
            )
            passthrough = {
                name: chunk[name] for name in ("chunk", "doc_id", "n_tokens")
            }
            return pa.table(
                {
                    **passthrough,
                    **doc_stats,
                    "ranks": [ranks.astype(rank_type).take(indices).tobytes()],
                }
            )

        def encode_chunks() -> DataFrame:
            indexed = docs.select("doc_id", "text").mapInArrow(
                index_tokens, f"{doc_fields}, rare array<long>, places binary"
            )
            chunks = materialize(
                indexed.withColumn("chunk", monotonically_increasing_id()), "chunks"
            )
            rare_tokens = chunks.select(
                col("chunk").alias("asker"), posexplode("rare").alias("place", "token")
            )
            rare_ranks = skew_join(rare_tokens, self.counts, "token", "inner").select(
                "asker", "place", "rank"
            )
            schema = f"chunk long, {doc_fields}, n_known array<long>, log_counts array<double>, ranks binary"
            return (
                chunks.groupBy("chunk")
                .cogroup(rare_ranks.groupBy("asker"))
                .applyInArrow(resolve_ranks, schema)
            )

        return materialize_result(docs.sparkSession, encode_chunks, "ranked-chunks")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, COUNT_CHUNK_BYTES):
        tokens = tokenise(chunk["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _to_single_row(**columns: np.ndarray | pa.Array) -> dict[str, pa.ListArray]:
    return {
        name: to_list_array(np.array([0, len(values)]), values)
        for name, values in columns.items()
    }
