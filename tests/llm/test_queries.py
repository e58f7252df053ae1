"""Tests of the corpus queries against the sample tables."""

import hashlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from cardwatch.llm import queries, sql

REFERENCE_SQL = {
    queries.curriculum_mix: sql.SOURCE_TARGETS,
    queries.quality_verdicts: sql.QUALITY_MEASURES,
    queries.language_model_scores: sql.UNIGRAM_SCORES,
}


@pytest.fixture(scope="module")
def texts(sample_folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_folder, query):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{sample_folder}/documents.parquet'"
        )
        expected = conn.execute(REFERENCE_SQL[query]).fetchall()
        actual = (
            query(spark, sample_folder)
            .select([column[0] for column in conn.description])
            .collect()
        )
    assert sorted(map(tuple, actual)) == [
        pytest.approx(row, rel=1e-9) for row in sorted(expected)
    ]


def test_bpe_round_trip_is_lossless(spark, sample_folder, texts):
    actual = {
        row.doc_id: row.decoded_sha256
        for row in queries.bpe_round_trip(spark, sample_folder).collect()
    }
    assert actual == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }


def test_pii_spans_locate_email_addresses(spark, sample_folder, texts):
    for row in queries.personal_data(spark, sample_folder).collect():
        spans = [
            span.split(":") for span in row.spans.split(",") if span.startswith("email")
        ]
        emails = [texts[row.doc_id][int(start) : int(end)] for _, start, end in spans]
        assert row.n_email == "".join(emails).count("@") == texts[row.doc_id].count("@")
        assert row.spans or row.base_sha256 == hashlib.sha256(b"").hexdigest()


def test_all_eight_shards_are_used(spark, sample_folder, texts):
    rows = queries.minimax_shards(spark, sample_folder).collect()
    assert Counter(row.doc_id for row in rows) == Counter(texts.keys())
    assert {row.shard for row in rows} == set(range(queries.SHARDS))
