"""End-to-end tests of the corpus pipeline stages. The email address is fake."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from cardwatch.llm import bpe, mixing
from cardwatch.session import materialize, session_settings
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, table, split_words

DOCUMENTS_SCHEMA = f"{DOCUMENT_SCHEMA}, n_chars long"
CLEAN_ROWS = [
    *[(doc_id, generate_text(doc_id), "en", "abc"[doc_id % 3]) for doc_id in range(60)],
    (60, f"{generate_text(60)} jo [at] example.org", None, "a"),
    (61, generate_text(61, 2000), "en", "a"),
    (None, generate_text(62), "en", "a"),
    *[(63, generate_text(63), "en", None)] * 2,
]
DUPLICATE_ROWS = [
    (100, generate_text(1), "en", "a"),
    (101, f"{generate_text(2)} more", "en", "a"),
]
LOW_QUALITY_ROWS = [
    (200, None),
    (201, ""),
    (202, generate_text(202).replace(" ", " | "), "en", "a"),
]


@pytest.fixture(scope="module")
def results(spark):
    docs_df = table(
        spark, CLEAN_ROWS + DUPLICATE_ROWS + LOW_QUALITY_ROWS, DOCUMENTS_SCHEMA
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        # Disable coalescing for the mix so that it writes multiple files, which tests ordering across files.
        with session_settings(
            spark,
            {
                "spark.sql.adaptive.coalescePartitions.enabled": str(
                    name != "source_mix"
                )
            },
        ):
            docs_df = outputs[name] = materialize(stage(spark, docs_df, ""), name)
    return outputs


def test_filters_drop_only_low_quality_and_duplicate_rows_and_preserve_schema(
    spark, results
):
    assert Counter(results["quality_rules"].collect()) == Counter(
        table(spark, CLEAN_ROWS + DUPLICATE_ROWS, DOCUMENTS_SCHEMA).collect()
    )
    assert Counter(results["near_duplicates"].collect()) == Counter(
        table(spark, CLEAN_ROWS, DOCUMENTS_SCHEMA).collect()
    )
    assert results["source_mix"].dtypes == table(spark, [], DOCUMENTS_SCHEMA).dtypes


def test_masks_only_email_address(results):
    expected_texts = [
        text.replace("jo [at] example.org", "[EMAIL]") for _, text, *_ in CLEAN_ROWS
    ]
    masked_rows = results["personal_data"].select("text", "n_chars").collect()
    assert Counter(masked_rows) == Counter((text, len(text)) for text in expected_texts)


def test_encoding_preserves_mix_order_and_round_trips(results):
    sizes_df = mixing.compute_document_sizes(results["personal_data"])
    plan = mixing.plan_mix(
        sizes_df, mixing.assign_schedules_round_robin(sizes_df)
    ).collect()
    expected_order = sorted(
        (position, row.key, row.doc_id)
        for row in plan
        for position in row.positions * row.copies
    )
    encoded_df = results["bpe_encoding"]
    assert len(results["source_mix"].inputFiles()) > 1
    assert sorted(encoded_df.select("position", "doc_id").collect()) == list(
        enumerate(doc_id for *_, doc_id in expected_order)
    )

    decoded_rows = (
        bpe.decode(encoded_df, bpe.Vocabulary.load())
        .selectExpr("doc_id", "string(decoded)")
        .collect()
    )
    assert Counter(decoded_rows) == Counter(
        results["source_mix"].select("doc_id", "text").collect()
    )
    total_words = sum(len(split_words(text)) for _, text in decoded_rows)
    assert total_words == pytest.approx(
        sum(len(split_words(row[1])) for row in CLEAN_ROWS), abs=1200
    )


def test_all_stages_handle_invalid_utf8(spark, tmp_path):
    # Deliberately append an invalid UTF-8 byte.
    corrupt_df = table(spark, CLEAN_ROWS[:1], DOCUMENTS_SCHEMA).withColumn(
        "text", expr("text || string(X'FF')")
    )
    corrupt_df.write.parquet(f"{tmp_path}/documents.parquet")
    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)), bpe.Vocabulary.load()
    )
    assert decoded_df.collect() == [(0, f"{generate_text(0)}�".encode())]


def test_handles_empty_input(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert corpus_pipeline.encode_tokens(spark, table(spark, [(1,)]), "").collect() == [
        (1, None, 0, [])
    ]
