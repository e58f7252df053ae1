"""Tests for corrections, compaction and the masked export. All secrets are fake test values."""

import hmac
from collections import Counter
from unittest.mock import patch

import pytest

from cardwatch import schemas
from cardwatch.plans.compaction import CompactionMismatchError, compact_fact_days
from cardwatch.plans.corrections import REJECTED_CORRECTIONS, reload_corrected_lines
from cardwatch.plans.export import MASKED_COLUMNS, export_masked_warehouse
from cardwatch.plans.reports import fraud_report
from cardwatch.sources.warehouse import Draft
from tests.support.compare import to_multiset, run_duckdb_query
from tests.support.rows import (
    TODAY,
    TOMORROW,
    YESTERDAY,
    make_table_df,
    make_transaction,
)

FACTS = schemas.FACT_TRANSACTIONS
SECONDS_PER_DAY = 86400


def test_corrections_are_idempotent_and_resolved_lines_are_final(spark, warehouse):
    with warehouse.update() as draft:
        draft.append(FACTS, make_table_df(spark, FACTS, [make_transaction("stored")]))
        quarantined_rows = [("transac", line_no, "?", "amt") for line_no in range(6)]
        draft.append(
            schemas.QUARANTINE,
            make_table_df(spark, schemas.QUARANTINE, quarantined_rows),
        )

    def apply_corrections(*corrections: tuple) -> dict:
        rows = [
            (correction_id, TOMORROW, "transac", line_no, text)
            for correction_id, line_no, text in corrections
        ]
        result_df = reload_corrected_lines(
            make_table_df(spark, schemas.CORRECTED_LINES, rows), warehouse
        )
        return {
            row.line_no: (row.status, row.correction_id) for row in result_df.collect()
        }

    corrections = [
        (1, 0, None),
        (1, 0, None),
        (2, 0, "a;;;;;;"),
        (3, 0, "b;;;;;;"),
        (4, 1, "a;;;;;;"),
        (5, 2, "stored;;;;;;"),
    ]
    corrections += [(6, 3, ""), (7, 4, "c;;x;;;;"), (8, 99, "d;;;;;;")]
    expected = [
        ("loaded", 2),
        ("duplicate", 4),
        ("duplicate", 5),
        ("invalid", None),
        ("invalid", None),
        ("open", None),
    ]
    assert (
        apply_corrections(*corrections)
        == apply_corrections(*corrections)
        == dict(enumerate(expected))
    )
    assert apply_corrections((9, 0, "e;;;;;;"), (10, 3, "f;;;;;;")) == dict(
        enumerate(expected)
    ) | {3: ("loaded", 10)}

    assert to_multiset(warehouse.read(FACTS), "trans_id") == {
        "stored": 1,
        "a": 1,
        "f": 1,
    }
    assert to_multiset(warehouse.read(schemas.QUARANTINE), "line", "reason") == {
        ("?", "amt"): 6
    }
    expected_reasons = [
        (1, "trans_id"),
        (6, "field_count"),
        (7, "amt"),
        (8, "unmatched"),
    ]
    assert to_multiset(
        warehouse.read(REJECTED_CORRECTIONS), "correction_id", "reason"
    ) == Counter(expected_reasons)


@pytest.fixture
def loads(spark, warehouse):
    """Append two batches with rows for today, tomorrow and a null date. Only the first has a row for yesterday."""
    batches = [
        [
            make_transaction("1", offset, loaded=load_date)
            for offset in (0, 0, SECONDS_PER_DAY, None)
        ]
        for load_date in (TODAY, TOMORROW)
    ]
    batches[0].append(make_transaction("2", -SECONDS_PER_DAY))
    with warehouse.update() as draft:
        for batch in batches:
            draft.append(FACTS, make_table_df(spark, FACTS, batch))
    return Counter(batches[0] + batches[1])


def test_compaction_rewrites_only_past_multi_batch_partitions_and_is_idempotent(
    warehouse, loads
):
    initial_snapshot = warehouse.current()
    partition_stats = to_multiset(
        compact_fact_days(warehouse, TOMORROW),
        "day",
        "compacted",
        "files_before",
        "files_after",
    )
    assert set(partition_stats) == {
        (YESTERDAY, False, 1, 1),
        (TODAY, True, 2, 1),
        (TOMORROW, False, 2, 2),
        (None, False, 2, 2),
    }
    assert (
        to_multiset(warehouse.read(FACTS))
        == to_multiset(initial_snapshot.transactions)
        == loads
    )
    replaced_paths = [
        f"{warehouse.root}/{FACTS.name}/{folder}"
        for folder in initial_snapshot.folders(FACTS, [TODAY])
    ]
    assert warehouse.unused_folders(keep_versions=1) == replaced_paths

    assert compact_fact_days(warehouse, TOMORROW).where("compacted").isEmpty()
    assert warehouse.current().version == initial_snapshot.version + 1


def test_compaction_with_data_loss_is_not_published(warehouse, loads):
    def write_with_data_loss(
        draft, table, df, folder, original_write=Draft._write_periods
    ):
        return original_write(draft, table, df.distinct(), folder)

    with patch.object(Draft, "_write_periods", write_with_data_loss), pytest.raises(
        CompactionMismatchError
    ):
        compact_fact_days(warehouse, TOMORROW)
    assert to_multiset(warehouse.read(FACTS)) == loads


@pytest.mark.parametrize("secret", ["sécret", "longer than a block " * 4])
def test_masked_export_contains_hmac_tokens_and_preserves_fraud_hits(
    spark, messy_folder, warehouse, secret
):
    expected_tokens = Counter(
        (
            table.name,
            column,
            (
                None
                if value is None
                else hmac.digest(secret.encode(), value.encode(), "sha256").hex()
            ),
        )
        for table in schemas.FACTS_AND_DIMENSIONS
        for column in MASKED_COLUMNS.intersection(table.columns)
        for (value,) in run_duckdb_query(
            messy_folder, f"SELECT {column} FROM {table.name}"
        )
    )
    exported_df = export_masked_warehouse(spark, messy_folder, warehouse.root, secret)
    assert {
        row[:3]: row.stored_rows for row in exported_df.collect()
    } == expected_tokens
    assert set(to_multiset(warehouse.current().clients, "date_of_birth")) == {None}
    unmasked_df = fraud_report(spark, messy_folder)
    masked_df = fraud_report(spark, warehouse.root)
    assert to_multiset(unmasked_df, "event_dt", "event_type") == to_multiset(
        masked_df, "event_dt", "event_type"
    )
