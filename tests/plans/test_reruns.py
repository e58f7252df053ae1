"""Tests for the warehouse output of batch jobs and their idempotency on reruns."""

from collections import Counter
from datetime import date

import pytest

from cardwatch import schemas
from cardwatch.defaults import RECENT_LOAD_DATES
from cardwatch.plans import (
    dimensions,
    facts,
    incremental,
    reports,
    sql,
    staging,
    terminals,
)
from cardwatch.sources.drops import open_landing_source
from cardwatch.sources.tables import ParquetExtracts
from tests.support.compare import assert_matches_sql, to_multiset, run_duckdb_query
from tests.support.rows import (
    TERMINALS,
    make_table_df,
    make_cardholder_dimensions,
    make_transaction,
    write_tables,
)


@pytest.fixture
def run(spark, messy_folder, warehouse):
    return lambda job, **options: job(spark, messy_folder, warehouse.root, **options)


def test_staging_overwrites_staging_and_quarantine_tables(run, warehouse, messy_folder):
    run(staging.stage_source_tables)
    assert_matches_sql(
        run(staging.stage_source_tables), messy_folder, sql.STAGED_SOURCE_TABLES
    )
    assert to_multiset(
        warehouse.read(schemas.CLIENTS.quarantine), "length(client_id)", "reason"
    ) == {(101, "too_long"): 1}


@pytest.mark.parametrize(
    "job",
    [
        staging.quarantine_transaction_lines,
        staging.quarantine_workbook_rows,
        staging.stage_terminal_workbooks,
        dimensions.merge_terminals,
        facts.append_transactions_once,
    ],
)
def test_rerun_leaves_quarantine_unchanged(run, warehouse, job):
    run(job)
    first_run_rows = to_multiset(warehouse.read(schemas.QUARANTINE))
    run(job)
    assert (
        first_run_rows
        and to_multiset(warehouse.read(schemas.QUARANTINE)) == first_run_rows
    )


def test_second_extract_from_saved_watermarks_is_empty(run, warehouse):
    new_watermarks = set(
        to_multiset(
            run(incremental.incremental_source_extract), "table_name", "new_mark"
        )
    )
    assert run(incremental.incremental_source_extract).isEmpty()
    saved_watermarks_df = warehouse.read(schemas.LOAD_WATERMARKS).where(
        "table_name LIKE 'src%'"
    )
    assert to_multiset(saved_watermarks_df, "table_name", "max_update_dt") == Counter(
        new_watermarks
    )


def test_incremental_merge_is_idempotent(run, messy_folder):
    run(incremental.incremental_account_merge)
    assert_matches_sql(
        run(incremental.incremental_account_merge),
        messy_folder,
        sql.INCREMENTALLY_MERGED_ACCOUNTS,
    )


def test_deleted_keys_are_removed_from_stored_dimensions(
    spark, run, warehouse, messy_folder
):
    deleted_count = sum(
        to_multiset(run(dimensions.delete_by_key_lists), "deleted_rows").elements()
    )
    extracts = ParquetExtracts(spark, messy_folder)
    tables = [dimension.table for dimension in schemas.SOURCE_DIMENSIONS]
    assert (
        sum(
            extracts.read(table).count() - warehouse.read(table).count()
            for table in tables
        )
        == deleted_count
        > 0
    )
    assert run(dimensions.delete_by_key_lists).isEmpty()


def test_empty_key_lists_and_snapshots_delete_no_rows(spark, tmp_path, warehouse):
    folder = write_tables(
        tmp_path / "tables",
        dim_terminals=TERMINALS,
        src_cards=[(None, "account")],
        **make_cardholder_dimensions()
    )
    assert dimensions.delete_by_key_lists(spark, folder, warehouse.root).isEmpty()
    assert warehouse.read(schemas.DIM_CARDS).count() == 1
    assert dimensions.merge_terminals(spark, folder).count() == len(TERMINALS)


def test_redelivered_files_append_no_rows_and_skipped_lines_are_counted(
    run, warehouse, messy_folder
):
    appended_count = run(facts.append_transactions_once).count()
    assert run(facts.append_transactions_once).isEmpty()
    skipped_count = sum(
        to_multiset(
            warehouse.read(facts.SKIPPED_DUPLICATES), "skipped_lines"
        ).elements()
    )
    assert appended_count + skipped_count == 2 * len(
        run_duckdb_query(messy_folder, sql.VALID_LINES)
    )
    assert (
        warehouse.current().transactions.count()
        == len(run_duckdb_query(messy_folder, "FROM fact_transactions"))
        + appended_count
    )


def test_append_load_is_idempotent_and_writes_only_affected_partitions(
    spark, warehouse
):
    table = schemas.FACT_TRANSACTIONS
    facts.append_load(
        warehouse,
        "first",
        make_table_df(
            spark, table, [make_transaction("1"), make_transaction("2", 86400)]
        ),
    )
    for _ in range(2):
        facts.append_load(
            warehouse, "late", make_table_df(spark, table, [make_transaction("3")])
        )
    assert warehouse.current().folders_per_period(table) == {
        "2024-03-10": 2,
        "2024-03-11": 1,
    }


def test_per_rule_jobs_build_full_report_and_reruns_replace_only_their_rows(
    run, warehouse, messy_folder
):
    rule_jobs = [
        reports.report_city_hops,
        reports.report_document_rules,
        reports.report_amount_probing,
    ]
    for job in [*rule_jobs, reports.report_city_hops]:
        run(job)
    assert_matches_sql(
        warehouse.read(schemas.FRAUD_REPORT), messy_folder, sql.FRAUD_REPORT
    )


def test_nightly_rerun_does_not_duplicate_hits(run, messy_folder):
    run(reports.report_new_hits_only)
    rerun_df = run(reports.report_new_hits_only, nights=RECENT_LOAD_DATES[1:2])
    assert_matches_sql(rerun_df, messy_folder, sql.FIRST_REPORTED_HITS)


def compute_expected_replay(folder: str) -> Counter:
    dimension_rows, incoming_rows = run_duckdb_query(
        folder, "FROM dim_terminals"
    ), run_duckdb_query(folder, sql.INCOMING_TERMINALS)
    for snapshot_date in sorted({row[-1] for row in incoming_rows}):
        snapshot_rows = sorted(
            (row for row in incoming_rows if row[-1] == snapshot_date),
            key=lambda row: [(v is not None, v) for v in row],
        )
        snapshot_by_key = {row[0]: row for row in snapshot_rows if row[0] is not None}
        inserted_rows = [
            row
            for key, row in snapshot_by_key.items()
            if key not in {existing[0] for existing in dimension_rows}
        ]
        null_key_rows = [
            row for row in dimension_rows + snapshot_rows if row[0] is None
        ]
        matched_pairs = [
            (existing, snapshot_by_key[existing[0]][:4])
            for existing in dimension_rows
            if existing[0] in snapshot_by_key
        ]
        dimension_rows = [
            *[
                (
                    existing
                    if existing[:4] == incoming
                    else (*incoming, existing[4], snapshot_date)
                )
                for existing, incoming in matched_pairs
            ],
            *inserted_rows,
            *null_key_rows,
        ]
    return Counter(dimension_rows)


def test_terminal_snapshot_replay_resumes_after_last_published_date(
    spark, tables_folder, warehouse
):
    snapshots_df = (
        open_landing_source(ParquetExtracts(spark, tables_folder)).terminals().valid
    )
    warehouse.start_from(tables_folder, schemas.DIM_TERMINALS)
    terminals.replay_snapshots(
        warehouse, snapshots_df.where(snapshots_df.update_dt < date(2024, 4, 1))
    )

    replayed_df = terminals.replay_terminal_snapshots(
        spark, tables_folder, warehouse.root
    )
    assert to_multiset(replayed_df) == compute_expected_replay(tables_folder)
    assert warehouse.current().version == 1 + len(
        terminals.get_snapshot_dates(snapshots_df)
    )
