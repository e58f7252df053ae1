"""Check that each batch job's output matches its reference SQL query."""

import pytest

from cardwatch.plans import (
    dimensions,
    facts,
    incremental,
    reports,
    sql,
    staging,
    terminals,
)
from tests.support.compare import assert_matches_sql

REFERENCE_SQL = {
    staging.stage_source_tables: sql.STAGED_SOURCE_TABLES,
    staging.stage_terminal_workbooks: sql.STAGED_TERMINAL_SNAPSHOTS,
    staging.quarantine_transaction_lines: sql.QUARANTINED_LINES,
    dimensions.merge_clients: sql.MERGED_CLIENTS,
    dimensions.merge_accounts: sql.MERGED_ACCOUNTS,
    dimensions.merge_cards: sql.MERGED_CARDS,
    dimensions.merge_terminals: sql.MERGED_TERMINALS,
    dimensions.delete_by_key_lists: sql.DELETED_KEYS,
    incremental.incremental_source_extract: sql.CHANGED_SOURCE_ROWS,
    incremental.incremental_account_merge: sql.INCREMENTALLY_MERGED_ACCOUNTS,
    terminals.terminal_history: sql.TERMINAL_HISTORY,
    facts.append_transactions_once: sql.NEW_TRANSACTIONS,
    facts.partition_facts_by_day: sql.ROWS_PER_DAY,
    facts.enrich_transactions: sql.ENRICHED_TRANSACTIONS,
    facts.consolidate_blacklist: sql.BLACKLISTED_PASSPORTS,
    reports.report_document_rules: sql.DOCUMENT_REPORT,
    reports.report_city_hops: sql.CITY_HOP_REPORT,
    reports.report_amount_probing: sql.PROBING_REPORT,
    reports.fraud_report: sql.FRAUD_REPORT,
    reports.accumulate_fraud_report: sql.REPORT_ROWS_PER_RUN,
    reports.report_new_hits_only: sql.FIRST_REPORTED_HITS,
    reports.report_daily_increment: sql.CHANGED_HITS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, tables_folder, job):
    assert_matches_sql(job(spark, tables_folder), tables_folder, REFERENCE_SQL[job])
