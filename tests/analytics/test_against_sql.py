"""Check each exact analysis against its reference SQL query."""

import pytest

from cardwatch.analytics import (
    activity,
    arrivals,
    audits,
    hits,
    holders,
    networks,
    sequences,
    sql,
)
from tests.support.compare import assert_matches_sql

SQL_BY_FUNCTION = {
    activity.card_velocity: sql.CARD_VELOCITY,
    activity.unusual_amounts: sql.UNUSUAL_AMOUNTS,
    activity.turnover_rollup: sql.TURNOVER_ROLLUP,
    arrivals.backdated_blacklist_hits: sql.BACKDATED_BLACKLIST_HITS,
    arrivals.terminal_change_impact: sql.TERMINAL_CHANGE_IMPACT,
    arrivals.city_as_of_transaction: sql.CITY_AS_OF_TRANSACTION,
    arrivals.unlisted_terminals_in_use: sql.UNLISTED_TERMINALS_IN_USE,
    audits.client_change_log: sql.CLIENT_CHANGE_LOG,
    audits.reconcile_source_and_warehouse: sql.SOURCE_AND_WAREHOUSE_DIFFERENCES,
    audits.broken_link_audit: sql.BROKEN_LINKS,
    audits.repeated_key_audit: sql.REPEATED_KEYS,
    audits.source_column_profile: sql.SOURCE_COLUMN_PROFILE,
    audits.late_arrival_audit: sql.LATE_ARRIVALS,
    audits.blacklist_near_misses: sql.BLACKLIST_NEAR_MISSES,
    hits.daily_fraud_summary: sql.DAILY_FRAUD_SUMMARY,
    hits.top_flagged_clients: sql.TOP_FLAGGED_CLIENTS,
    hits.terminal_hit_rates: sql.TERMINAL_HIT_RATES,
    hits.rule_overlap: sql.RULE_OVERLAP,
    hits.fraud_cases: sql.FRAUD_CASES,
    hits.review_sample: sql.REVIEW_SAMPLE,
    holders.card_holder_profile: sql.CARD_HOLDER_PROFILE,
    holders.expiring_documents: sql.EXPIRING_DOCUMENTS,
    networks.card_risk_propagation: sql.CARD_RISKS,
    sequences.previous_card_operations: sql.PREVIOUS_CARD_OPERATIONS,
    sequences.rule_window_backtest: sql.RULE_WINDOW_BACKTEST,
    sequences.city_hop_routes: sql.CITY_HOP_ROUTES,
    sequences.city_hops_any_earlier: sql.CITY_HOPS_ANY_EARLIER,
    sequences.amount_probing_runs: sql.AMOUNT_PROBING_RUNS,
    sequences.common_points_of_compromise: sql.COMMON_POINTS_OF_COMPROMISE,
}


@pytest.mark.parametrize("analysis", SQL_BY_FUNCTION)
def test_analysis_matches_reference_sql(spark, tables_folder, analysis):
    assert_matches_sql(
        analysis(spark, tables_folder), tables_folder, SQL_BY_FUNCTION[analysis]
    )
