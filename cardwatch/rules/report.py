"""Build the suspicious-transaction report: cardholder contact details, event type and event time.

The report does not deduplicate warehouse data. Transactions loaded twice are evaluated twice, and a hit appears
once per linked cardholder; a hit on an unknown card appears with null cardholder columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct

from cardwatch.functions.transactions import TRANSACTION_DAY
from cardwatch.operators.joins import join_with_match_flag, repeat_rows, skew_join
from cardwatch.rules import AMOUNT_PROBING, INVALID_PASSPORT, CITY_HOP, EXPIRED_ACCOUNT
from cardwatch.rules.documents import (
    DOCUMENT_FLAGS,
    CUTOFF_DATE_COLUMNS,
    find_document_hits,
)
from cardwatch.rules.links import join_card_holders
from cardwatch.rules.sequences import (
    SEQUENCE_FLAGS,
    card_timelines,
    find_city_hops,
    find_probing_hits,
    with_rule_inputs,
)
from cardwatch.rules.verdicts import IS_SUSPICIOUS
from cardwatch.sources.tables import Tables

# Number of report rows per event type for each (transaction, cardholder) pair.
_EVALUATION_COUNT = "coalesce(entries, 1)"
_ACTIVE_ENTRY_COUNT = f"aggregate(entries_by_day, 0L, (n, own) -> n + if(own.entry_dt <= {TRANSACTION_DAY}, own.count, 0))"
_INVALID_PASSPORT_ROW_COUNT = f"if(passport_expired, {_EVALUATION_COUNT}, if(blacklisted, {_ACTIVE_ENTRY_COUNT}, 0))"
_DOCUMENT_ROW_COUNTS = {
    INVALID_PASSPORT: _INVALID_PASSPORT_ROW_COUNT,
    EXPIRED_ACCOUNT: f"if(account_expired, {_EVALUATION_COUNT} - {_INVALID_PASSPORT_ROW_COUNT}, 0)",
}
_SEQUENCE_ROW_COUNTS = {
    CITY_HOP: "if(city_hop, 1, 0)",
    AMOUNT_PROBING: "if(probing, 1, 0)",
}


def build_document_report(tables: Tables, run_date: date) -> DataFrame:
    """Build the report rows for event types 1 and 2.

    A transaction is evaluated once per blacklist entry for its cardholder's passport, so it may appear under both types.
    """
    hits = find_document_hits(tables.transactions, _get_holders_with_blacklist(tables))
    return _format_report(_explode_by_type_counts(hits, _DOCUMENT_ROW_COUNTS), run_date)


def city_hop_rows(tables: Tables, run_date: date) -> DataFrame:
    """Build the report rows for event type 3."""
    hits = find_city_hops(card_timelines(tables.transactions), tables.terminals)
    return _format_report(_with_holders(hits, tables, CITY_HOP), run_date)


def build_probing_report(tables: Tables, run_date: date) -> DataFrame:
    """Build the report rows for event type 4."""
    hits = find_probing_hits(card_timelines(tables.transactions), count_copies=True)
    return _format_report(_with_holders(hits, tables, AMOUNT_PROBING), run_date)


def report_rows(tables: Tables, run_date: date) -> DataFrame:
    """Build the report for all four event types with a single shuffle and sort of the transactions by card.

    The task that sorts a card joins only one row, holding the card's earliest cutoff dates. A card may have many
    holders, so they are joined to the suspicious transactions afterwards, where both sides of the join can be split.
    """
    holders = _get_holders_with_blacklist(tables)
    suspicious_df = (
        with_rule_inputs(
            card_timelines(tables.transactions), tables.terminals, count_copies=True
        )
        .join(_get_known_cards(holders, CUTOFF_DATE_COLUMNS))
        .transform(lambda df: df.selectExpr("*", *DOCUMENT_FLAGS, *SEQUENCE_FLAGS))
        .where(IS_SUSPICIOUS)
        .unfolded()
        .select("card_num", "known", "trans_date", "city_hop", "probing")
    )
    per_holder_df = join_with_match_flag(
        suspicious_df, holders, "card_num", "known"
    ).selectExpr("*", *DOCUMENT_FLAGS)
    return _format_report(
        _explode_by_type_counts(
            per_holder_df, _DOCUMENT_ROW_COUNTS | _SEQUENCE_ROW_COUNTS
        ),
        run_date,
    )


def _get_holders(tables: Tables) -> DataFrame:
    return join_card_holders(tables.cards, tables.accounts, tables.clients)


def _get_known_cards(df: DataFrame, cutoff_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``card_num``, flagged as ``known``, with the minimum of each of ``cutoff_columns``."""
    return df.groupBy("card_num").agg(
        lit(True).alias("known"), *[F.min(name).alias(name) for name in cutoff_columns]
    )


def _get_holders_with_blacklist(tables: Tables) -> DataFrame:
    """Return cardholders with their passport's earliest blacklist ``entry_dt`` and its total and daily entry counts.

    The blacklist is aggregated to one row per passport before the join. Row size is bounded by the number of distinct
    dates, however often a passport is listed.
    """
    daily_counts = tables.blacklist.groupBy(
        col("passport_num").alias("passport"), "entry_dt"
    ).count()
    passports = daily_counts.groupBy("passport").agg(
        F.min("entry_dt").alias("entry_dt"),
        F.sum("count").alias("entries"),
        collect_list(struct("entry_dt", "count")).alias("entries_by_day"),
    )
    return skew_join(_get_holders(tables), passports, "passport")


def _explode_by_type_counts(
    evaluated_df: DataFrame, count_exprs: Mapping[str, str]
) -> DataFrame:
    map_args = ", ".join(
        f"'{event_type}', {count_expr}"
        for event_type, count_expr in count_exprs.items()
    )
    exploded_df = evaluated_df.selectExpr(
        "trans_date",
        "passport",
        "fio",
        "phone",
        f"explode(map({map_args})) AS (event_type, n)",
    )
    return repeat_rows(exploded_df, "n")


def _with_holders(hits: DataFrame, tables: Tables, event_type: str) -> DataFrame:
    flagged_df = skew_join(
        hits.withColumn("event_type", lit(event_type)),
        _get_known_cards(tables.cards),
        "card_num",
    )
    return join_with_match_flag(flagged_df, _get_holders(tables), "card_num", "known")


def _format_report(hits: DataFrame, run_date: date) -> DataFrame:
    """Select the six report columns. For event types 1 and 2, ``report_dt`` is the day before the run."""
    days_back = f"if(event_type IN ('{INVALID_PASSPORT}', '{EXPIRED_ACCOUNT}'), 1, 0)"
    report_date = f"date_sub(DATE '{run_date}', {days_back}) AS report_dt"
    return hits.selectExpr(
        "trans_date AS event_dt", "passport", "fio", "phone", "event_type", report_date
    )
