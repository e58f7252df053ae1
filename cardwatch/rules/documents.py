"""Rules 1 and 2: blacklisted or expired passports and expired account agreements.

A document is still valid on its expiry date; a blacklist entry takes effect on its entry date. A null date
never causes a transaction to be flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.functions.transactions import TRANSACTION_DAY
from cardwatch.operators.joins import skew_join
from cardwatch.rules import INVALID_PASSPORT, EXPIRED_ACCOUNT
from cardwatch.sources.tables import Tables

CUTOFF_DATE_COLUMNS = ("entry_dt", "passport_valid_to", "valid_to")

# SQL expressions that derive a transaction's flags from the cutoff dates, and its event type (if any) from the flags.
DOCUMENT_FLAGS = (
    f"(entry_dt <= {TRANSACTION_DAY}) IS TRUE AS blacklisted",
    f"(passport_valid_to < {TRANSACTION_DAY}) IS TRUE AS passport_expired",
    f"(valid_to < {TRANSACTION_DAY}) IS TRUE AS account_expired",
)
DOCUMENT_EVENT_TYPE = f"if(blacklisted OR passport_expired, '{INVALID_PASSPORT}', if(account_expired, '{EXPIRED_ACCOUNT}', NULL))"


def get_card_cutoff_dates(tables: Tables) -> DataFrame:
    """Return one row per card with its earliest blacklist entry, passport expiry and account expiry dates.

    Each level is aggregated by its join key before the next join, so duplicate keys don't cause join fan-out.
    """

    def aggregate_min_dates(df: DataFrame, key: str) -> DataFrame:
        cutoff_cols = [name for name in CUTOFF_DATE_COLUMNS if name in df.columns]
        return df.groupBy(key).agg(
            *[expr(f"min({name}) AS {name}") for name in cutoff_cols]
        )

    passports_df = aggregate_min_dates(tables.blacklist, "passport_num")
    clients_df = aggregate_min_dates(
        skew_join(tables.clients, passports_df, "passport_num"), "client_id"
    )
    account_holders_df = clients_df.withColumnRenamed("client_id", "client")
    accounts_df = aggregate_min_dates(
        skew_join(tables.accounts, account_holders_df, "client"), "account_num"
    )
    return aggregate_min_dates(
        skew_join(tables.cards, accounts_df, "account_num", "inner"), "card_num"
    )


def find_document_hits(transactions_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Join transactions to ``cutoffs_df`` by card and return the flagged rows with their ``event_type``.

    Each transaction row is evaluated once per matching cutoff row, so at most once with :func:`get_card_cutoff_dates`.
    """
    return (
        skew_join(
            transactions_df,
            cutoffs_df.dropna(how="all", subset=CUTOFF_DATE_COLUMNS),
            "card_num",
            "inner",
        )
        .selectExpr("*", *DOCUMENT_FLAGS)
        .selectExpr("*", f"{DOCUMENT_EVENT_TYPE} AS event_type")
        .where("event_type IS NOT NULL")
    )
