"""Cardholder analytics: profiles, expiring documents and duplicate client detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, greatest, least

from cardwatch.defaults import RUN_DATE
from cardwatch.operators.joins import skew_join, union_all
from cardwatch.operators.similar_texts import find_similar_pairs
from cardwatch.rules.links import (
    join_card_holders,
    map_accounts_to_cards,
    map_clients_to_cards,
)
from cardwatch.session import materialize
from cardwatch.sources.warehouse import open_tables


def card_holder_profile(spark: SparkSession, path: str) -> DataFrame:
    """Join every card to its account and client to build the cardholder view shared by all fraud rules.

    Every card row is kept, with nulls for unmatched foreign keys. Duplicate join keys produce multiple rows.
    """
    tables = open_tables(spark, path)
    return join_card_holders(tables.cards, tables.accounts, tables.clients)


def expiring_documents(
    spark: SparkSession, path: str, run_date: date = RUN_DATE, days_ahead: int = 30
) -> DataFrame:
    """List cards whose holder's passport or account agreement expires soon, with usage statistics for each card.

    Returns one row per card, ``document`` type and last valid date from ``run_date`` through ``days_ahead`` days
    later, so that holders can be notified before rules 1 and 2 start to flag them.
    """
    tables = open_tables(spark, path)

    def select_expiring(
        df: DataFrame, key: str, document_type: str, expiry_col: str
    ) -> DataFrame:
        days_left_expr = f"datediff({expiry_col}, DATE '{run_date}') AS days_left"
        documents = df.selectExpr(
            key,
            f"'{document_type}' AS document",
            f"{expiry_col} AS expires_dt",
            days_left_expr,
        )
        return documents.where(f"days_left BETWEEN 0 AND {days_ahead}")

    passports = select_expiring(
        tables.clients, "client_id AS client", "passport", "passport_valid_to"
    )
    agreements = select_expiring(tables.accounts, "account_num", "account", "valid_to")
    card_dfs = [
        map_clients_to_cards(passports, tables.accounts, tables.cards),
        map_accounts_to_cards(agreements, tables.cards),
    ]
    cards = materialize(union_all(card_dfs), "expiring-cards")
    usage = (
        skew_join(tables.transactions, cards, "card_num", "left_semi")
        .groupBy("card_num")
        .agg(
            count_distinct("trans_id").alias("transactions"),
            F.max("trans_date").alias("last_used"),
        )
    )
    return cards.join(usage, "card_num", "left").fillna({"transactions": 0})


def duplicate_client_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Find likely duplicate clients: the same birth date and names within an edit distance of two.

    A duplicate record could let a client bypass the blacklist. Names are compared as lowercase last and first name.
    Returns one row per pair of client IDs, with the minimum edit distance (``edits``) across its matching rows and
    whether any of those rows share a passport.
    """
    name_expr = "lower(concat(last_name, ' ', first_name)) AS name"
    clients = open_tables(spark, path).clients.selectExpr(
        "date_of_birth", name_expr, "client_id", "passport_num"
    )
    clients = clients.dropna(subset=["date_of_birth", "name", "client_id"])

    name_groups = clients.groupBy("date_of_birth", "name").agg(
        expr("min(client_id) < max(client_id) AS shared")
    )
    exact = name_groups.where("shared").selectExpr(
        "date_of_birth", "name AS text_a", "name AS text_b", "0 AS edits"
    )
    name_pairs = materialize(
        find_similar_pairs(clients, "date_of_birth", "name").unionByName(exact),
        "name-pairs",
    )

    def find_matches(join_keys: list[str]) -> DataFrame:
        """Return pairs of client IDs whose rows have matching names and equal ``join_keys`` values."""
        records = clients.select("name", "client_id", *join_keys).distinct()
        side_a = skew_join(
            records.toDF("text_a", "one", *join_keys),
            name_pairs,
            ["date_of_birth", "text_a"],
            "inner",
        )
        return skew_join(
            records.toDF("text_b", "other", *join_keys),
            side_a,
            [*join_keys, "text_b"],
            "inner",
        )

    return (
        union_all(
            [
                find_matches(["date_of_birth"]),
                find_matches(["date_of_birth", "passport_num"]),
            ]
        )
        .where("one <> other")
        .groupBy(
            least("one", "other").alias("client_a"),
            greatest("one", "other").alias("client_b"),
        )
        .agg(
            F.min("edits").alias("edits"),
            expr("count(passport_num) > 0 AS same_passport"),
        )
    )
