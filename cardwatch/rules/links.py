"""From a transaction to its city, and from a card to its account and holder. Null links to nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.joins import optional_join, skew_join
from cardwatch.session import materialize


def get_terminal_cities(terminals: DataFrame, city_col: str = "city") -> DataFrame:
    """Return one city per ``terminal``, taking the minimum so that duplicate terminals don't cause join fan-out."""
    return (
        terminals.groupBy("terminal_id")
        .agg(F.min("terminal_city"))
        .toDF("terminal", city_col)
    )


def with_city(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add ``city``, null for an unknown terminal."""
    return skew_join(transactions, get_terminal_cities(terminals), "terminal")


def filter_by_relocated_terminals(
    transactions: DataFrame, old_terminals_df: DataFrame, new_terminals_df: DataFrame
) -> DataFrame:
    """Return the transactions whose city differs between the old and new versions of the terminal dimension."""
    cities_df = (
        get_terminal_cities(old_terminals_df)
        .union(get_terminal_cities(new_terminals_df))
        .dropna()
    )
    relocated_df = (
        cities_df.groupBy("terminal", "city")
        .count()
        .where("count = 1")
        .select("terminal")
    )
    return skew_join(
        transactions,
        materialize(relocated_df, "moved-terminals"),
        "terminal",
        "left_semi",
    )


def join_card_holders(
    cards_df: DataFrame, accounts_df: DataFrame, clients_df: DataFrame
) -> DataFrame:
    """Left join cards to accounts and clients, returning one row per matching combination and nulls where unmatched.

    ``fio`` is the full name, or null if any of its three parts is null.
    """
    holders_df = clients_df.selectExpr(
        "client_id",
        "passport_num AS passport",
        "passport_valid_to",
        "concat(last_name, ' ', first_name, ' ', patronimic) AS fio",
        "phone",
    )
    return (
        cards_df.select("card_num", "account_num")
        .transform(
            optional_join,
            accounts_df.select("account_num", "valid_to", "client"),
            "account_num",
        )
        .transform(
            optional_join, holders_df.selectExpr("client_id AS client", "*"), "client"
        )
        .selectExpr("card_num", "account_num", "valid_to", *holders_df.columns)
    )


def map_accounts_to_cards(
    account_values_df: DataFrame, cards_df: DataFrame
) -> DataFrame:
    """Map values keyed by ``account_num`` to every ``card_num`` of the account, returning distinct rows."""
    return _propagate_to_children(
        account_values_df, cards_df.select("account_num", "card_num")
    ).distinct()


def map_clients_to_cards(
    client_values_df: DataFrame, accounts_df: DataFrame, cards_df: DataFrame
) -> DataFrame:
    """Map values keyed by ``client`` to every ``card_num`` of the client, returning distinct rows."""
    return map_accounts_to_cards(
        _propagate_to_children(
            client_values_df, accounts_df.select("client", "account_num")
        ),
        cards_df,
    )


def _propagate_to_children(
    parent_values_df: DataFrame, key_mapping_df: DataFrame
) -> DataFrame:
    """Join parent values to their child keys, deduplicating both sides first to avoid fan-out from duplicate rows."""
    parent_key = key_mapping_df.columns[0]
    return skew_join(
        key_mapping_df.dropna().distinct(),
        parent_values_df.distinct(),
        parent_key,
        "inner",
    ).drop(parent_key)
