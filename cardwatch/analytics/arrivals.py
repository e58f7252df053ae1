"""Impact of pending inbox files on stored and incoming transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from cardwatch.functions.transactions import TRANSACTION_DAY
from cardwatch.operators.joins import skew_join, union_all
from cardwatch.rules.links import map_clients_to_cards, get_terminal_cities
from cardwatch.rules.sequences import card_timelines, is_city_hop
from cardwatch.session import materialize
from cardwatch.sources.drops import open_landing_source
from cardwatch.sources.warehouse import open_tables


def backdated_blacklist_hits(
    spark: SparkSession, path: str, inbox: str | None = None
) -> DataFrame:
    """Find stored transactions that become suspicious only because of incoming, backdated blacklist entries.

    Returns one row per transaction and passport where the transaction date is on or after the passport's earliest
    incoming entry (``new_entry_dt``) and before its earliest stored entry (``old_entry_dt``), if any.
    """
    tables = open_tables(spark, path)
    incoming = (
        open_landing_source(tables, inbox)
        .blacklist()
        .valid.withColumnRenamed("entry_dt", "dropped_dt")
    )
    backdated = (
        union_all([incoming, tables.blacklist])
        .groupBy("passport_num")
        .agg(
            F.min("dropped_dt").alias("new_entry_dt"),
            F.min("entry_dt").alias("old_entry_dt"),
        )
        .where(
            "new_entry_dt IS NOT NULL AND (old_entry_dt IS NULL OR old_entry_dt > new_entry_dt)"
        )
    )
    clients = tables.clients.selectExpr("client_id AS client", "passport_num")
    cards = map_clients_to_cards(
        skew_join(clients, backdated, "passport_num", "inner"),
        tables.accounts,
        tables.cards,
    )
    columns = [
        "trans_id",
        "passport_num",
        "trans_date AS event_dt",
        "card_num",
        "amt",
        "new_entry_dt",
        "old_entry_dt",
    ]
    return (
        skew_join(
            tables.transactions,
            materialize(cards, "newly-barred-cards"),
            "card_num",
            "inner",
        )
        .where(
            f"new_entry_dt <= {TRANSACTION_DAY} AND (old_entry_dt IS NULL OR old_entry_dt > {TRANSACTION_DAY})"
        )
        .selectExpr(*columns)
        .distinct()
    )


def terminal_change_impact(
    spark: SparkSession, path: str, inbox: str | None = None
) -> DataFrame:
    """Find historical city-hop results that change when the latest terminal snapshot overwrites the stored cities.

    Returns one row per affected transaction: ``gained`` if it is a hop only with the new cities, or ``lost`` if it
    is a hop only with the old ones.
    """
    tables = open_tables(spark, path)
    snapshots = open_landing_source(tables, inbox).terminals().valid
    latest_snapshot = snapshots.where(
        col("update_dt") == snapshots.agg(F.max("update_dt")).scalar()
    )
    old = get_terminal_cities(tables.terminals, "old_city")
    new = get_terminal_cities(latest_snapshot, "new_city")

    was_hop = is_city_hop(city="old_city")
    is_hop = is_city_hop(city="new_city")
    change_expr = f"if({is_hop}, 'gained', 'lost') AS change"
    return (
        card_timelines(tables.transactions)
        .transform(skew_join, old.join(new, "terminal", "full"), "terminal")
        .folded("old_city", "new_city", copies=1)
        .with_previous(["trans_date", "old_city", "new_city"])
        .rows.where(f"{was_hop} <> {is_hop}")
        .selectExpr(
            "trans_id",
            change_expr,
            "card_num",
            "trans_date AS event_dt",
            "old_city",
            "new_city",
        )
    )


def city_as_of_transaction(
    spark: SparkSession, path: str, inbox: str | None = None
) -> DataFrame:
    """Join each incoming transaction row to its terminal's city, using the latest snapshot as of the transaction date.

    The stored dimension acts as an undated snapshot, valid until the terminal's first dated snapshot.
    """
    tables = open_tables(spark, path)
    landing_source = open_landing_source(tables, inbox)
    snapshots = landing_source.terminals().valid.withColumnRenamed(
        "update_dt", "list_dt"
    )
    # Each terminal has one entry per snapshot date, so the number of dates bounds the array size.
    city_history = (
        union_all([snapshots, tables.terminals])
        .groupBy("terminal_id", "list_dt")
        .agg(F.min("terminal_city").alias("city"))
        .groupBy(col("terminal_id").alias("terminal"))
        .agg(expr("sort_array(collect_list(struct(list_dt, city)), false) AS stays"))
    )
    as_of_expr = f"get(filter(stays, stay -> stay.list_dt IS NULL OR stay.list_dt <= {TRANSACTION_DAY}), 0)"
    return (
        skew_join(landing_source.transactions().valid, city_history, "terminal")
        .withColumn("stay", expr(as_of_expr))
        .select(
            "file_name",
            "line_no",
            "trans_id",
            "trans_date",
            "terminal",
            "stay.list_dt",
            "stay.city",
        )
    )


def unlisted_terminals_in_use(
    spark: SparkSession, path: str, inbox: str | None = None
) -> DataFrame:
    """List stored terminals that the next merge would delete even though transactions reference them.

    Those transactions would lose their city, so the city-hop rule could no longer evaluate them. A recent
    ``last_used`` suggests a missing branch snapshot rather than a decommissioned terminal.
    """
    tables = open_tables(spark, path)
    snapshots = open_landing_source(tables, inbox).terminals().valid
    unlisted = get_terminal_cities(tables.terminals).join(
        get_terminal_cities(snapshots), "terminal", "left_anti"
    )
    pending_deletes = materialize(
        unlisted.limit(0) if snapshots.isEmpty() else unlisted, "unlisted-terminals"
    )
    return (
        skew_join(tables.transactions, pending_deletes, "terminal", "inner")
        .groupBy("terminal", "city")
        .agg(
            count_distinct("trans_id").alias("transactions"),
            F.max("trans_date").alias("last_used"),
        )
    )
