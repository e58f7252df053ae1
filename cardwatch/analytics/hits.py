"""Summaries of hits from the four fraud rules, for daily review by the fraud team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, expr

from cardwatch.functions.times import SECONDS_PER_DAY
from cardwatch.functions.transactions import TRANSACTION_DAY
from cardwatch.operators.joins import skew_join
from cardwatch.operators.sessions import END, START, merge_sessions
from cardwatch.rules import EVENT_TYPES
from cardwatch.rules.links import map_clients_to_cards, with_city
from cardwatch.rules.verdicts import (
    FLAGS,
    IS_SUSPICIOUS,
    EVENT_TYPE_EXPRS,
    extract_hits,
    evaluate_stored_transactions,
)
from cardwatch.schemas import MONEY_TOTAL
from cardwatch.session import get_shuffle_partitions
from cardwatch.sources.warehouse import open_tables


def daily_fraud_summary(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate hit count, distinct cards and total amount by day and event type, for the morning review."""
    return (
        extract_hits(evaluate_stored_transactions(open_tables(spark, path)))
        .groupBy(expr(TRANSACTION_DAY).alias("day"), "event_type")
        .agg(
            count("*").alias("hits"),
            count_distinct("card_num").alias("cards"),
            F.sum("amt").alias("amount"),
        )
    )


def top_flagged_clients(spark: SparkSession, path: str, places: int = 100) -> DataFrame:
    """Rank the top ``places`` clients by suspicious transaction count, as a call list for investigators.

    A transaction counts once for each client linked to its card, regardless of how many rules flag it. Ties are
    broken by ascending client ID.
    """
    tables = open_tables(spark, path)
    card_totals = (
        evaluate_stored_transactions(tables)
        .where(IS_SUSPICIOUS)
        .groupBy("card_num")
        .agg(
            count("*").alias("flagged"),
            F.sum("amt").alias("amount"),
            F.max("trans_date").alias("last_event_dt"),
        )
    )
    clients = tables.clients.selectExpr("client_id", "client_id AS client")
    # This unpartitioned window is safe because it is applied after the limit.
    rank_expr = "row_number() OVER (ORDER BY flagged DESC, client_id) AS place"
    return (
        skew_join(
            map_clients_to_cards(clients, tables.accounts, tables.cards),
            card_totals,
            "card_num",
            "inner",
        )
        .groupBy("client_id")
        .agg(
            F.sum("flagged").alias("flagged"),
            F.sum("amount").cast(MONEY_TOTAL).alias("amount"),
            F.max("last_event_dt").alias("last_event_dt"),
        )
        .orderBy(desc("flagged"), "client_id")
        .limit(places)
        .selectExpr("client_id", rank_expr, "flagged", "amount", "last_event_dt")
    )


def terminal_hit_rates(spark: SparkSession, path: str) -> DataFrame:
    """Compute the share of suspicious transactions per terminal in use, including any missing from the dimension."""
    tables = open_tables(spark, path)
    return (
        evaluate_stored_transactions(tables, keep=["terminal"])
        .where("terminal IS NOT NULL")
        .groupBy("terminal")
        .agg(
            count("*").alias("transactions"),
            expr(f"count_if({IS_SUSPICIOUS}) AS flagged"),
        )
        .transform(with_city, tables.terminals)
        .selectExpr(
            "terminal",
            "city",
            "transactions",
            "flagged",
            "flagged / transactions AS hit_rate",
        )
    )


def rule_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Count transactions by combination of rule flags, exposing overlaps hidden by rule precedence in the report.

    Returns one row per observed combination of the five flags, including the one with no flags set.
    """
    agg_exprs = [count("*").alias("transactions"), F.sum("amt").alias("amount")]
    return (
        evaluate_stored_transactions(open_tables(spark, path))
        .groupBy(*FLAGS)
        .agg(*agg_exprs)
    )


def fraud_cases(
    spark: SparkSession, path: str, quiet_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Sessionize each card's suspicious transactions into cases. A gap over ``quiet_seconds`` starts a new case.

    Returns one row per case, with its first and last timestamps, comma-separated ``event_types`` and totals.
    Transactions without a card are excluded.
    """
    type_flags = [
        f"('{event}' IN ({', '.join(EVENT_TYPE_EXPRS)})) IS TRUE AS has_{event}"
        for event in EVENT_TYPES
    ]
    alerts = (
        evaluate_stored_transactions(open_tables(spark, path))
        .where(f"card_num IS NOT NULL AND {IS_SUSPICIOUS}")
        .selectExpr(
            "*",
            f"trans_date AS {START}",
            f"trans_date AS {END}",
            "1 AS transactions",
            *type_flags,
        )
    )
    aggregations = {
        "transactions": "sum",
        "amt": "sum",
        **{f"has_{event}": "max" for event in EVENT_TYPES},
    }
    matched_types = ", ".join(
        f"if(has_{event}, '{event}', NULL)" for event in EVENT_TYPES
    )
    return merge_sessions(alerts, "card_num", quiet_seconds, aggregations).selectExpr(
        "card_num",
        f"{START} AS opened",
        f"{END} AS closed",
        "transactions",
        f"concat_ws(',', {matched_types}) AS event_types",
        f"CAST(amt AS {MONEY_TOTAL}) AS amount",
    )


def review_sample(spark: SparkSession, path: str, per_group: int = 20) -> DataFrame:
    """Return a deterministic sample of hits stratified by day and event type, with weights for extrapolation.

    Selects the hits whose transaction IDs have the lowest SHA-256 hashes. One group may contain most hits, so
    sampling runs in two stages to handle skew: within salted buckets of each group, then across their candidates.
    """

    def sample_by_hash(df: DataFrame, partition_by: str, weight: str) -> DataFrame:
        return df.selectExpr(
            "trans_id",
            "event_type",
            "day",
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY unhex(sha2(trans_id, 256))) AS place",
            f"sum({weight}) OVER (PARTITION BY {partition_by}) AS population",
        ).where(f"place <= {per_group}")

    salt_expr = f"pmod(xxhash64(trans_id), {get_shuffle_partitions(spark)}) AS part"
    hits = extract_hits(
        evaluate_stored_transactions(open_tables(spark, path))
    ).selectExpr("*", f"{TRANSACTION_DAY} AS day", salt_expr)
    candidates = sample_by_hash(hits, "day, event_type, part", weight="1")
    sample = sample_by_hash(
        candidates, "day, event_type", weight="if(place = 1, population, 0)"
    )
    weight_expr = f"population / least(population, {per_group}) AS weight"
    return sample.selectExpr("trans_id", "event_type", "day", "population", weight_expr)
