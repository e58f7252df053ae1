"""Anomaly scoring of transactions against each card's location, time-of-day and amount profile.

The score is the sum of the three features' surprisals, in nats. Card profiles are smoothed toward a global prior
whose influence shrinks as the card's history grows, so new cards don't all look anomalous. Training rows
are scored leave-one-out; otherwise a single large fraudulent transaction would skew its own baseline.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    log,
    when,
    zeroifnull,
)

from cardwatch.functions.transactions import HAS_CARD_AND_TIME, distinct_transactions
from cardwatch.operators.joins import skew_join
from cardwatch.rules.links import with_city
from cardwatch.schemas import COUNT, TEXT, Table
from cardwatch.session import materialize, run_concurrently
from cardwatch.sources.tables import Tables
from cardwatch.sources.warehouse import Draft, Warehouse, open_tables

DAY_PARTS = 8
# Weight of the global prior, as a pseudo-count of the card's own transactions.
PRIOR_STRENGTH = 5
# Variance floor for log amounts, needed for cards whose amount is constant.
MIN_VARIANCE = 0.01

_STAT_COLUMNS = {
    "uses": COUNT,
    "located_uses": COUNT,
    "amounts": COUNT,
    "log_sum": "double",
    "log_squares": "double",
}
CARD_PROFILES = Table(
    "habits_of_cards",
    {"card_num": TEXT, **_STAT_COLUMNS, "uses_by_part": "array<bigint>"},
)
CARD_CITY_COUNTS = Table(
    "habits_of_cards_by_city", {"card_num": TEXT, "city": TEXT, "uses_here": COUNT}
)
CITY_COUNTS = Table("habits_by_city", {"city": TEXT, "city_uses": COUNT})


def observations(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return distinct transactions that have a card and timestamp, adding city, time-of-day bucket and log amount."""
    enriched_df = with_city(transactions.where(HAS_CARD_AND_TIME), terminals)
    return distinct_transactions(
        enriched_df, "card_num", "trans_date", "amt", "city"
    ).selectExpr(
        "*",
        f"int(hour(trans_date) * {DAY_PARTS} DIV 24) AS part",
        "if(amt > 0, ln(amt), NULL) AS log_amt",
    )


def train(draft: Draft, rows: DataFrame) -> None:
    """Aggregate :func:`observations` into card profiles and city counts, and write them to the draft."""
    bucket_counts_sql = ", ".join(
        f"count_if(part = {bucket})" for bucket in range(DAY_PARTS)
    )
    profiles_df = rows.groupBy("card_num").agg(
        count("*").alias("uses"),
        count("city").alias("located_uses"),
        count("log_amt").alias("amounts"),
        F.sum("log_amt").alias("log_sum"),
        expr("sum(log_amt * log_amt) AS log_squares"),
        expr(f"array({bucket_counts_sql}) AS uses_by_part"),
    )
    card_city_counts_df = (
        rows.where("city IS NOT NULL")
        .groupBy("card_num", "city")
        .agg(count("*").alias("uses_here"))
    )
    city_counts_df = card_city_counts_df.groupBy("city").agg(
        F.sum("uses_here").alias("city_uses")
    )
    aggregates = {
        CARD_PROFILES: profiles_df,
        CARD_CITY_COUNTS: card_city_counts_df,
        CITY_COUNTS: city_counts_df,
    }
    run_concurrently(
        draft.spark,
        [partial(draft.replace, table, df) for table, df in aggregates.items()],
    )


def score(model: Tables, rows: DataFrame, trained_on: bool = False) -> DataFrame:
    """Score :func:`observations`. Set ``trained_on`` for leave-one-out scoring of the training rows.

    A missing city or amount has zero surprisal. Unseen cards fall back to the global prior, and an unseen city or
    time-of-day bucket gets a global count of one.
    """
    profiles_df = model.read(CARD_PROFILES)
    bucket_counts_sql = ", ".join(
        f"coalesce(sum(uses_by_part[{bucket}]), 0)" for bucket in range(DAY_PARTS)
    )
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in _STAT_COLUMNS]
    global_stats = profiles_df.agg(
        *sum_exprs, expr(f"array({bucket_counts_sql}) AS uses_by_part")
    ).first()

    leave_out_count = int(trained_on)
    city_prior = greatest("city_uses", lit(1)) / max(global_stats.located_uses, 1)
    time_prior = greatest(get(lit(global_stats.uses_by_part), "part"), lit(1)) / max(
        global_stats.uses, 1
    )
    city_surprisal = _categorical_surprisal(
        col("uses_here"), col("located_uses"), city_prior, leave_out_count
    )
    surprisals = {
        "place_surprise": when(col("city").isNotNull(), city_surprisal),
        "time_surprise": _categorical_surprisal(
            get("uses_by_part", "part"), col("uses"), time_prior, leave_out_count
        ),
        "amount_surprise": _amount_surprisal(global_stats, leave_out_count),
    }
    return (
        rows.transform(skew_join, model.read(CARD_CITY_COUNTS), ["card_num", "city"])
        .transform(skew_join, model.read(CITY_COUNTS), "city")
        .transform(skew_join, profiles_df, "card_num")
        .withColumns(
            {
                name: coalesce(surprisal, lit(0.0))
                for name, surprisal in surprisals.items()
            }
        )
        .selectExpr("trans_id", "card_num", "trans_date", "amt", "city", *surprisals)
        .withColumn("score", expr(" + ".join(surprisals)))
    )


def learn_transaction_anomalies(
    spark: SparkSession, path: str, warehouse: str | None = None
) -> DataFrame:
    """Score every transaction against its card's learned profile, to find fraud that the four rules miss.

    Saves the profiles and returns one row per transaction that has a card and timestamp, with its three surprisals
    and their sum as ``score``.
    """
    tables = open_tables(spark, path)
    model_store = Warehouse(spark, warehouse)
    observations_df = materialize(
        observations(tables.transactions, tables.terminals), "observations"
    )
    with model_store.update() as draft:
        train(draft, observations_df)
    return score(model_store.current(), observations_df, trained_on=True)


def _categorical_surprisal(
    category_count: Column, total_count: Column, prior: Column, leave_out_count: int
) -> Column:
    """Return the category's smoothed negative log probability, excluding ``leave_out_count`` from the card's counts."""
    smoothed_count = (
        zeroifnull(category_count) - leave_out_count + PRIOR_STRENGTH * prior
    )
    return log(
        (zeroifnull(total_count) - leave_out_count + PRIOR_STRENGTH) / smoothed_count
    )


def _amount_surprisal(global_stats: Row, leave_out_count: int) -> Column:
    """Return half the squared z-score of the log amount, using the card's smoothed mean and variance."""
    prior_weight = PRIOR_STRENGTH / max(global_stats.amounts, 1)
    log_amt = col("log_amt")
    smoothed_count = zeroifnull("amounts") - leave_out_count + PRIOR_STRENGTH
    mean = (
        zeroifnull("log_sum")
        - leave_out_count * log_amt
        + prior_weight * global_stats.log_sum
    ) / smoothed_count
    mean_square = (
        zeroifnull("log_squares")
        - leave_out_count * log_amt**2
        + prior_weight * global_stats.log_squares
    ) / smoothed_count
    return (
        (log_amt - mean) ** 2 / greatest(mean_square - mean**2, lit(MIN_VARIANCE)) / 2
    )
