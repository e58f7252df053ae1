"""Card activity metrics that serve as a baseline for fraud analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if

from cardwatch.functions.transactions import (
    HAS_CARD_AND_TIME,
    REJECTED,
    SUCCEEDED,
    TRANSACTION_DAY,
)
from cardwatch.operators.timelines import Timelines
from cardwatch.operators.trailing import TrailingSum, with_trailing_sums
from cardwatch.rules.links import with_city
from cardwatch.rules.sequences import CITY_HOP_SECONDS, PROBING_SECONDS, card_timelines
from cardwatch.schemas import MONEY_TOTAL
from cardwatch.sources.warehouse import open_tables


def card_velocity(spark: SparkSession, path: str) -> DataFrame:
    """Compute rolling metrics per card: transaction count and amount over one hour, and rejections over 20 minutes.

    Returns one row per transaction with a non-null card and timestamp. Window bounds are inclusive, so each window
    contains the current transaction and all others with the same timestamp.
    """
    timelines = card_timelines(open_tables(spark, path).transactions).where(
        HAS_CARD_AND_TIME
    )
    trailing_sums = {
        "count_1h": TrailingSum("1", CITY_HOP_SECONDS),
        "amounts_1h": TrailingSum("int(amt IS NOT NULL)", CITY_HOP_SECONDS),
        "sum_1h": TrailingSum("coalesce(amt, 0)", CITY_HOP_SECONDS),
        "rejects_20m": TrailingSum(f"if({REJECTED}, 1, 0)", PROBING_SECONDS),
    }
    amount_expr = (
        f"CAST(if(amounts_1h > 0, sum_1h, NULL) AS {MONEY_TOTAL}) AS amount_1h"
    )
    velocity = with_trailing_sums(
        timelines.distinct("amt", "oper_result"), trailing_sums
    )
    return velocity.selectExpr(
        "trans_id", "card_num", "trans_date", "count_1h", amount_expr, "rejects_20m"
    )


def unusual_amounts(
    spark: SparkSession, path: str, factor: int = 10, min_transactions: int = 10
) -> DataFrame:
    """Find transactions whose amount exceeds ``factor`` times their card's exact lower median.

    Only positive amounts are considered, and cards with fewer than ``min_transactions`` of them are excluded. Each
    row includes the card's median, its count of positive amounts and the ``ratio`` to the median.
    """
    ratio_expr = "double(amt) / double(median_amt) AS ratio"
    return (
        Timelines.of(
            open_tables(spark, path).transactions, "card_num", ["amt", "trans_id"]
        )
        .where("card_num IS NOT NULL AND amt > 0")
        .distinct("trans_date")
        .with_running_sums({"place": "1"})
        .with_totals({"card_transactions": "count(*)"})
        .with_totals(
            {"median_amt": "min(if(place * 2 >= card_transactions, amt, NULL))"}
        )
        .rows.where(
            f"card_transactions >= {min_transactions} AND amt > median_amt * {factor}"
        )
        .selectExpr(
            "trans_id",
            "card_num",
            "trans_date",
            "amt",
            "median_amt",
            "card_transactions",
            ratio_expr,
        )
    )


def turnover_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Roll up transactions, rejections, distinct cards and successful turnover by day, city and operation type.

    ``depth`` is the number of grouping columns and distinguishes a null value from a subtotal. A built-in rollup with
    a distinct count would shuffle and hold in memory another copy of every card per depth. Instead, each card's rows
    are sorted within their existing partition, and only its first row in each group adds to the card count.
    """
    tables = open_tables(spark, path)
    group_cols = ["day", "city", "oper_type"]
    depths = range(len(group_cols) + 1)
    measures = {
        "transactions": "1",
        "rejects": f"if({REJECTED}, 1, 0)",
        "turnover": f"if({SUCCEEDED}, amt, NULL)",
    }
    agg_exprs = [F.sum(name).alias(name) for name in measures]

    def select_measures(df: DataFrame) -> DataFrame:
        measure_exprs = [f"{sql} AS {name}" for name, sql in measures.items()]
        return df.selectExpr(
            "card_num", f"{TRANSACTION_DAY} AS day", *group_cols[1:], *measure_exprs
        )

    def with_first_row_flags(df: DataFrame) -> DataFrame:
        window = f"OVER (PARTITION BY card_num ORDER BY {', '.join(group_cols)})"
        starts = [
            f"row_number() {window} = 1",
            *[f"lag({col}) {window} IS DISTINCT FROM {col}" for col in group_cols],
        ]
        flags = [
            f"card_num IS NOT NULL AND ({' OR '.join(starts[: depth + 1])}) AS first_{depth}"
            for depth in depths
        ]
        return df.selectExpr(*group_cols, *measures, *flags)

    rollup_keys = [
        f"if(depth > {index}, {name}, NULL) AS {name}"
        for index, name in enumerate(group_cols)
    ]
    turnover_expr = f"CAST(coalesce(turnover, 0) AS {MONEY_TOTAL}) AS turnover"
    return (
        card_timelines(tables.transactions)
        .transform(with_city, tables.terminals)
        .distinct("city", "oper_type", "amt", "oper_result")
        .transform(select_measures)
        .thinned(lambda df: df.groupBy("card_num", *group_cols).agg(*agg_exprs))
        .transform(with_first_row_flags)
        .rows.groupBy(*group_cols)
        .agg(
            *agg_exprs,
            array(*[count_if(f"first_{depth}") for depth in depths]).alias("firsts"),
        )
        .selectExpr("*", "posexplode(firsts) AS (depth, cards)")
        .selectExpr("depth", *rollup_keys, *measures, "cards")
        .groupBy("depth", *group_cols)
        .agg(*agg_exprs, F.sum("cards").alias("cards"))
        .selectExpr(
            "depth", *group_cols, "transactions", "rejects", "cards", turnover_expr
        )
    )
