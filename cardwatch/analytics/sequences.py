"""Per-card transaction sequence analyses that extend the city-hop and amount-probing rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr

from cardwatch.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    within_seconds,
)
from cardwatch.functions.transactions import HAS_CARD_AND_TIME, REJECTED, SUCCEEDED
from cardwatch.operators.timelines import Timelines
from cardwatch.rules import AMOUNT_PROBING, CITY_HOP
from cardwatch.rules.links import with_city
from cardwatch.rules.sequences import (
    CARD_ORDER,
    CITY_HOP_SECONDS,
    PROBING_SECONDS,
    LAG_PREFIXES,
    card_timelines,
    find_city_hops,
    is_city_hop,
    is_probing,
    with_rule_inputs,
)
from cardwatch.sources.warehouse import open_tables

BACKTEST_LIMITS = (300, 600, 1200, 1800, 3600, 7200, 86400)


def previous_card_operations(spark: SparkSession, path: str) -> DataFrame:
    """Return every stored row, including duplicates, with lag columns from the card's two previous transactions.

    These are the inputs to the sequence rules: the previous city, amounts and results, and the time gaps in
    microseconds. Null timestamps sort last.
    """
    tables = open_tables(spark, path)
    transactions = tables.transactions.selectExpr("*", "trans_date IS NULL AS undated")
    timelines = Timelines.of(transactions, "card_num", ["undated", *CARD_ORDER])
    rule_inputs = with_rule_inputs(
        timelines, tables.terminals, count_copies=True
    ).unfolded()
    return rule_inputs.selectExpr(
        "trans_id",
        "card_num",
        "trans_date",
        "city",
        "prev_city",
        "prev_amt",
        "prev_oper_result AS prev_result",
        f"{micros_between('prev_trans_date', 'trans_date')} AS gap_micros",
        "prev2_amt",
        "prev2_oper_result AS prev2_result",
        f"{micros_between('prev2_trans_date', 'trans_date')} AS gap2_micros",
    )


def rule_window_backtest(
    spark: SparkSession, path: str, limits: Sequence[int] = BACKTEST_LIMITS
) -> DataFrame:
    """Backtest the city-hop and probing rules against each time window in ``limits``, using a single sort.

    Returns one row per rule and window length in seconds, with hit and distinct card counts, even when they are zero.
    """
    tables = open_tables(spark, path)
    rules = {CITY_HOP: is_city_hop, AMOUNT_PROBING: is_probing}
    scenarios = {
        f"hits_{event}_{limit}": (event, limit) for event in rules for limit in limits
    }
    result_exprs = [
        f"struct('{event}' AS event_type, {limit} AS window_seconds, coalesce(sum({name}), 0) AS hits,"
        f" count(card_num) FILTER (WHERE {name} > 0) AS cards)"
        for name, (event, limit) in scenarios.items()
    ]
    return (
        with_rule_inputs(card_timelines(tables.transactions), tables.terminals)
        .rows.where(" OR ".join(rule(max(limits)) for rule in rules.values()))
        .groupBy("card_num")
        .agg(
            *[
                expr(f"count_if({rules[event](limit)}) AS {name}")
                for name, (event, limit) in scenarios.items()
            ]
        )
        .agg(expr(f"array({', '.join(result_exprs)}) AS outcomes"))
        .selectExpr("inline(outcomes)")
    )


def city_hop_routes(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate city hops within an hour by route, to distinguish travel between nearby towns from likely card cloning.

    Returns one row per origin and destination city, with the hop count, distinct cards, total amount, and minimum
    and mean time gap.
    """
    tables = open_tables(spark, path)
    gap_micros = micros_between("prev_trans_date", "trans_date")
    return (
        find_city_hops(card_timelines(tables.transactions), tables.terminals)
        .withColumnsRenamed({"prev_city": "from_city", "city": "to_city"})
        .groupBy("from_city", "to_city")
        .agg(
            count("*").alias("hops"),
            count_distinct("card_num").alias("cards"),
            F.sum("amt").alias("amount"),
            expr(f"min({gap_micros}) / {MICROS_PER_SECOND} AS shortest_gap_seconds"),
            expr(f"avg({gap_micros}) / {MICROS_PER_SECOND} AS mean_gap_seconds"),
        )
    )


def city_hops_any_earlier(spark: SparkSession, path: str) -> DataFrame:
    """Find transactions within an hour after any use of the same card in another city, consecutive or not.

    The latest transaction in another city is the row just before the card's most recent city change, so it can be
    forward-filled without a self-join.

    Returns one row per matching transaction, with that earlier transaction in the ``other_`` columns. Rows with a
    null card, timestamp or city are skipped.
    """
    tables = open_tables(spark, path)
    lag_cols = ["trans_id", "city", "trans_date"]
    origin_fields = ", ".join(f"prev_{name} AS other_{name}" for name in lag_cols)
    return (
        card_timelines(tables.transactions)
        .transform(with_city, tables.terminals)
        .where(f"{HAS_CARD_AND_TIME} AND city IS NOT NULL")
        .distinct("city")
        .with_previous(lag_cols)
        .with_latest({"other": f"if(city <> prev_city, struct({origin_fields}), NULL)"})
        .rows.where(
            within_seconds("other.other_trans_date", "trans_date", CITY_HOP_SECONDS)
        )
        .select("trans_id", "card_num", "trans_date", "city", "other.*")
    )


def amount_probing_runs(spark: SparkSession, path: str) -> DataFrame:
    """Summarize the full run of rejected attempts before each probing hit, regardless of its length.

    Each card's timeline is scanned in reverse to tag every rejection with the row that ends its run of decreasing
    amounts.

    Returns one row per successful transaction that ends a run, with the number of ``rejects`` in the run within the
    preceding 20 minutes, and the earliest of those rejections.
    """
    continues = f"({REJECTED} AND next_amt < amt)"
    within_window = within_seconds("trans_date", "outcome.trans_date", PROBING_SECONDS)
    attempt_struct = "struct(trans_date, trans_id, amt)"
    return (
        card_timelines(open_tables(spark, path).transactions)
        .where("trans_date IS NOT NULL")
        .reversed()
        .distinct("amt", "oper_result")
        .with_previous(["amt"], ["next"])
        .with_latest(
            {
                "outcome": f"if({continues}, NULL, struct(trans_id, trans_date, amt, {SUCCEEDED} AS succeeded))"
            }
        )
        .rows.where(f"{continues} AND outcome.succeeded AND {within_window}")
        .groupBy("card_num", "outcome")
        .agg(expr("int(count(*)) AS rejects"), expr(f"min({attempt_struct}) AS first"))
        .where("rejects >= 2")
        .selectExpr(
            "outcome.trans_id",
            "card_num",
            "outcome.trans_date",
            "outcome.amt",
            "rejects",
            *[
                f"first.{name} AS first_{name}"
                for name in ("trans_id", "trans_date", "amt")
            ],
        )
    )


def common_points_of_compromise(
    spark: SparkSession, path: str, lookback_days: int = 7
) -> DataFrame:
    """Find likely skimming locations: terminals that several cards used in the ``lookback_days`` before being probed.

    A card's attack time is the first rejection of its earliest probing hit. Returns one row per terminal with at
    least two such cards (``victims``), along with the total number of ``cards`` that ever used it.
    """
    exposed = f"trans_date < attacked AND {within_seconds('trans_date', 'attacked', lookback_days * SECONDS_PER_DAY)}"
    return (
        card_timelines(open_tables(spark, path).transactions)
        .where(HAS_CARD_AND_TIME)
        .distinct("amt", "oper_result", "terminal")
        .with_previous(["trans_date", "amt", "oper_result"], LAG_PREFIXES)
        .with_totals({"attacked": f"min(if({is_probing()}, prev2_trans_date, NULL))"})
        .transform(
            lambda df: df.groupBy("card_num", "terminal").agg(
                expr(f"bool_or({exposed}) AS exposed")
            )
        )
        .rows.groupBy("terminal")
        .agg(count_if("exposed").alias("victims"), count("*").alias("cards"))
        .where("terminal IS NOT NULL AND victims >= 2")
        .selectExpr("*", "victims / cards AS victim_share")
    )
