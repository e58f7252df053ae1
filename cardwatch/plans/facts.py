"""Jobs that append to the transaction fact table or build derived tables from the facts."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from cardwatch.defaults import LAST_LOAD_DATE
from cardwatch.operators.joins import optional_join
from cardwatch.rules.links import join_card_holders, with_city
from cardwatch.schemas import (
    COUNT,
    DATE,
    FACT_TRANSACTIONS,
    MONEY,
    QUARANTINE,
    TEXT,
    TIMESTAMP,
    Table,
)
from cardwatch.session import materialize, run_concurrently
from cardwatch.sources.drops import open_landing_source
from cardwatch.sources.tables import build_key_range_predicate
from cardwatch.sources.warehouse import Draft, Warehouse, open_tables

SKIPPED_DUPLICATES = Table(
    "skipped_repeats",
    {"trans_id": TEXT, "skipped_lines": COUNT, "already_stored": "boolean"},
)
ENRICHED_TRANSACTIONS = Table(
    "enriched_transactions",
    {
        "trans_id": TEXT,
        "trans_date": TIMESTAMP,
        "card_num": TEXT,
        "amt": MONEY,
        **dict.fromkeys(
            [
                "oper_result",
                "city",
                "account_num",
                "client_id",
                "passport",
                "fio",
                "phone",
            ],
            TEXT,
        ),
    },
)
BLACKLISTED_PASSPORTS = Table(
    "barred_passports",
    {
        "passport_num": TEXT,
        "first_entry_dt": DATE,
        "last_entry_dt": DATE,
        "entries": COUNT,
        "holders": COUNT,
    },
)


def append_unseen(draft: Draft, lines: DataFrame) -> DataFrame:
    """Append and return the first line for each new transaction id, recording all others as skipped duplicates."""
    value_cols = [
        name
        for name in FACT_TRANSACTIONS.columns
        if name not in ("trans_id", "update_dt")
    ]
    first_line = expr(
        f"min(struct(update_dt, file_name, line_no, {', '.join(value_cols)})) AS first"
    )
    deduplicated_df = lines.groupBy("trans_id").agg(
        first_line, count("*").alias("lines")
    )
    incoming_df = materialize(
        deduplicated_df.selectExpr("trans_id", "lines", "first.*"), "incoming"
    )

    # A nightly batch is small relative to the fact table: a semi join needs no shuffle as long as the batch ids
    # can be broadcast, whereas an anti join against the facts always shuffles every stored id.
    facts_in_range = draft.transactions.where(
        build_key_range_predicate(incoming_df, "trans_id")
    )
    existing_ids = facts_in_range.select("trans_id").join(
        incoming_df, "trans_id", "left_semi"
    )
    existing_ids = materialize(
        existing_ids.distinct().withColumn("known", lit(True)), "known-ids"
    )
    flagged_df = incoming_df.join(existing_ids, "trans_id", "left").selectExpr(
        "*",
        "known IS NOT NULL AS already_stored",
        "if(known, lines, lines - 1) AS skipped_lines",
    )
    writes = [
        partial(
            draft.append, FACT_TRANSACTIONS, flagged_df.where("NOT already_stored")
        ),
        partial(
            draft.append, SKIPPED_DUPLICATES, flagged_df.where("skipped_lines > 0")
        ),
    ]
    appended_df, _ = run_concurrently(draft.spark, writes)
    return appended_df


def append_transactions_once(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Idempotently append landed transactions, skipping resent files and lines. Returns the new rows."""
    valid_df, rejected_df = open_landing_source(
        open_tables(spark, path), inbox
    ).transactions()
    with Warehouse(spark, warehouse).start_from(
        path, FACT_TRANSACTIONS, copy=True
    ).update() as draft:
        writes = [
            partial(append_unseen, draft, valid_df),
            partial(draft.append_new, QUARANTINE, rejected_df),
        ]
        appended_df, _ = run_concurrently(spark, writes)
    return appended_df


def append_load(warehouse: Warehouse, name: str, transactions: DataFrame) -> None:
    """Append a named load to its day partitions, unless that load is already published."""
    progress_key = f"{FACT_TRANSACTIONS.name} load {name}"
    if progress_key not in warehouse.current().progress:
        with warehouse.update() as draft:
            draft.append(FACT_TRANSACTIONS, transactions)
            draft.progress[progress_key] = "published"


def partition_facts_by_day(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    load_date: date = LAST_LOAD_DATE,
    attempts: int = 2,
) -> DataFrame:
    """Partition the facts by transaction day, then append the load from ``load_date`` onward, including late rows.

    A load only adds files to the partitions it has rows for, and is idempotent: only the first of several
    ``attempts`` changes anything. Returns each day's row counts and amount in the written table.
    """
    transactions = open_tables(spark, path).transactions
    target = Warehouse(spark, warehouse)
    in_load = col("update_dt") >= lit(load_date)
    append_load(target, f"before {load_date}", transactions.where(~in_load))
    for _ in range(attempts):
        append_load(target, f"from {load_date}", transactions.where(in_load))
    return (
        target.current()
        .read_with_period(FACT_TRANSACTIONS, "day")
        .groupBy("day")
        .agg(
            count("*").alias("stored_rows"),
            count_if(in_load).alias("added_rows"),
            F.sum("amt").alias("amount"),
        )
    )


def enrich_transactions(
    spark: SparkSession, path: str, warehouse: str | None = None
) -> DataFrame:
    """Write every transaction with its city, account and cardholder, as a wide table for investigators.

    Every stored row is kept, including duplicates, and appears once per linked cardholder.
    """
    tables = open_tables(spark, path)
    holders = materialize(
        join_card_holders(tables.cards, tables.accounts, tables.clients), "holders"
    )
    enriched_df = optional_join(
        with_city(tables.transactions, tables.terminals), holders, "card_num"
    )
    with Warehouse(spark, warehouse).update() as draft:
        return draft.replace(ENRICHED_TRANSACTIONS, enriched_df)


def consolidate_blacklist(
    spark: SparkSession, path: str, warehouse: str | None = None
) -> DataFrame:
    """Write the append-only blacklist as one row per passport, with its entry dates and matching client count.

    ``entries`` counts a passport's blacklist rows and ``holders`` the distinct clients who have it.
    """
    tables = open_tables(spark, path)
    passports = (
        tables.blacklist.where("passport_num IS NOT NULL")
        .groupBy("passport_num")
        .agg(
            F.min("entry_dt").alias("first_entry_dt"),
            F.max("entry_dt").alias("last_entry_dt"),
            count("*").alias("entries"),
        )
    )
    holders = tables.clients.groupBy("passport_num").agg(
        count_distinct("client_id").alias("holders")
    )
    with Warehouse(spark, warehouse).update() as draft:
        return draft.replace(
            BLACKLISTED_PASSPORTS,
            passports.join(holders, "passport_num", "left").fillna({"holders": 0}),
        )
