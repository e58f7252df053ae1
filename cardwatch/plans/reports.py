"""Jobs that write the fraud report.

The report is partitioned by run date, not by ``report_dt``: each run writes two report dates, so overwriting a
report date would delete rows from the adjacent run. A rerun overwrites only its own partition. See
:mod:`cardwatch.rules.report` for the contents of the report rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cardwatch.defaults import (
    LAST_LOAD_DATE,
    RECENT_LOAD_DATES,
    RERUN_LOAD_DATES,
    RUN_DATE,
)
from cardwatch.operators.scopes import CardTimeRanges
from cardwatch.rules import (
    AMOUNT_PROBING,
    INVALID_PASSPORT,
    CITY_HOP,
    EVENT_TYPES,
    EXPIRED_ACCOUNT,
)
from cardwatch.rules.links import filter_by_relocated_terminals
from cardwatch.rules.report import (
    city_hop_rows,
    build_document_report,
    build_probing_report,
    report_rows,
)
from cardwatch.rules.sequences import (
    LONGEST_LOOKBACK_SECONDS,
    card_timelines,
    find_sequence_hits,
)
from cardwatch.rules.verdicts import find_candidate_new_hits
from cardwatch.schemas import FACT_TRANSACTIONS, FRAUD_REPORT, TEXT, TIMESTAMP, Table
from cardwatch.session import materialize, run_concurrently
from cardwatch.sources.tables import AsOfTables, Tables
from cardwatch.sources.warehouse import Draft, Warehouse, open_tables

REPORTED_HITS = Table(
    "reported_hits", {"trans_id": TEXT, "event_type": TEXT, "event_dt": TIMESTAMP}
)
_LAST_EVALUATED_KEY = "hits reported through"


def publish_report(
    warehouse: Warehouse, rows: DataFrame, run_date: date, event_types: Sequence[str]
) -> DataFrame:
    """Overwrite the run's report rows for the given event types with ``rows``, and return the committed rows."""
    event_type_filter = col("event_type").isin(*event_types)
    with warehouse.update() as draft:
        draft.create(FRAUD_REPORT)
        other_types_df = draft.read_periods(FRAUD_REPORT, [run_date]).where(
            ~event_type_filter
        )
        draft.replace_period(FRAUD_REPORT, rows.unionByName(other_types_df), run_date)
    return draft.read_periods(FRAUD_REPORT, [run_date]).where(event_type_filter)


def report_document_rules(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Report transactions with a blacklisted or expired passport (type 1) or an expired account (type 2)."""
    report_df = build_document_report(open_tables(spark, path), run_date)
    return publish_report(
        Warehouse(spark, warehouse),
        report_df,
        run_date,
        [INVALID_PASSPORT, EXPIRED_ACCOUNT],
    )


def report_city_hops(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Report transactions made within an hour of the card's previous transaction but in a different city (type 3)."""
    report_df = city_hop_rows(open_tables(spark, path), run_date)
    return publish_report(Warehouse(spark, warehouse), report_df, run_date, [CITY_HOP])


def report_amount_probing(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Report transactions approved right after two declines, with decreasing amounts, within 20 minutes (type 4)."""
    report_df = build_probing_report(open_tables(spark, path), run_date)
    return publish_report(
        Warehouse(spark, warehouse), report_df, run_date, [AMOUNT_PROBING]
    )


def fraud_report(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build one run's fraud report by applying all four rules to the stored facts and dimensions."""
    report_df = report_rows(open_tables(spark, path), run_date)
    return publish_report(Warehouse(spark, warehouse), report_df, run_date, EVENT_TYPES)


def build_nightly_reports(
    warehouse: Warehouse, tables: Tables, nights: Sequence[date]
) -> None:
    """Build a report for each run date from the data loaded as of that date.

    The reports are independent, so they are built concurrently.
    """
    with warehouse.update() as draft:

        def write_report(night: date) -> None:
            draft.replace_period(
                FRAUD_REPORT, report_rows(AsOfTables(tables, night), night), night
            )

        run_concurrently(
            warehouse.spark,
            [partial(write_report, night) for night in sorted(set(nights))],
        )


def accumulate_fraud_report(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    nights: Sequence[date] = RECENT_LOAD_DATES,
    redo: Sequence[date] = RERUN_LOAD_DATES,
) -> DataFrame:
    """Write a cumulative report, including earlier hits, for each date in ``nights``, then rerun those in ``redo``.

    Returns the number of report rows per run and event type.
    """
    tables = open_tables(spark, path)
    target = Warehouse(spark, warehouse)
    build_nightly_reports(target, tables, nights)
    build_nightly_reports(target, tables, redo)
    return (
        target.current()
        .read_with_period(FRAUD_REPORT, "run_dt")
        .groupBy("run_dt", "event_type", "report_dt")
        .agg(count("*").alias("report_rows"))
    )


def append_unreported(draft: Draft, hits_df: DataFrame, night: date) -> None:
    """Deduplicate the hits and append those not yet in ``reported_hits`` to the partition for ``night``."""
    draft.create(REPORTED_HITS)
    deduped_df = hits_df.groupBy("trans_id", "event_type").agg(
        F.min("event_dt").alias("event_dt")
    )
    draft.append(
        REPORTED_HITS,
        deduped_df.join(
            draft.read(REPORTED_HITS), ["trans_id", "event_type"], "left_anti"
        ),
        night,
    )


def report_new_hits(draft: Draft, night: date) -> None:
    """Append the hits that are new since the last evaluation, including those caused by other jobs' writes.

    On the first run, hits that predate the draft are backfilled into the previous day's partition.
    """
    last_evaluated = draft.pinned(_LAST_EVALUATED_KEY)
    if not draft.has(REPORTED_HITS):
        append_unreported(
            draft,
            find_candidate_new_hits(last_evaluated, None),
            night - timedelta(days=1),
        )
    relocated_df = filter_by_relocated_terminals(
        draft.transactions, last_evaluated.terminals, draft.terminals
    )
    affected_df = relocated_df.unionByName(
        draft.read_since(FACT_TRANSACTIONS, last_evaluated)
    )
    # A mart created by another job may be stale and has no pinned version to compare against.
    needs_full_scan = (
        last_evaluated.has(REPORTED_HITS)
        and _LAST_EVALUATED_KEY not in last_evaluated.pins
    )
    append_unreported(
        draft,
        find_candidate_new_hits(draft, None if needs_full_scan else affected_df),
        night,
    )
    draft.pin_next(_LAST_EVALUATED_KEY)


def report_new_hits_only(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    nights: Sequence[date] = RECENT_LOAD_DATES,
) -> DataFrame:
    """Append only previously unreported hits for each run date, so that reruns are idempotent.

    Each run reads the transactions loaded as of its date. Only the first sorts the full history. Reported hits are
    retained even if late-arriving rows invalidate them. Returns all hits with the date they were first reported.
    """
    tables = open_tables(spark, path)
    target = Warehouse(spark, warehouse)
    nights = sorted(nights)
    for previous_night, night in zip([None, *nights], nights):
        as_of_tables = AsOfTables(tables, night)
        increment_df = (
            as_of_tables.transactions.where(f"update_dt > DATE '{previous_night}'")
            if previous_night
            else None
        )
        with target.update() as draft:
            append_unreported(
                draft, find_candidate_new_hits(as_of_tables, increment_df), night
            )
    return target.current().read_with_period(REPORTED_HITS, "run_dt")


def report_daily_increment(
    spark: SparkSession, path: str, load_date: date = LAST_LOAD_DATE
) -> DataFrame:
    """Return the city-hop and probing hits added by one day's load or retracted by its late-arriving rows.

    Only transactions on the same card and close in time to a new row are evaluated. The result is still exact: a
    rule outcome can change only within an hour after a new row, and needs only a one-hour lookback.
    """
    tables = open_tables(spark, path)
    load_date_sql = f"DATE '{load_date}'"
    time_ranges = CardTimeRanges.around(
        tables.transactions.where(f"update_dt = {load_date_sql}"),
        LONGEST_LOOKBACK_SECONDS,
    )
    history_df = tables.read_periods(
        FACT_TRANSACTIONS, time_ranges.periods(FACT_TRANSACTIONS)
    ).where(f"update_dt <= {load_date_sql}")
    timelines_df = card_timelines(
        materialize(time_ranges.inside(history_df), "affected-history")
    )

    hits_before_df = find_sequence_hits(
        timelines_df.where(f"update_dt < {load_date_sql}"), tables.terminals
    ).withColumn("sign", lit(-1))
    hits_after_df = find_sequence_hits(timelines_df, tables.terminals).withColumn(
        "sign", lit(1)
    )
    change_expr = "if(balance > 0, 'added', 'withdrawn') AS change"
    return (
        hits_before_df.unionByName(hits_after_df)
        .groupBy("trans_id", "event_type", "trans_date", "card_num")
        .agg(F.sum("sign").alias("balance"))
        .where("balance <> 0")
        .selectExpr(
            "trans_id", "event_type", change_expr, "trans_date AS event_dt", "card_num"
        )
    )
