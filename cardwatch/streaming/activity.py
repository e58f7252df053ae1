"""Streaming views of card and terminal activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, to_date, window
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.times import seconds, within_seconds
from cardwatch.functions.transactions import HAS_CARD_AND_TIME, REJECTED, SUCCEEDED
from cardwatch.operators.joins import skew_join
from cardwatch.operators.sessions import END, START, merge_sessions
from cardwatch.operators.timelines import Timelines
from cardwatch.schemas import COUNT, MONEY, MONEY_TOTAL, TEXT, TIMESTAMP, WEEK, Table
from cardwatch.session import materialize
from cardwatch.sources.tables import collect_periods
from cardwatch.sources.warehouse import Draft, Warehouse
from cardwatch.streaming.runner import (
    Revision,
    append_batch,
    append_to_folder,
    deduplicate_stream,
    publish_batches,
    apply_revision,
    apply_derived_revision,
)
from cardwatch.streaming.views import CardView

SESSION_GAP_SECONDS = 1200
RETRY_SECONDS = 1200
MIN_WINDOW_REJECTS = 3
WINDOW_SECONDS = 3600
SLIDE_SECONDS = 1200

REJECT_WINDOWS = Table(
    "terminal_reject_windows",
    {
        "terminal": TEXT,
        "window_start": TIMESTAMP,
        "transactions": COUNT,
        "rejects": COUNT,
        "rejected_amount": MONEY_TOTAL,
    },
    time_column="window_start",
    period=WEEK,
)
# One row per transaction. `slot` is the start of the latest sliding window that contains it.
TERMINAL_ACTIVITY = Table(
    "terminal_reject_windows_history",
    {
        "terminal": TEXT,
        "slot": TIMESTAMP,
        "rejected": "boolean",
        "rejected_amount": MONEY,
    },
    time_column="slot",
    period=WEEK,
)
CARD_SESSIONS = Table(
    "card_sessions",
    {
        "card_num": TEXT,
        START: TIMESTAMP,
        END: TIMESTAMP,
        "transactions": COUNT,
        "rejects": COUNT,
        "amount": MONEY_TOTAL,
    },
    time_column=END,
    period=WEEK,
)
_ATTEMPT = {"trans_id": TEXT, "trans_date": TIMESTAMP, "amt": MONEY}
REJECT_RETRIES = Table(
    "reject_retries",
    {
        "trans_id": TEXT,
        "card_num": TEXT,
        **_ATTEMPT,
        **{f"retry_{name}": dtype for name, dtype in _ATTEMPT.items()},
    },
    time_column="trans_date",
    period=WEEK,
)


def start_distinct_transactions(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each transaction exactly once to the Parquet table in ``folder``, which can serve as a streaming source."""
    return append_to_folder(deduplicate_stream(feed), folder, every)


def start_terminal_reject_windows(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``terminal_reject_windows``: one-hour windows, sliding by 20 minutes, that reach the rejection threshold.

    Few windows qualify, so none are held in streaming state. Each batch appends to a history table, finds the affected
    windows that qualify using only the rejections, and counts all transactions for just those windows.
    """
    window_duration, slide_duration = (
        f"{secs} seconds" for secs in (WINDOW_SECONDS, SLIDE_SECONDS)
    )
    slide_interval = seconds(SLIDE_SECONDS)
    last_slot_offset = seconds(WINDOW_SECONDS - SLIDE_SECONDS)
    week_expr = REJECT_WINDOWS.period_start()
    terminal_events = feed.where("terminal IS NOT NULL").selectExpr(
        "trans_id",
        "trans_date",
        "terminal",
        f"{REJECTED} AS rejected",
        f"if({REJECTED}, amt, NULL) AS rejected_amount",
    )

    def explode_offsets(time_column: str, sign: str, alias: str) -> str:
        timestamps = ", ".join(
            f"{time_column} {sign} {i} * {slide_interval}"
            for i in range(WINDOW_SECONDS // SLIDE_SECONDS)
        )
        return f"explode(array({timestamps})) AS {alias}"

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with_slots = batch.where("trans_date IS NOT NULL").withColumn(
            "slot", window("trans_date", slide_duration).start
        )
        appended = append_batch(draft, TERMINAL_ACTIVITY, with_slots)
        window_starts = explode_offsets("slot", "-", "window_start")
        by_terminal_week = appended.selectExpr(
            "terminal AS place", window_starts
        ).groupBy("place", expr(f"{week_expr} AS week"))
        bounds = [
            F.min("window_start").alias("first"),
            F.max("window_start").alias("last"),
        ]
        affected_ranges = materialize(by_terminal_week.agg(*bounds), "visits")

        def filter_affected(windows: DataFrame) -> DataFrame:
            join_condition = f"terminal = place AND {week_expr} = week AND window_start BETWEEN first AND last"
            return skew_join(
                windows, affected_ranges, expr(join_condition), "left_semi"
            )

        slot_bounds = affected_ranges.selectExpr(
            f"explode(array(first, last + {last_slot_offset})) AS slot"
        )
        history = draft.read_periods(
            TERMINAL_ACTIVITY, collect_periods(slot_bounds, TERMINAL_ACTIVITY)
        )
        qualifying_windows = (
            filter_affected(
                history.where("rejected").selectExpr(
                    "terminal", "rejected_amount", window_starts
                )
            )
            .groupBy("terminal", "window_start")
            .agg(
                count("*").alias("rejects"),
                F.sum("rejected_amount").alias("rejected_amount"),
            )
            .where(f"rejects >= {MIN_WINDOW_REJECTS}")
        )
        window_slots = materialize(
            qualifying_windows.selectExpr(
                "*", explode_offsets("window_start", "+", "slot")
            ),
            "piles",
        )
        window_events = skew_join(
            history.select("terminal", "slot"),
            window_slots,
            ["terminal", "slot"],
            "inner",
        )
        new_windows = window_events.groupBy(*qualifying_windows.columns).agg(
            count("*").alias("transactions")
        )
        stale_windows = draft.read_part(
            REJECT_WINDOWS,
            filter_affected,
            collect_periods(affected_ranges, REJECT_WINDOWS, "first"),
        )
        apply_revision(draft, REJECT_WINDOWS, Revision(stale_windows, new_windows))

    return publish_batches(
        deduplicate_stream(terminal_events),
        warehouse,
        REJECT_WINDOWS,
        process_batch,
        every,
    )


def start_card_sessions(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``card_sessions`` by sessionizing each card's transactions with a 20-minute inactivity gap.

    Each batch is merged only with its cards' nearby sessions; a late-arriving row may merge two sessions into one.
    Sessions are partitioned by the week they end in, so only weeks from the batch's earliest row onward are read.
    """
    gap = seconds(SESSION_GAP_SECONDS)
    aggregations = dict.fromkeys(["transactions", "rejects", "amount"], "sum")
    single_event_sessions = feed.where(HAS_CARD_AND_TIME).selectExpr(
        "trans_id",
        "card_num",
        f"trans_date AS {START}",
        f"trans_date AS {END}",
        "1 AS transactions",
        f"if({REJECTED}, 1, 0) AS rejects",
        "amt AS amount",
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        incoming = materialize(batch.drop("trans_id"), "arrivals")

        def merge_incoming(existing: DataFrame) -> DataFrame:
            return merge_sessions(
                existing.unionByName(incoming),
                "card_num",
                SESSION_GAP_SECONDS,
                aggregations,
                stored=True,
            )

        def read_affected_sessions(weeks: list[str]) -> DataFrame:
            if not weeks:
                return draft.read_periods(CARD_SESSIONS, [])
            by_card_day = incoming.groupBy(
                col("card_num").alias("card"), to_date(START).alias("day")
            )
            daily_ranges = by_card_day.agg(
                F.min(START).alias("first"), F.max(END).alias("last")
            )
            affected_ranges = materialize(daily_ranges.drop("day"), "visits")
            within_gap = expr(
                f"card_num = card AND {END} >= first - {gap} AND {START} <= last + {gap}"
            )
            return draft.read_part(
                CARD_SESSIONS,
                lambda df: skew_join(df, affected_ranges, within_gap, "left_semi"),
                weeks,
            )

        if batch_weeks := collect_periods(incoming, CARD_SESSIONS, f"{START} - {gap}"):
            weeks = [
                week
                for week in draft.folders_per_period(CARD_SESSIONS)
                if week >= batch_weeks[0]
            ]
            apply_derived_revision(
                draft, CARD_SESSIONS, read_affected_sessions(weeks), merge_incoming
            )

    return publish_batches(
        deduplicate_stream(single_event_sessions),
        warehouse,
        CARD_SESSIONS,
        process_batch,
        every,
    )


def attempt_timelines(transactions: DataFrame) -> Timelines:
    """Order each card's rejected and successful transactions by time, with successes first on ties."""
    attempts = transactions.selectExpr("*", f"{REJECTED} AS is_reject")
    timelines = Timelines.of(
        attempts, "card_num", ["trans_date", "is_reject", "trans_id"]
    )
    return timelines.where(f"{HAS_CARD_AND_TIME} AND ({SUCCEEDED} OR {REJECTED})")


def reject_retries(attempts: Timelines) -> DataFrame:
    """Return each rejection with the card's first strictly later success within 20 minutes, if any."""
    in_retry_window = within_seconds("trans_date", "success.trans_date", RETRY_SECONDS)
    retry_columns = [
        f"if({in_retry_window}, success.{name}, NULL) AS retry_{name}"
        for name in _ATTEMPT
    ]
    return (
        attempts.reversed()
        .distinct("amt")
        .with_latest({"success": f"if(is_reject, NULL, struct({', '.join(_ATTEMPT)}))"})
        .rows.where("is_reject")
        .selectExpr("trans_id", "card_num", "trans_date", "amt", *retry_columns)
    )


def start_reject_retries(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain ``reject_retries`` as the result of :func:`reject_retries` over all transactions so far."""
    view = CardView(
        REJECT_RETRIES,
        reject_retries,
        RETRY_SECONDS,
        looks_ahead=True,
        timelines=attempt_timelines,
    )
    return view.start(
        feed.select("card_num", *_ATTEMPT, "oper_result"), warehouse, every
    )
