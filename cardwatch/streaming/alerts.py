"""Fraud rules applied to a transaction stream with static dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.timelines import Timelines
from cardwatch.rules.documents import get_card_cutoff_dates, find_document_hits
from cardwatch.rules.sequences import (
    CARD_ORDER,
    CITY_HOP_SECONDS,
    PROBING_SECONDS,
    find_city_hops,
    find_probing_hits,
)
from cardwatch.schemas import MONEY, TEXT, TIMESTAMP, WEEK, Table
from cardwatch.session import materialize
from cardwatch.sources.tables import Tables, collect_periods
from cardwatch.sources.warehouse import Draft, Warehouse
from cardwatch.streaming.runner import append_batch, publish_batches
from cardwatch.streaming.views import CardView

DOCUMENT_ALERTS = Table(
    "document_alerts",
    {
        "trans_id": TEXT,
        "event_type": TEXT,
        "event_dt": TIMESTAMP,
        "card_num": TEXT,
        "amt": MONEY,
    },
    time_column="event_dt",
    period=WEEK,
)
CITY_HOP_ALERTS = Table(
    "city_hop_alerts",
    {
        "trans_id": TEXT,
        "card_num": TEXT,
        "event_dt": TIMESTAMP,
        "city": TEXT,
        "prev_trans_id": TEXT,
        "prev_city": TEXT,
    },
    time_column="event_dt",
    period=WEEK,
)
PROBING_ALERTS = Table(
    "probing_alerts",
    {
        "trans_id": TEXT,
        "card_num": TEXT,
        "event_dt": TIMESTAMP,
        "amt": MONEY,
        "first_amt": MONEY,
        "second_amt": MONEY,
    },
    time_column="event_dt",
    period=WEEK,
)

_ALERT_COLUMNS = ("trans_id", "card_num", "trans_date AS event_dt")


def start_document_alerts(
    feed: DataFrame, dimensions: Tables, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append an alert to ``document_alerts`` for each incoming transaction that matches rule 1 or 2.

    The query is stateless: a duplicate falls in the same weekly partition as its original, so new alerts are
    deduplicated against that partition.
    """
    cutoff_dates = materialize(get_card_cutoff_dates(dimensions), "card-limits")

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        hits = find_document_hits(batch, cutoff_dates).selectExpr(
            *_ALERT_COLUMNS, "event_type", "amt"
        )
        alerts = materialize(hits.distinct(), "document-alerts")
        existing = draft.read_keys(
            DOCUMENT_ALERTS,
            alerts.select("trans_id"),
            collect_periods(alerts, DOCUMENT_ALERTS),
        )
        append_batch(
            draft, DOCUMENT_ALERTS, alerts.join(existing, "trans_id", "left_anti")
        )

    return publish_batches(
        feed.select("card_num", *CARD_ORDER, "amt"),
        warehouse,
        DOCUMENT_ALERTS,
        process_batch,
        every,
    )


def start_city_hop_alerts(
    feed: DataFrame, dimensions: Tables, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain ``city_hop_alerts`` as the result of rule 3 over all transactions so far."""

    def compute_alerts(timelines: Timelines) -> DataFrame:
        return find_city_hops(timelines, dimensions.terminals).selectExpr(
            *_ALERT_COLUMNS, "city", "prev_trans_id", "prev_city"
        )

    view = CardView(CITY_HOP_ALERTS, compute_alerts, CITY_HOP_SECONDS)
    return view.start(
        feed.select("card_num", *CARD_ORDER, "amt", "terminal"), warehouse, every
    )


def start_amount_probing_alerts(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain ``probing_alerts`` as the result of rule 4 over all transactions so far."""

    def compute_alerts(timelines: Timelines) -> DataFrame:
        return find_probing_hits(timelines).selectExpr(
            *_ALERT_COLUMNS, "amt", "prev2_amt AS first_amt", "prev_amt AS second_amt"
        )

    view = CardView(PROBING_ALERTS, compute_alerts, PROBING_SECONDS)
    return view.start(
        feed.select("card_num", *CARD_ORDER, "amt", "oper_result"), warehouse, every
    )
