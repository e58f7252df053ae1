"""All four fraud rules applied to a transaction stream, with streaming updates to the dimensions and blacklist.

After each batch, ``live_alerts`` matches a full evaluation of the rules on the current warehouse. A backdated
blacklist entry therefore raises alerts on past transactions, a renewed passport retracts them, and a card may
arrive before or after its first transaction. Terminals are upserted but never deleted, since a stream can't
tell when a daily snapshot is complete. A redelivered transaction keeps its first stored version; if one batch
contains several versions, the one whose values sort lowest is stored.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.joins import bloom_prefilter, skew_join, union_all
from cardwatch.operators.timelines import Timelines
from cardwatch.rules import INVALID_PASSPORT, EXPIRED_ACCOUNT
from cardwatch.rules.documents import (
    CUTOFF_DATE_COLUMNS,
    get_card_cutoff_dates,
    find_document_hits,
)
from cardwatch.rules.links import filter_by_relocated_terminals
from cardwatch.rules.sequences import (
    CARD_ORDER,
    LONGEST_LOOKBACK_SECONDS,
    card_timelines,
    find_sequence_hits,
)
from cardwatch.rules.verdicts import extract_hits, evaluate_rules
from cardwatch.schemas import (
    DATE,
    DIM_ACCOUNTS,
    DIM_CARDS,
    DIM_CLIENTS,
    DIM_TERMINALS,
    DIMENSIONS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    FACTS_AND_DIMENSIONS,
    TEXT,
    WEEK,
    Table,
)
from cardwatch.session import materialize, run_concurrently
from cardwatch.sources.tables import DataFrameTables, build_key_range_predicate
from cardwatch.sources.warehouse import Draft, Snapshot, Warehouse
from cardwatch.streaming.alerts import DOCUMENT_ALERTS
from cardwatch.streaming.dimensions import prepare_upserts, upsert
from cardwatch.streaming.runner import (
    Revision,
    append_batch,
    publish_batches,
    apply_revision,
)
from cardwatch.streaming.views import CardView

LIVE_ALERTS = Table(
    "live_alerts", DOCUMENT_ALERTS.types, time_column="event_dt", period=WEEK
)
CARD_CUTOFF_DATES = Table(
    "live_card_limits", {"card_num": TEXT, **dict.fromkeys(CUTOFF_DATE_COLUMNS, DATE)}
)

_DIMENSION_BY_TABLE = {dimension.table: dimension for dimension in DIMENSIONS}
_IS_DOCUMENT_EVENT = f"event_type IN ('{INVALID_PASSPORT}', '{EXPIRED_ACCOUNT}')"
# Join path from the blacklist to the cards, as (referenced table, referencing table, foreign key).
_JOIN_PATH = (
    (FACT_BLACKLIST, DIM_CLIENTS, "passport_num"),
    (DIM_CLIENTS, DIM_ACCOUNTS, "client"),
    (DIM_ACCOUNTS, DIM_CARDS, "account_num"),
)


def start_live_alerts(
    feeds: Mapping[Table, DataFrame], warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the facts, dimensions and ``live_alerts``, publishing them atomically after each batch.

    ``feeds`` maps any of the fact and dimension tables to a stream with that table's columns.
    On first start, the job backfills alerts for the transactions already in the warehouse.
    """
    for table in feeds.keys() & _DIMENSION_BY_TABLE.keys():
        prepare_upserts(warehouse, _DIMENSION_BY_TABLE[table])
    if warehouse.missing(LIVE_ALERTS):
        with warehouse.update() as draft:
            draft.create(*FACTS_AND_DIMENSIONS)
            cutoff_dates = draft.replace(
                CARD_CUTOFF_DATES, get_card_cutoff_dates(draft)
            )
            rule_results = evaluate_rules(
                card_timelines(draft.transactions), draft.terminals, cutoff_dates
            )
            draft.replace(LIVE_ALERTS, _to_alerts(extract_hits(rule_results)))
    combined_feed = union_all(
        table.conform(feed).select(struct("*").alias(table.name))
        for table, feed in feeds.items()
    )
    return publish_batches(
        combined_feed, warehouse, LIVE_ALERTS, partial(_apply_batch, warehouse), every
    )


def _to_alerts(hits: DataFrame) -> DataFrame:
    return LIVE_ALERTS.conform(hits.withColumnRenamed("trans_date", "event_dt"))


def _apply_batch(warehouse: Warehouse, draft: Draft, batch: DataFrame) -> None:
    """Write a batch, then evaluate the rules on its transactions and on any stored transactions it may affect."""
    before = warehouse.as_of(draft.version)
    incoming = _split_batch_by_table(materialize(batch, "live-batch"))

    def write_table(table: Table) -> DataFrame:
        if table in _DIMENSION_BY_TABLE:
            return upsert(_DIMENSION_BY_TABLE[table], draft, incoming[table])
        is_transactions = table is FACT_TRANSACTIONS
        return append_batch(
            draft,
            table,
            (
                _filter_new_transactions(before, incoming[table])
                if is_transactions
                else incoming[table]
            ),
        )

    written = dict(
        zip(
            incoming,
            run_concurrently(
                draft.spark, [partial(write_table, table) for table in incoming]
            ),
        )
    )
    builders = [
        partial(build, before, draft, written)
        for build in (_build_document_revisions, _build_sequence_revisions)
    ]
    if all_revisions := [
        revision
        for revisions in run_concurrently(draft.spark, builders)
        for revision in revisions
    ]:
        apply_revision(
            draft, LIVE_ALERTS, Revision(*map(union_all, zip(*all_revisions)))
        )


def _filter_new_transactions(snapshot: Snapshot, transactions: DataFrame) -> DataFrame:
    """Return one row per new id. All partitions are checked, as a redelivered row's timestamp may differ or be null."""
    value_columns = [
        name
        for name in FACT_TRANSACTIONS.columns
        if name not in ("trans_id", "update_dt")
    ]
    deduplicated = transactions.groupBy("trans_id").agg(
        F.min(struct("update_dt", *value_columns)).alias("row")
    )
    existing = snapshot.read_keys(FACT_TRANSACTIONS, transactions.select("trans_id"))
    existing_ids = (
        existing.where(build_key_range_predicate(transactions, "trans_id"))
        .select("trans_id")
        .distinct()
    )
    return deduplicated.join(existing_ids, "trans_id", "left_anti").select(
        "trans_id", "row.*"
    )


def _build_sequence_revisions(
    before: Snapshot, draft: Draft, written: Mapping[Table, DataFrame]
) -> list[Revision]:
    """Re-evaluate rules 3 and 4 around new transactions and transactions at relocated terminals."""
    affected = [written[FACT_TRANSACTIONS]] if FACT_TRANSACTIONS in written else []
    if DIM_TERMINALS in written:
        old_terminals, new_terminals = (
            snapshot.read_keys(DIM_TERMINALS, written[DIM_TERMINALS])
            for snapshot in (before, draft)
        )
        affected.append(
            filter_by_relocated_terminals(
                before.transactions, old_terminals, new_terminals
            )
        )
    if not affected:
        return []

    def compute_alerts(timelines: Timelines) -> DataFrame:
        return _to_alerts(find_sequence_hits(timelines, draft.terminals))

    view = CardView(LIVE_ALERTS, compute_alerts, LONGEST_LOOKBACK_SECONDS)
    stale_alerts, new_alerts = view.revision(
        draft, FACT_TRANSACTIONS, union_all(affected)
    )
    return [Revision(stale_alerts.where(f"NOT {_IS_DOCUMENT_EVENT}"), new_alerts)]


def _build_document_revisions(
    before: Snapshot, draft: Draft, written: Mapping[Table, DataFrame]
) -> list[Revision]:
    """Evaluate rules 1 and 2 on new transactions, and on stored ones from their card's earliest changed cutoff date."""
    stale_alerts = before.read_periods(LIVE_ALERTS, [])
    to_evaluate = []
    if FACT_TRANSACTIONS in written:
        to_evaluate.append(written[FACT_TRANSACTIONS])
    if affected_cards := _find_affected_cards(draft, written):
        changed_cards = _refresh_cutoff_dates(draft, union_all(affected_cards))
        if start_date := changed_cards.selectExpr("string(min(since))").first()[0]:

            def filter_affected(
                df: DataFrame, date_expr: str = "date(event_dt)"
            ) -> DataFrame:
                recent = df.where(f"{date_expr} >= DATE '{start_date}'")
                return skew_join(
                    recent,
                    changed_cards,
                    expr(f"card_num = card AND {date_expr} >= since"),
                    "left_semi",
                )

            stale_alerts = before.read_part(LIVE_ALERTS, filter_affected).where(
                _IS_DOCUMENT_EVENT
            )
            history = before.read_with_period(FACT_TRANSACTIONS, "day")
            affected_history = filter_affected(
                bloom_prefilter(history, ["card_num"], changed_cards.select("card")),
                "day",
            )
            deduplicated = affected_history.groupBy("card_num", *CARD_ORDER).agg(
                F.max("amt").alias("amt")
            )
            to_evaluate.append(materialize(deduplicated, "rejudged"))
    if not to_evaluate:
        return []
    transactions = union_all(to_evaluate)
    return [
        Revision(
            stale_alerts,
            _to_alerts(
                find_document_hits(
                    transactions,
                    draft.read_keys(CARD_CUTOFF_DATES, transactions.select("card_num")),
                )
            ),
        )
    ]


def _find_affected_cards(
    draft: Draft, written: Mapping[Table, DataFrame]
) -> list[DataFrame]:
    """Return the ``card_num`` of cards that were written or that reference a written row, directly or indirectly."""

    def get_written_keys(table: Table) -> list[DataFrame]:
        return [written[table].select(table.key)] if table in written else []

    keys = get_written_keys(FACT_BLACKLIST)
    for _, child_table, foreign_key in _JOIN_PATH:
        child_keys = (
            [
                draft.read_keys(child_table, union_all(keys).toDF(foreign_key)).select(
                    child_table.key
                )
            ]
            if keys
            else []
        )
        keys = [*child_keys, *get_written_keys(child_table)]
    return keys


def _refresh_cutoff_dates(draft: Draft, cards: DataFrame) -> DataFrame:
    """Recompute the cards' cutoff dates and return each changed ``card`` with its earliest affected date, ``since``."""
    related_rows = {DIM_CARDS: materialize(draft.read_keys(DIM_CARDS, cards), "linked")}

    def read_old_cutoffs() -> DataFrame:
        return materialize(
            draft.read_keys(
                CARD_CUTOFF_DATES, related_rows[DIM_CARDS].select("card_num")
            ),
            "old-limits",
        )

    def compute_new_cutoffs() -> DataFrame:
        for parent_table, child_table, foreign_key in reversed(_JOIN_PATH):
            keys = related_rows[child_table].select(foreign_key).toDF(parent_table.key)
            related_rows[parent_table] = materialize(
                draft.read_keys(parent_table, keys), "linked"
            )
        return materialize(
            get_card_cutoff_dates(DataFrameTables(draft.spark, related_rows)),
            "new-limits",
        )

    old_cutoffs, new_cutoffs = run_concurrently(
        draft.spark, [read_old_cutoffs, compute_new_cutoffs]
    )
    apply_revision(draft, CARD_CUTOFF_DATES, Revision(old_cutoffs, new_cutoffs))

    dates = (
        old_cutoffs.unionByName(new_cutoffs)
        .unpivot("card_num", list(CUTOFF_DATE_COLUMNS), "kind", "day")
        .dropna()
    )
    changed_dates = dates.groupBy(*dates.columns).count().where("count = 1")
    return materialize(
        changed_dates.groupBy("card_num").agg(F.min("day")).toDF("card", "since"),
        "changed-cards",
    )


def _split_batch_by_table(batch: DataFrame) -> dict[Table, DataFrame]:
    """Split a batch with one struct column per feed into one DataFrame per table, skipping empty feeds."""
    row_counts = (
        batch.agg(*[count(name).alias(name) for name in batch.columns]).first().asDict()
    )
    return {
        table: batch.where(f"{table.name} IS NOT NULL").select(f"{table.name}.*")
        for table in FACTS_AND_DIMENSIONS
        if row_counts.get(table.name)
    }
