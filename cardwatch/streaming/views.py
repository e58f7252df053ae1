"""Incrementally maintained views over each card's ordered transactions, with support for late-arriving data.

A late row can fall between two others and raise or retract an alert, so the full history must remain available.
Keyed state would hold a hot card's entire history in one task. Instead, the history is a time-partitioned
table, and each batch recomputes and writes only the time ranges around its own rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.scopes import CardTimeRanges
from cardwatch.operators.timelines import Timelines
from cardwatch.rules.sequences import card_timelines
from cardwatch.schemas import FACT_TRANSACTIONS, Table
from cardwatch.session import materialize
from cardwatch.sources.warehouse import Draft, Warehouse
from cardwatch.streaming.runner import (
    Revision,
    append_batch,
    publish_batches,
    apply_revision,
)


@dataclass(frozen=True)
class CardView:
    """A materialized view with ``card_num`` and a time column, derived by ``compute`` from per-card ``timelines``.

    Each row may depend only on its card's transactions up to ``reach_seconds`` before its timestamp, or after it
    if ``looks_ahead`` is set.
    """

    table: Table
    compute: Callable[[Timelines], DataFrame]
    reach_seconds: int
    looks_ahead: bool = False
    timelines: Callable[[DataFrame], Timelines] = card_timelines

    def revision(
        self, draft: Draft, history_table: Table, transactions: DataFrame
    ) -> Revision:
        """Recompute the rows that may be affected by ``transactions``, which must already be in ``history_table``."""
        input_ranges = CardTimeRanges.around(transactions, self.reach_seconds)
        periods = input_ranges.periods(self.table)
        history_periods = (
            periods
            if history_table.period == self.table.period
            else input_ranges.periods(history_table)
        )
        history = materialize(
            input_ranges.picked_from(
                draft.read_periods(history_table, history_periods)
            ),
            "affected-history",
        )
        affected_ranges = (
            input_ranges.up_to_arrivals()
            if self.looks_ahead
            else input_ranges.from_arrivals_on()
        )
        filter_affected = partial(affected_ranges.inside, time=self.table.time_column)
        return Revision(
            draft.read_part(self.table, filter_affected, periods),
            filter_affected(self.compute(self.timelines(history))),
        )

    def start(
        self, feed: DataFrame, warehouse: Warehouse, every: str | None
    ) -> StreamingQuery:
        """Maintain the view from a transaction stream. The history table takes its columns from ``feed``."""
        column_types = {name: FACT_TRANSACTIONS.types[name] for name in feed.columns}
        history_table = Table(
            f"{self.table.name}_history", column_types, "trans_date", self.table.period
        )

        def process_batch(draft: Draft, batch: DataFrame) -> None:
            apply_revision(
                draft,
                self.table,
                self.revision(
                    draft, history_table, append_batch(draft, history_table, batch)
                ),
            )

        return publish_batches(
            feed.where("trans_date IS NOT NULL"),
            warehouse,
            self.table,
            process_batch,
            every,
        )
