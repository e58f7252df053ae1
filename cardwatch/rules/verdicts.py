"""Evaluate all four rules per distinct transaction, for counting, ranking and alerting.

Unlike in the report, each transaction is evaluated once, regardless of how often it was loaded or how many
holders its card links to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwatch.operators.scopes import CardTimeRanges
from cardwatch.operators.timelines import Timelines
from cardwatch.rules.documents import (
    DOCUMENT_EVENT_TYPE,
    DOCUMENT_FLAGS,
    get_card_cutoff_dates,
    find_document_hits,
)
from cardwatch.rules.sequences import (
    CARD_ORDER,
    LONGEST_LOOKBACK_SECONDS,
    SEQUENCE_EVENT_TYPES,
    SEQUENCE_FLAGS,
    card_timelines,
    explode_event_types,
    find_sequence_hits,
    with_rule_inputs,
)
from cardwatch.schemas import FACT_TRANSACTIONS
from cardwatch.session import materialize
from cardwatch.sources.tables import Tables

FLAGS = ("blacklisted", "passport_expired", "account_expired", "city_hop", "probing")
IS_SUSPICIOUS = f"({' OR '.join(FLAGS)})"

# One expression per event type a transaction can have at the same time. Each is null if its rule doesn't match.
EVENT_TYPE_EXPRS = (DOCUMENT_EVENT_TYPE, *SEQUENCE_EVENT_TYPES)


def evaluate_rules(
    timelines: Timelines,
    terminals: DataFrame,
    cutoff_dates: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per distinct transaction with the five :data:`FLAGS` and the extra columns in ``keep``.

    ``cutoff_dates`` is the output of :func:`~cardwatch.rules.documents.get_card_cutoff_dates`.
    """
    inputs_df = with_rule_inputs(timelines, terminals, keep).join(cutoff_dates).rows
    return inputs_df.selectExpr(
        "card_num", *CARD_ORDER, "amt", *keep, *DOCUMENT_FLAGS, *SEQUENCE_FLAGS
    )


def evaluate_stored_transactions(tables: Tables, keep: Sequence[str] = ()) -> DataFrame:
    """Run :func:`evaluate_rules` on all stored transactions, using the stored dimensions."""
    return evaluate_rules(
        card_timelines(tables.transactions),
        tables.terminals,
        get_card_cutoff_dates(tables),
        keep,
    )


def extract_hits(evaluated_df: DataFrame) -> DataFrame:
    """Return one row per evaluated transaction and matching ``event_type``."""
    return explode_event_types(evaluated_df, EVENT_TYPE_EXPRS).drop(*FLAGS)


def find_candidate_new_hits(tables: Tables, changed_df: DataFrame | None) -> DataFrame:
    """Return ``trans_id``, ``event_type`` and ``event_dt`` for hits that may be new since the last evaluation.

    ``changed_df`` holds the transactions that arrived, or whose city changed, since then; None means all of them.
    Rules 3 and 4 sort only the hours around those transactions. Rules 1 and 2 need no sort and scan the full history,
    because a backdated blacklist entry can make any transaction suspicious.
    """
    hit_columns = ["trans_id", "event_type", "trans_date AS event_dt"]
    if changed_df is None:
        return extract_hits(evaluate_stored_transactions(tables)).selectExpr(
            *hit_columns
        )
    time_ranges = CardTimeRanges.around(changed_df, LONGEST_LOOKBACK_SECONDS)
    history = tables.read_periods(
        FACT_TRANSACTIONS, time_ranges.periods(FACT_TRANSACTIONS)
    )
    affected_timelines = card_timelines(
        materialize(time_ranges.inside(history), "affected-history")
    )
    sequence_hits = time_ranges.from_arrivals_on().inside(
        find_sequence_hits(affected_timelines, tables.terminals)
    )
    document_hits = find_document_hits(
        tables.transactions, get_card_cutoff_dates(tables)
    )
    return sequence_hits.selectExpr(*hit_columns).union(
        document_hits.selectExpr(*hit_columns).distinct()
    )
