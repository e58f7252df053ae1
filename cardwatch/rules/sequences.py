"""Rules 3 and 4, which compare a transaction with the card's previous ones.

Every transaction on a card counts as "previous", regardless of result or type, so rows are filtered only
after the lag columns are computed. Timestamp ties are broken by ``trans_id``. A row with a null timestamp is
never a hit and never contributes to one.

Duplicate rows count once, unless ``count_copies`` keeps them in the sequence. In that case, a duplicated
rejection right before a success breaks the run of strictly decreasing amounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwatch.functions.times import within_seconds
from cardwatch.functions.transactions import REJECT, SUCCEEDED
from cardwatch.operators.timelines import Timelines
from cardwatch.rules import AMOUNT_PROBING, CITY_HOP
from cardwatch.rules.links import with_city

# The rules' time limits, both inclusive.
CITY_HOP_SECONDS = 3600
PROBING_SECONDS = 1200
LONGEST_LOOKBACK_SECONDS = max(CITY_HOP_SECONDS, PROBING_SECONDS)

CARD_ORDER = ("trans_date", "trans_id")
RULE_INPUT_COLUMNS = ("amt", "oper_result", "city")
LAG_PREFIXES = ("prev", "prev2")


def card_timelines(transactions: DataFrame) -> Timelines:
    """Build per-card timelines, ordered by transaction time and ID."""
    return Timelines.of(transactions, "card_num", CARD_ORDER)


def is_city_hop(limit_seconds: int = CITY_HOP_SECONDS, city: str = "city") -> str:
    """Return a non-null SQL predicate for rule 3. Requires the previous row's time and city."""
    return f"(({city} <> prev_{city} AND {within_seconds('prev_trans_date', 'trans_date', limit_seconds)}) IS TRUE)"


def is_probing(limit_seconds: int = PROBING_SECONDS) -> str:
    """Return a non-null SQL predicate for rule 4. Requires the time, amount and result of the previous two rows."""
    results_match = f"prev2_oper_result = '{REJECT}' AND prev_oper_result = '{REJECT}' AND {SUCCEEDED}"
    decreasing = "prev2_amt > prev_amt AND prev_amt > amt"
    return f"(({results_match} AND {decreasing} AND {within_seconds('prev2_trans_date', 'trans_date', limit_seconds)}) IS TRUE)"


# Flag expressions over the output of :func:`with_rule_inputs`, and the event types derived from those flags.
SEQUENCE_FLAGS = (f"{is_city_hop()} AS city_hop", f"{is_probing()} AS probing")
SEQUENCE_EVENT_TYPES = (
    f"if(city_hop, '{CITY_HOP}', NULL)",
    f"if(probing, '{AMOUNT_PROBING}', NULL)",
)


def find_city_hops(
    timelines: Timelines, terminals: DataFrame, limit_seconds: int = CITY_HOP_SECONDS
) -> DataFrame:
    """Return the distinct transactions that match rule 3, with the previous transaction's ID, time and city.

    No deduplication is needed: a duplicate sorts right after its original, so it neither creates nor hides a hop.
    """
    enriched = timelines.transform(with_city, terminals).folded("amt", "city", copies=1)
    return enriched.with_previous([*CARD_ORDER, "city"]).rows.where(
        is_city_hop(limit_seconds)
    )


def find_probing_hits(
    timelines: Timelines,
    limit_seconds: int = PROBING_SECONDS,
    count_copies: bool = False,
) -> DataFrame:
    """Return the distinct transactions that match rule 4, with the times and amounts of the two preceding rejections."""
    return _with_previous_two(
        timelines, ["amt", "oper_result"], [], count_copies
    ).rows.where(is_probing(limit_seconds))


def with_rule_inputs(
    timelines: Timelines,
    terminals: DataFrame,
    keep: Sequence[str] = (),
    count_copies: bool = False,
) -> Timelines:
    """Add the city and lag columns for both rules using a single sort, retaining the extra columns in ``keep``."""
    return _with_previous_two(
        timelines.transform(with_city, terminals),
        RULE_INPUT_COLUMNS,
        keep,
        count_copies,
    )


def find_sequence_hits(timelines: Timelines, terminals: DataFrame) -> DataFrame:
    """Return one row per distinct transaction and matching ``event_type`` for rules 3 and 4."""
    inputs_df = with_rule_inputs(timelines, terminals).rows
    return explode_event_types(
        inputs_df.selectExpr("card_num", *CARD_ORDER, "amt", *SEQUENCE_FLAGS),
        SEQUENCE_EVENT_TYPES,
    )


def explode_event_types(df: DataFrame, event_type_exprs: Sequence[str]) -> DataFrame:
    """Explode ``event_type_exprs`` into an ``event_type`` column, with one row per non-null value."""
    exploded_df = df.selectExpr(
        "*", f"explode(array({', '.join(event_type_exprs)})) AS event_type"
    )
    return exploded_df.where("event_type IS NOT NULL")


def _with_previous_two(
    timelines: Timelines,
    lag_columns: Sequence[str],
    keep: Sequence[str],
    count_copies: bool,
) -> Timelines:
    # Three copies of a row are enough: from the third on, every copy has the same two preceding rows.
    collapsed = (
        timelines.folded(*lag_columns, *keep, copies=3)
        if count_copies
        else timelines.distinct(*lag_columns, *keep)
    )
    return collapsed.with_previous(["trans_date", *lag_columns], LAG_PREFIXES)
