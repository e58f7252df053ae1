"""Time ranges of card history affected by new transactions.

A rule with a bounded time window can only change its result within that window of a new row. Storing one
range per card and day turns the range join into an equi-join with at most one match per row.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.functions.times import seconds
from cardwatch.operators.joins import bloom_prefilter, skew_join
from cardwatch.schemas import Table
from cardwatch.session import materialize
from cardwatch.sources.tables import collect_periods


@dataclass(frozen=True)
class CardTimeRanges:
    """One time range per card and day, covering its new transactions.

    Each range runs from ``before`` seconds before the first new transaction to ``after`` seconds after the last.
    A null card number is treated as its own card; rows with a null timestamp are outside every range.
    """

    stretches: DataFrame
    before: int
    after: int

    @classmethod
    def around(cls, new_txns: DataFrame, window_seconds: int) -> CardTimeRanges:
        """Build ranges covering everything within ``window_seconds`` of a new transaction on the same card."""
        first_day, last_day = (
            f"unix_date(date(trans_date {sign} {seconds(window_seconds)}))"
            for sign in "-+"
        )
        ranges = (
            new_txns.selectExpr(
                "card_num AS _card",
                "trans_date",
                f"explode(sequence({first_day}, {last_day})) _day",
            )
            .groupBy("_card", "_day")
            .agg(expr("min(trans_date) AS _first"), expr("max(trans_date) AS _last"))
        )
        return cls(materialize(ranges, "stretches"), window_seconds, window_seconds)

    def from_arrivals_on(self) -> CardTimeRanges:
        return replace(self, before=0)

    def up_to_arrivals(self) -> CardTimeRanges:
        return replace(self, after=0)

    def periods(self, table: Table) -> list[str]:
        """Return the table's periods that overlap these ranges."""
        return collect_periods(self.stretches, table, "date_from_unix_date(_day)")

    def picked_from(self, history: DataFrame) -> DataFrame:
        """Apply :meth:`inside` to a large history; a Bloom filter drops most other cards and days before shuffling."""
        card_days = self.stretches.select("_card", "_day")
        return self.inside(
            bloom_prefilter(
                history, ["card_num", "unix_date(date(trans_date))"], card_days
            )
        )

    def inside(self, df: DataFrame, time: str = "trans_date") -> DataFrame:
        in_range = f"{time} >= _first - {seconds(self.before)} AND {time} <= _last + {seconds(self.after)}"
        condition = (
            f"card_num <=> _card AND unix_date(date({time})) = _day AND {in_range}"
        )
        return skew_join(df, self.stretches, expr(condition), "left_semi")
