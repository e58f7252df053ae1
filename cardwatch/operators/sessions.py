"""Sessionize each key's activity using an inactivity gap."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.functions.times import seconds, time_bucket
from cardwatch.operators.timelines import Timelines

START = "session_start"
END = "session_end"


def merge_sessions(
    intervals: DataFrame,
    key: str,
    gap_seconds: int,
    agg_funcs: Mapping[str, str],
    stored: bool = False,
) -> DataFrame:
    """Merge each key's intervals (:data:`START` to :data:`END`) that overlap or are at most ``gap_seconds`` apart.

    Intervals may be single events or existing sessions. ``agg_funcs`` maps each additional column to the name of an
    aggregate function that can merge its own partial results, such as ``sum``. Intervals that start in the same
    gap-sized time bucket always share a session and are pre-aggregated before the window shuffle, so the number of
    buckets bounds the row count of the hottest key. Pre-aggregation requires an extra shuffle. ``stored`` intervals
    are cheap to sample, so only their hot keys are pre-aggregated.
    """
    agg_exprs = [
        expr(f"{func}({name}) AS {name}")
        for name, func in {START: "min", END: "max", **agg_funcs}.items()
    ]

    def pre_aggregate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key, expr(f"{time_bucket(START, gap_seconds)} AS _slot"))
            .agg(*agg_exprs)
            .drop("_slot")
        )

    window_spec = f"PARTITION BY {key} ORDER BY {START}"
    prev_max_end = f"max({END}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        (
            Timelines.of(intervals, key, [START]).thinned(pre_aggregate).rows
            if stored
            else pre_aggregate(intervals)
        )
        .selectExpr("*", f"{START} - {prev_max_end} > {seconds(gap_seconds)} AS _opens")
        .selectExpr(
            "*",
            f"count_if(_opens) OVER ({window_spec} RANGE UNBOUNDED PRECEDING) AS _session",
        )
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
