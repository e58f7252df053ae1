"""Sums over trailing time windows, computed in linear time regardless of the number of rows per window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardwatch.functions.times import seconds
from cardwatch.operators.timelines import Timelines
from cardwatch.session import materialize

# Order of events with the same timestamp: rows enter the window, the window is read, rows leave it.
_ENTER, _READ, _LEAVE = range(3)


class TrailingSum(NamedTuple):
    """A non-null expression, summed from ``seconds`` before a row's timestamp up to that timestamp, inclusive."""

    value: str
    seconds: int


def with_trailing_sums(
    timelines: Timelines, sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Add the sums to each row. The first order column must be a timestamp; rows that tie on it share a window."""
    result = _sum_by_prefix_difference(
        timelines.ordinary, timelines.key, timelines.order[0], sums
    )
    if timelines.busy is None:
        return result
    hot_df = materialize(
        timelines.busy.select(*timelines.ordinary.columns), "busy-rows"
    )
    return result.unionByName(
        _sum_by_sweep_line(hot_df, timelines.key, timelines.order, sums)
    )


def _sum_by_prefix_difference(
    df: DataFrame, key: str, time: str, sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Subtract two cumulative sums, because Spark would recompute a sliding frame for every row."""

    def cumsum(value: str, frame_end: str) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"coalesce(sum({value}) OVER (PARTITION BY {key} ORDER BY {time} {frame}), 0)"

    differences = [
        f"{cumsum(value, 'CURRENT ROW')} - {cumsum(value, f'INTERVAL {duration}.000001 SECONDS PRECEDING')} AS {name}"
        for name, (value, duration) in sums.items()
    ]
    return df.selectExpr("*", *differences)


def _sum_by_sweep_line(
    df: DataFrame, key: str, order: Sequence[str], sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Emit enter and leave events for each row, turning trailing sums into running sums that can be sliced."""
    time, *tie_breakers = order

    def build_event(delay: int, phase: int, deltas: Mapping[str, str]) -> str:
        delta_fields = ", ".join(
            f"{deltas.get(name, 0)} AS _change_{name}" for name in sums
        )
        return f"struct({time} + {seconds(delay)} AS _at, {phase} AS _phase, {delta_fields})"

    events = [
        build_event(0, _ENTER, {name: value for name, (value, _) in sums.items()}),
        build_event(0, _READ, {}),
    ]
    for delay in sorted({spec.seconds for spec in sums.values()}):
        leave_deltas = {
            name: f"-({value})"
            for name, (value, duration) in sums.items()
            if duration == delay
        }
        events.append(build_event(delay, _LEAVE, leave_deltas))
    events_df = df.selectExpr("*", f"inline(array({', '.join(events)}))")
    return (
        Timelines.of(events_df, key, ["_at", "_phase", *tie_breakers])
        .with_running_sums({name: f"_change_{name}" for name in sums})
        .rows.where(f"_phase = {_READ}")
        .selectExpr(*df.columns, *sums)
    )
