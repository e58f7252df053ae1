"""Skew-tolerant window functions that never process a hot key in a single task.

A standard window sorts all rows of a key in one task, which never finishes when one card holds a third of
the table. Here ordinary keys use a standard window, with a single shuffle however many steps follow. Hot
keys are windowed per slice, and the state a slice needs from preceding slices (their last rows, their sums)
comes from a broadcast table with one row per slice. The number of slices is bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardwatch.operators.joins import repeat_rows, skew_join
from cardwatch.operators.slices import SLICE, SplitPoints, find_split_points

Transform = Callable[[DataFrame], DataFrame]

_STANDS_FOR = "_stands_for"


@dataclass(frozen=True)
class Timelines:
    """Rows partitioned by ``key`` and sorted by ``order``, nulls first. Null is treated as a regular key.

    The last order column is a non-null id. Rows that are equal on all order columns are versions of the same
    record: they always share a slice, and are sorted by the tie-breaker columns in ``ties``.
    """

    key: str
    order: Sequence[str]
    ordinary: DataFrame
    busy: DataFrame | None = None
    cuts: SplitPoints | None = None
    backwards: bool = False
    ties: Sequence[str] = ()

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> Timelines:
        """Build timelines, eagerly counting and sampling ``df``. Prefer a plain scan; add filters and joins later."""
        split_points = find_split_points(df, key, order)
        if split_points is None:
            return cls(key, order, df)
        is_hot = split_points.is_busy()
        return cls(
            key,
            order,
            df.where(~is_hot),
            split_points.with_slice(df.where(is_hot)),
            split_points,
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.busy is None
            else self.ordinary.unionByName(self.busy.drop(SLICE, _STANDS_FOR))
        )

    def reversed(self) -> Timelines:
        """Reverse the sort order, so that "previous" and "latest" look ahead."""
        return replace(self, backwards=not self.backwards)

    def transform(self, func: Callable[..., DataFrame], *args) -> Timelines:
        """Apply a transformation that processes each row or each key independently."""
        return self._apply(lambda df: func(df, *args))

    def thinned(self, func: Transform) -> Timelines:
        """Apply a transformation to hot keys only. It must reduce each to few enough rows for a standard window."""
        return self._apply(lambda df: df, func)

    def where(self, condition: str) -> Timelines:
        return self.transform(lambda df: df.where(condition))

    def join(self, other: DataFrame) -> Timelines:
        """Left-join ``other`` on the key. After a window, ordinary rows need no additional shuffle or sort."""
        return self._apply(
            lambda df: df.join(other, self.key, "left"),
            lambda df: skew_join(df, other.where(self.cuts.is_busy()), self.key),
        )

    def distinct(self, *columns: str) -> Timelines:
        """Deduplicate on the key and order, keeping the row with the greatest ``columns``. Drops other columns."""
        dedup_cols = [*self.order, self.key]

        def deduplicate_by_window(df: DataFrame) -> DataFrame:
            offset_func = "lag" if self.backwards else "lead"
            over = replace(self, ties=columns)._over(self.key)
            is_dup = " AND ".join(
                f"{offset_func}({name}) {over} <=> {name}" for name in self.order
            )
            return (
                df.selectExpr(*dedup_cols, *columns, f"{is_dup} AS _outdone")
                .where("NOT _outdone")
                .drop("_outdone")
            )

        def deduplicate_by_aggregation(df: DataFrame) -> DataFrame:
            max_row = expr(f"max(struct({', '.join([*columns, SLICE])})) AS _one")
            return (
                df.groupBy(*dedup_cols).agg(max_row).selectExpr(*dedup_cols, "_one.*")
            )

        return self._apply(deduplicate_by_window, deduplicate_by_aggregation)

    def folded(self, *columns: str, copies: int) -> Timelines:
        """Select the key, order and ``columns``, for steps that need at most ``copies`` duplicates of a row.

        Duplicates can't be split across slices, so for hot keys the last retained one carries the weight of the rest.
        """
        keep_cols = [self.key, *self.order, *columns]
        weights = f"concat(array_repeat(1, int(least(count, {copies})) - 1), array(greatest(count - {copies - 1}, 1)))"

        def collapse_duplicates(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*keep_cols, SLICE)
                .count()
                .selectExpr(*keep_cols, SLICE, f"explode({weights}) AS {_STANDS_FOR}")
            )

        return replace(self, ties=columns)._apply(
            lambda df: df.selectExpr(*keep_cols), collapse_duplicates
        )

    def unfolded(self) -> DataFrame:
        """Restore the duplicates that :meth:`folded` collapsed, spreading large groups across many tasks."""
        return self._apply(lambda df: df, lambda df: repeat_rows(df, _STANDS_FOR)).rows

    def with_previous(
        self, columns: Sequence[str], prefixes: Sequence[str] = ("prev",)
    ) -> Timelines:
        """Add lagged columns named ``<prefix>_<column>``: the first prefix is for lag 1, the second for lag 2."""
        lag_specs = {
            f"{prefix}_{name}": (name, lag)
            for lag, prefix in enumerate(prefixes, 1)
            for name in columns
        }

        def build_lag_exprs(over: str) -> list[str]:
            return [
                f"lag({name}, {lag}) {over} AS {alias}"
                for alias, (name, lag) in lag_specs.items()
            ]

        def lag_across_slices(df: DataFrame) -> DataFrame:
            slice_window = self._over(SLICE)
            filled_lags = [
                f"if(_place > {lag}, {alias}, get(_before, {lag} - _place).{name}) AS {alias}"
                for alias, (name, lag) in lag_specs.items()
            ]
            return (
                df.selectExpr(
                    "*",
                    *build_lag_exprs(slice_window),
                    f"row_number() {slice_window} AS _place",
                )
                .join(
                    broadcast(self._rows_before_slices(columns, len(prefixes))),
                    SLICE,
                    "left",
                )
                .selectExpr(*df.columns, *filled_lags)
            )

        return self._apply(
            lambda df: df.selectExpr("*", *build_lag_exprs(self._over(self.key))),
            lag_across_slices,
        )

    def with_running_sums(self, exprs: Mapping[str, str]) -> Timelines:
        """Add each expression's running sum per key, including the current row. Values must not be null."""
        return self._running(exprs, "sum({0})", "sum({0})", "{0} + coalesce({1}, 0)")

    def with_latest(self, exprs: Mapping[str, str]) -> Timelines:
        """Add each expression's last non-null value per key, up to and including the current row (forward fill)."""
        agg_func = "min_by" if self.backwards else "max_by"
        slice_agg = f"{agg_func}({{0}}, struct({', '.join(self._total_order)})) FILTER (WHERE {{0}} IS NOT NULL)"
        return self._running(exprs, "last({0}, true)", slice_agg, "coalesce({0}, {1})")

    def with_totals(self, totals: Mapping[str, str]) -> Timelines:
        """Add per-key aggregates to every row."""
        window_exprs = [
            f"{total} OVER (PARTITION BY {self.key}) AS {name}"
            for name, total in totals.items()
        ]

        def aggregate_across_slices(df: DataFrame) -> DataFrame:
            aggregates = [expr(f"{total} AS {name}") for name, total in totals.items()]
            totals_df = (
                df.groupBy(self.key)
                .agg(*aggregates)
                .withColumnRenamed(self.key, "_key")
            )
            return df.join(broadcast(totals_df), expr(f"{self.key} <=> _key")).drop(
                "_key"
            )

        return self._apply(
            lambda df: df.selectExpr("*", *window_exprs), aggregate_across_slices
        )

    def _rows_before_slices(self, columns: Sequence[str], num_rows: int) -> DataFrame:
        """Return the ``num_rows`` rows preceding each slice as the array ``_before``, nearest first."""
        row_struct = f"struct({', '.join(columns)})"
        reverse_rank = f"row_number() {self.reversed()._over(SLICE)}"
        ranked_df = self.busy.selectExpr(
            self.key, SLICE, f"{row_struct} AS _row", f"{reverse_rank} AS _from_end"
        )
        over = f"OVER (PARTITION BY {self.key} ORDER BY {self._sorted([SLICE])}, _from_end DESC)"
        lag_exprs = ", ".join(f"lag(_row, {lag}) {over}" for lag in range(num_rows))
        return (
            ranked_df.where(f"_from_end <= {num_rows}")
            .selectExpr(
                f"lead({SLICE}) {over} AS _next",
                f"array({lag_exprs}) AS _before",
                "_from_end",
            )
            .where("_from_end = 1")
            .selectExpr(f"_next AS {SLICE}", "_before")
        )

    def _running(
        self, exprs: Mapping[str, str], window_agg: str, slice_agg: str, combine: str
    ) -> Timelines:
        """Apply the running aggregate ``window_agg`` to each expression.

        ``slice_agg`` is the equivalent aggregate for unsorted rows, and ``combine`` merges a row's result within
        its slice with the result of all preceding slices.
        """

        def accumulate(df: DataFrame, partition_col: str) -> DataFrame:
            over = self._over(partition_col, "ROWS UNBOUNDED PRECEDING")
            return df.selectExpr(
                "*",
                *[
                    f"{window_agg.format(sql)} {over} AS {name}"
                    for name, sql in exprs.items()
                ],
            )

        def accumulate_across_slices(df: DataFrame) -> DataFrame:
            frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            preceding = f"OVER (PARTITION BY {self.key} ORDER BY {self._sorted([SLICE])} {frame})"
            carry_df = (
                df.groupBy(self.key, SLICE)
                .agg(
                    *[
                        expr(f"{slice_agg.format(sql)} AS {name}")
                        for name, sql in exprs.items()
                    ]
                )
                .selectExpr(
                    SLICE,
                    *[
                        f"{window_agg.format(name)} {preceding} AS _earlier_{name}"
                        for name in exprs
                    ],
                )
            )
            combined = [
                f"{combine.format(name, f'_earlier_{name}')} AS {name}"
                for name in exprs
            ]
            return (
                accumulate(df, SLICE)
                .join(broadcast(carry_df), SLICE, "left")
                .selectExpr(*df.columns, *combined)
            )

        return self._apply(
            lambda df: accumulate(df, self.key), accumulate_across_slices
        )

    @property
    def _total_order(self) -> list[str]:
        return [
            *self.order,
            *[name for name in self.ties if name in self.ordinary.columns],
        ]

    def _over(self, partition_col: str, frame: str = "") -> str:
        order_by = self._sorted(self._total_order)
        if partition_col == SLICE and _STANDS_FOR in self.busy.columns:
            order_by += f", {_STANDS_FOR}"
        return f"OVER (PARTITION BY {partition_col} ORDER BY {order_by} {frame})"

    def _sorted(self, columns: Sequence[str]) -> str:
        return ", ".join(
            f"{name} {'DESC' if self.backwards else 'ASC'}" for name in columns
        )

    def _apply(
        self, ordinary_func: Transform, hot_func: Transform | None = None
    ) -> Timelines:
        hot_df = None if self.busy is None else (hot_func or ordinary_func)(self.busy)
        return replace(self, ordinary=ordinary_func(self.ordinary), busy=hot_df)
