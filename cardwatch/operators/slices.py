"""Detect hot keys that have too many rows for one task, and range-partition them into slices of similar size.

Split points come from a sample. They only affect load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from cardwatch.session import get_shuffle_partitions

SLICE = "_slice"

SLICE_ROWS_SETTING = "spark.cardwatch.sliceRows"
MIN_SLICE_ROWS = 12_500
MAX_SLICE_ROWS = 2_500_000

# A key is hot if it would fill a whole shuffle partition, which is this many slices. Below that, slicing
# costs more than it saves.
SLICES_PER_PARTITION = 4

# These two bound the sample size and the number of hot keys and slices, and therefore everything that is
# collected or broadcast per key or slice, regardless of table size.
MAX_SPLIT_POINTS = 100_000
SAMPLES_PER_SLICE = 32


def _rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    balanced_rows = total_rows // (SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    target_rows = spark.conf.get(SLICE_ROWS_SETTING, None) or min(
        max(balanced_rows, MIN_SLICE_ROWS), MAX_SLICE_ROWS
    )
    return max(int(target_rows), total_rows // MAX_SPLIT_POINTS + 1)


@dataclass(frozen=True)
class SplitPoints:
    """For each hot key (``_key``), the sorted ``order`` values at which a new slice starts (``_points``)."""

    key: str
    order: Sequence[str]
    points: pa.Table

    def is_busy(self) -> Column:
        """Return a predicate that is true for rows with a hot key. It is never null."""
        hot_keys = self.points["_key"].to_pylist()
        key_col = col(self.key)
        in_hot_keys = key_col.isin([value for value in hot_keys if value is not None])
        return (
            (key_col.isNull() | in_hot_keys)
            if None in hot_keys
            else (key_col.isNotNull() & in_hot_keys)
        )

    def with_slice(self, hot_df: DataFrame) -> DataFrame:
        """Assign each row a slice id by binary search over its key's split points. Ids are unique across keys."""
        sort_key = f"struct({', '.join(self.order)})"
        point_counts = pc.list_value_length(self.points["_points"]).to_pylist()
        first_slice_ids = pa.array(
            accumulate((count + 1 for count in point_counts[:-1]), initial=0),
            pa.int32(),
        )
        schema = hot_df.selectExpr(
            f"{self.key} AS _key", f"array({sort_key}) AS _points", "0 AS _first"
        ).schema
        splits = self.points.append_column("_first", first_slice_ids)
        splits = hot_df.sparkSession.createDataFrame(splits, schema.toNullable())

        search_df = hot_df.join(
            broadcast(splits), expr(f"{self.key} <=> _key")
        ).withColumn("_passed", lit(0))
        for power in reversed(range(max(point_counts).bit_length())):
            stride = 1 << power
            should_advance = f"get(_points, _passed + {stride - 1}) <= {sort_key}"
            search_df = search_df.withColumn(
                "_passed", expr(f"_passed + if({should_advance}, {stride}, 0)")
            )
        return search_df.selectExpr(*hot_df.columns, f"_first + _passed AS {SLICE}")


def find_split_points(
    df: DataFrame, key: str, order: Sequence[str]
) -> SplitPoints | None:
    """Return the split points of the hot keys, or None if no key is hot. Reads only the key and order columns."""
    total_rows = df.count()
    slice_rows = _rows_per_slice(df.sparkSession, total_rows)
    if total_rows <= slice_rows:
        return None
    step = min(SAMPLES_PER_SLICE, slice_rows)
    points = (
        df.selectExpr(f"{key} AS _key", f"struct({', '.join(order)}) AS _position")
        .sample(step / slice_rows, seed=0)
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _key ORDER BY _position) AS _place"
        )
        .where(f"_place % {step} = 0")
        .groupBy("_key")
        .agg(
            expr("sort_array(collect_set(_position)) AS _points"),
            expr("count(*) AS _slices"),
        )
        .where(f"_slices >= {SLICES_PER_PARTITION}")
        .drop("_slices")
        .toArrow()
    )
    return SplitPoints(key, order, points) if points.num_rows else None
