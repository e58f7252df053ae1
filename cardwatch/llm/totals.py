"""Distributed prefix sums over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    count,
    expr,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cardwatch.llm.corpus import join_groups
from cardwatch.session import materialize


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Add a column per entry in ``sum_exprs`` that sums its SQL expression over the group's preceding rows.

    Rows are range-partitioned into similar sizes regardless of group boundaries and summed within each partition. A
    group that spans partitions carries its subtotals forward. Nulls sort last, and ``order_by`` must have no ties.
    """
    sort_cols = [asc_nulls_last(name) for name in order_by]
    repartitioned = df.repartitionByRange(*keys, *sort_cols).withColumn(
        "_range", spark_partition_id()
    )
    materialized = materialize(repartitioned, "ranges")

    subtotals = materialized.groupBy("_range", *keys).agg(
        *[F.sum(expr(sql)).alias(name) for name, sql in sum_exprs.items()]
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = subtotals.select(
        "_range",
        *keys,
        count("*").over(preceding_partitions).alias("_earlier"),
        struct(
            *[F.sum(name).over(preceding_partitions).alias(name) for name in sum_exprs]
        ).alias("_carried"),
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    broadcast_offsets = broadcast(offsets.where("_earlier > 0").drop("_earlier"))

    preceding_rows = (
        Window.partitionBy("_range", *keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: zeroifnull(F.sum(expr(sql)).over(preceding_rows))
        + zeroifnull(f"_carried.{name}")
        for name, sql in sum_exprs.items()
    }
    result = join_groups(
        materialized, broadcast_offsets, ["_range", *keys], "left"
    ).withColumns(prefix_sums)
    return result.drop("_range", "_carried")
