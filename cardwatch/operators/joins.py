"""Join and union helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, expr, lit, when

_MAX_INT = 2**31 - 1
COPIES_PER_BLOCK = 10_000
BLOOM_FILTER_WORDS = 2**20


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to ``other``.

    Spark broadcasts ``other`` if it is small enough; otherwise adaptive query execution (AQE) splits skewed partitions.
    AQE skips that optimization if the join shares its partitioning with an upstream or downstream aggregation.
    Coalescing to more partitions than exist prevents that reuse without moving any data.
    """
    return rows.join(other.coalesce(_MAX_INT), on, how).coalesce(_MAX_INT)


def bloom_prefilter(
    rows: DataFrame, key_exprs: Sequence[str], lookup_keys: DataFrame
) -> DataFrame:
    """Keep rows whose SQL ``key_exprs`` match a row of ``lookup_keys`` in value and type, allowing false positives.

    This drops most rows before the shuffle of the exact join, which is still required. Each lookup key sets one bit in
    a broadcast bitmap of bounded size, so adding keys only raises the false positive rate.
    """

    def build_bit_exprs(columns: Sequence[str]) -> list[str]:
        key_hash = f"xxhash64({', '.join(columns)})"
        return [
            f"pmod({key_hash} >> 6, {BLOOM_FILTER_WORDS}) AS _word",
            f"shiftleft(1L, int({key_hash} & 63)) AS _bit",
        ]

    bitmap = (
        lookup_keys.selectExpr(*build_bit_exprs(lookup_keys.columns))
        .groupBy("_word")
        .agg(expr("bit_or(_bit) AS _bits"))
    )
    is_set = expr("_word = _set_word AND _bit & _bits <> 0")
    bloom_filter = broadcast(bitmap.withColumnRenamed("_word", "_set_word"))
    return (
        rows.selectExpr("*", *build_bit_exprs(key_exprs))
        .join(bloom_filter, is_set, "left_semi")
        .drop("_word", "_bit")
    )


def optional_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left join on a key that may be skewed on either side.

    AQE can't split the right side of a left join. Unless Spark will broadcast that side, it is padded with a row of
    nulls for each missing key and an inner join is used instead. Only the key column of ``rows`` is read twice.
    """
    plan = other._jdf.queryExecution().optimizedPlan()
    broadcast_threshold = (
        other.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if int(str(plan.stats().sizeInBytes())) <= broadcast_threshold:
        return rows.join(other, key, "left")
    all_keys = rows.selectExpr(key, "false AS found").union(
        other.selectExpr(key, f"{key} IS NOT NULL")
    )
    missing_keys = (
        all_keys.groupBy(key)
        .agg(bool_or("found").alias("found"))
        .where("NOT found")
        .select(key)
    )
    return _join_padded(rows, col(key), other, key, missing_keys)


def join_with_match_flag(
    rows: DataFrame, other: DataFrame, key: str, match_col: str
) -> DataFrame:
    """Like :func:`optional_join`, for expensive-to-compute rows whose ``match_col`` flags keys present in ``other``."""
    null_key_row = rows.sparkSession.range(0, 1, numPartitions=1).select(
        lit(None).alias(key)
    )
    return _join_padded(rows, when(col(match_col), col(key)), other, key, null_key_row)


def _join_padded(
    rows: DataFrame, left_key: Column, other: DataFrame, key: str, padding: DataFrame
) -> DataFrame:
    padded = union_all([other.dropna(subset=key), padding]).withColumnRenamed(
        key, "_offered"
    )
    return skew_join(rows, padded, left_key.eqNullSafe(col("_offered")), "inner").drop(
        "_offered"
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the count in ``count_col``. Blocks of copies are distributed across tasks before exploding."""
    block_starts = (
        f"explode(sequence(0, {count_col} - 1, {COPIES_PER_BLOCK})) AS _start"
    )
    return (
        rows.where(f"{count_col} > 0")
        .selectExpr("*", block_starts)
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            "*",
            f"explode(array_repeat(0, int(least({count_col} - _start, {COPIES_PER_BLOCK})))) AS _copy",
        )
        .drop("_start", "_copy")
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
