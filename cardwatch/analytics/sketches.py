"""Approximate aggregations using fixed-size sketches, where exact results would require shuffling every key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from cardwatch.functions.transactions import (
    HAS_CARD_AND_TIME,
    TRANSACTION_DAY,
    distinct_transactions,
)
from cardwatch.rules.links import with_city
from cardwatch.schemas import DATE, MONEY, TEXT, Table
from cardwatch.sources.warehouse import Warehouse, open_tables

CARD_SKETCHES = Table("card_sketches", {"city": TEXT, "day": DATE, "sketch": "binary"})

DAYS_PER_WEEK = 7

# 2**14 HyperLogLog registers have a standard error of about 0.8%.
HLL_BITS = 14
# A KLL sketch of this size has a rank error below 0.04%, at 99% confidence.
KLL_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch of this size has a per-key count error of at most 0.035% of the rows.
TRACKED_KEYS = 10_000
NUM_MERGE_GROUPS = 256


def approx_distinct_cards(
    spark: SparkSession, path: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate distinct active cards per city for each day and its trailing 7-day window.

    Writes one sketch per city and day. Weekly counts union the daily sketches to avoid rescanning the fact table.
    """
    tables = open_tables(spark, path)
    enriched_df = with_city(
        tables.transactions.where(HAS_CARD_AND_TIME), tables.terminals
    )
    # Hash card numbers first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("card_num"), HLL_BITS).alias("sketch")
    with Warehouse(spark, warehouse).update() as draft:
        daily_df = draft.replace(
            CARD_SKETCHES,
            enriched_df.groupBy("city", expr(TRANSACTION_DAY).alias("day")).agg(sketch),
        )
    return (
        daily_df.withColumn("age", explode(lit(list(range(DAYS_PER_WEEK)))))
        .groupBy("city", date_add("day", "age").alias("day"))
        .agg(
            F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias(
                "cards_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("cards_week"),
        )
        .where(col("cards_day").isNotNull())
        .withColumn("cards_week", greatest("cards_day", "cards_week"))
    )


def approx_amount_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimate amount quantiles per city and operation type, as a basis for alert thresholds.

    Returns one row per group, with its exact transaction count and its ``p50``, ``p90`` and ``p99``.

    The sketch stores integer cents, so each estimate is an observed amount, with no precision loss for large values.
    """
    tables = open_tables(spark, path)
    enriched_df = with_city(
        tables.transactions.where(col("amt").isNotNull()), tables.terminals
    )
    sketch = kll_sketch_agg_bigint((col("amt") * 100).cast("bigint"), KLL_SIZE)
    cents = kll_sketch_get_quantile_bigint(sketch, lit(list(QUANTILES.values())))
    amounts = {
        name: (get("cents", i).cast("decimal(20,0)") / 100).cast(MONEY)
        for i, name in enumerate(QUANTILES)
    }
    return (
        distinct_transactions(enriched_df, "city", "oper_type", "amt")
        .groupBy("city", "oper_type")
        .agg(count("*").alias("transactions"), cents.alias("cents"))
        .withColumns(amounts)
        .drop("cents")
    )


def approx_busiest_keys(
    spark: SparkSession, path: str, min_share: float = 0.0015
) -> DataFrame:
    """Find heavy-hitter cards and terminals by their share of all stored rows, without counting every key.

    With the default ``min_share``, every key above 0.2% is reported and none below 0.1%. Partial sketches are
    merged in two stages, so that no single task has to merge them all.
    """
    keys_df = (
        open_tables(spark, path)
        .transactions.select(col("card_num").alias("card"), "terminal")
        .unpivot([], ["card", "terminal"], "kind", "key_value")
        .dropna()
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_KEYS}), {int(1 / min_share) * 2})"
    return (
        keys_df.withColumn("merge_group", spark_partition_id() % NUM_MERGE_GROUPS)
        .groupBy("kind", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key_value, {TRACKED_KEYS})").alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy("kind")
        .agg(expr(top_k_sql).alias("top"), F.sum("rows").alias("total_rows"))
        .select(
            "kind", inline("top").alias("key_value", "estimated_rows"), "total_rows"
        )
        .where(col("estimated_rows") >= min_share * col("total_rows"))
    )
