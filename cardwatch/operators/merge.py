"""Upsert into a dimension table by overwriting rows in place (slowly changing dimension, type 1).

Keys are not guaranteed to be unique. Incoming rows are deduplicated to the latest row per key, while
stored rows with duplicate keys are handled independently. Null keys never match: stored rows with a
null key are retained, and incoming ones are all inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cardwatch.operators.joins import skew_join, union_all
from cardwatch.schemas import Dimension

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def with_normalized_key(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Normalize the key column to the form used for comparison and storage."""
    return df.withColumn(dimension.key, expr(dimension.clean_key))


def get_latest_per_key(incoming: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest row by ``update_dt`` per non-null key, breaking ties by greatest values in column order.

    Uses an aggregate instead of a ranking window so that hot keys are partially aggregated before the shuffle.
    """
    key = dimension.key
    incoming_cols = incoming.columns
    value_cols = [
        name
        for name in dimension.table.columns
        if name in incoming_cols and name not in (key, "update_dt")
    ]
    return (
        with_normalized_key(incoming, dimension)
        .where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(expr(f"max(struct(update_dt, {', '.join(value_cols)})) AS newest"))
        .selectExpr(key, "newest.*")
    )


def merge_dimension(
    stored: DataFrame,
    incoming: DataFrame,
    dimension: Dimension,
    delete_missing: bool = False,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``; with ``delete_missing``, also delete keys absent from ``incoming``."""
    labelled = label_changes(stored, incoming, dimension, delete_missing)
    return dimension.table.conform(
        labelled.where(f"change IS DISTINCT FROM '{DELETED}'")
    )


def label_changes(
    stored: DataFrame, incoming: DataFrame, dimension: Dimension, delete_missing: bool
) -> DataFrame:
    """Return the merged rows, including deleted ones, labelled with their ``change`` type (null if unchanged).

    A row has changed if any tracked column differs under null-safe comparison. It then takes the incoming
    tracked columns and ``update_dt`` and keeps its ``create_dt``. Uses a left join and an anti join because
    Spark can split their skewed partitions, which it can't do for a full outer join.
    """
    key = dimension.key
    update_cols = [*dimension.tracked, "update_dt"]
    stored = with_normalized_key(stored, dimension)
    latest = get_latest_per_key(incoming, dimension)

    joined = skew_join(
        stored,
        latest.selectExpr(key, f"struct({', '.join(update_cols)}) AS offer"),
        key,
    )
    has_changes = " OR ".join(
        f"offer.{name} IS DISTINCT FROM {name}" for name in dimension.tracked
    )
    is_deleted = f"{delete_missing} AND offer IS NULL AND {key} IS NOT NULL"
    existing_rows = joined.selectExpr(
        "*", f"offer IS NOT NULL AND ({has_changes}) AS changed"
    ).selectExpr(
        key,
        "create_dt",
        *[f"if(changed, offer.{name}, {name}) AS {name}" for name in update_cols],
        f"if({is_deleted}, '{DELETED}', if(changed, '{UPDATED}', NULL)) AS change",
    )

    new_rows = latest.join(stored.select(key).distinct(), key, "left_anti")
    null_key_rows = incoming.where(f"{key} IS NULL")
    return union_all(
        [
            existing_rows,
            union_all([new_rows, null_key_rows]).withColumn("change", lit(INSERTED)),
        ]
    )


def flag_missing_keys(
    stored: DataFrame, live_keys: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add ``row_key``, the normalized key, and ``unlisted``, which flags non-null keys missing from ``live_keys``."""
    row_key = f"{dimension.clean_key} AS row_key"
    key_lookup = (
        live_keys.selectExpr(row_key).distinct().withColumn("listed", lit(True))
    )
    joined = skew_join(stored.selectExpr("*", row_key), key_lookup, "row_key")
    return joined.selectExpr(
        *stored.columns, "row_key", "row_key IS NOT NULL AND listed IS NULL AS unlisted"
    )
