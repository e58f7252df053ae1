"""Shared helpers for splitting text into words and joining per-document results back to the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    regexp_extract_all,
    struct,
    unhex,
    xxhash64,
)

from cardwatch.operators.joins import skew_join

WORD = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_ROWS = 500_000


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes, which Spark accepts but Python rejects, with U+FFFD."""
    return make_valid_utf8(text).alias("text")


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def row_key(*columns: str) -> Column:
    """Hash ``doc_id`` and ``columns`` into a 16-byte row key. The key is never null, even if ``doc_id`` is."""
    content_hash = xxhash64(*columns, *[isnull(name) for name in columns])
    return unhex(
        md5(concat_ws(":", col("doc_id").cast("string"), content_hash.cast("string")))
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count allows. Expects materialised rows with a few fixed-width columns.

    Broadcasting avoids shuffling the texts they are joined to. Above the limit, the join shuffles both sides.
    """
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the single-column ``excluded_keys``, keeping all columns of ``docs``."""
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(excluded_keys.toDF("key")), "key", "left_anti"
    ).select("row.*")


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per key. The join is null-safe and splits hot keys."""
    join_key = struct(*keys).alias("_group")
    return skew_join(
        rows.select("*", join_key),
        groups.select("*", join_key).drop(*keys),
        "_group",
        how,
    ).drop("_group")
