"""Compact the small files that late-arriving loads leave in old day partitions of the transaction fact table."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, isnull, size, xxhash64

from cardwatch.schemas import FACT_TRANSACTIONS
from cardwatch.session import create_small_df
from cardwatch.sources.warehouse import Snapshot, Warehouse

TARGET_FILE_BYTES = 128 << 20


class CompactionMismatchError(RuntimeError):
    """A partition's compacted files don't match its original rows. Nothing was published."""


def compact_fact_days(
    warehouse: Warehouse, cutoff: date, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite each day partition before ``cutoff`` that holds several loads into files of about ``target_bytes``.

    The new files are published only if their row counts and checksums match the old ones, which are then listed by
    :meth:`Warehouse.unused_folders`. A partition isn't compacted again until another load appends to it.

    Returns each day's ``stored_rows``, ``loads`` and ``amount``, whether it was ``compacted``, and its file count
    before and after. Each collect to the driver is bounded by the number of days.
    """
    before = warehouse.current()
    file_stats = {row.day: row for row in _get_file_stats(before).collect()}
    fragmented_days = [
        day for day in before.scattered_periods(FACT_TRANSACTIONS) if day < str(cutoff)
    ]
    row_stats = {
        row.day: row
        for row in _get_row_stats(before, fragmented_days).where("loads > 1").collect()
    }
    if row_stats:
        with warehouse.update(before) as draft:
            file_counts = {
                day: min(
                    math.ceil(file_stats[day].bytes / target_bytes),
                    file_stats[day].files,
                )
                for day in row_stats
            }
            draft.merge_files(FACT_TRANSACTIONS, file_counts)
            if {
                row.day: row for row in _get_row_stats(draft, list(row_stats)).collect()
            } != row_stats:
                raise CompactionMismatchError(
                    f"Compacting {warehouse.root} would have changed its rows."
                )

    after = warehouse.current()
    before_rows = [
        (day, day in row_stats, stats.files) for day, stats in file_stats.items()
    ]
    before_df = create_small_df(
        warehouse.spark,
        before_rows,
        "day string, compacted boolean, files_before bigint",
    )
    after_df = _get_file_stats(after).selectExpr("day", "files AS files_after")
    summary_df = (
        _get_row_stats(after)
        .drop("checksum")
        .join(before_df, "day", "left")
        .join(after_df, "day", "left")
    )
    defaults = {"compacted": False, "files_before": 0, "files_after": 0}
    return summary_df.fillna(defaults).withColumn("day", expr("date(nullif(day, ''))"))


def _group_by_day(df: DataFrame) -> GroupedData:
    """Group by day as a string, matching the partition directory names. A null day becomes the empty string."""
    return df.groupBy(expr("coalesce(string(day), '') AS day"))


def _get_file_stats(snapshot: Snapshot) -> DataFrame:
    return _group_by_day(snapshot.files(FACT_TRANSACTIONS)).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _get_row_stats(snapshot: Snapshot, days: list[str] | None = None) -> DataFrame:
    columns = FACT_TRANSACTIONS.columns
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28,0)")
    return _group_by_day(snapshot.read_with_period(FACT_TRANSACTIONS, "day", days)).agg(
        count("*").alias("stored_rows"),
        size(collect_set("update_dt")).cast("long").alias("loads"),
        F.sum("amt").alias("amount"),
        F.sum(row_hash).alias("checksum"),
    )
