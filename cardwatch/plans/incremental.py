"""Incrementally extract the source rows that changed since each table's watermark.

A watermark is published atomically with the rows read up to it, so an interrupted run can't skip rows. By design,
deletes and changes without a later date are not detected; the full extract catches those.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cardwatch.operators.joins import union_all
from cardwatch.plans.dimensions import merge_stage
from cardwatch.schemas import (
    ACCOUNTS,
    DIMENSIONS,
    LOAD_WATERMARKS,
    SOURCE_DIMENSIONS,
    TIMESTAMP,
    Dimension,
)
from cardwatch.session import run_concurrently, create_small_df
from cardwatch.sources.bank import validate_source_rows, open_source, read_source_rows
from cardwatch.sources.tables import Tables
from cardwatch.sources.warehouse import Draft, Warehouse

# The watermark of a table that has never been extracted, and the schema name under which new watermarks are saved.
INITIAL_WATERMARK = "1900-01-01 00:00:00"
WATERMARK_SCHEMA_NAME = "dwh"

_CHANGE_DATE_EXPR = "coalesce(update_dt, create_dt)"


def mark_name(dimension: Dimension) -> str:
    return dimension.source.name if dimension.source else dimension.entity


def create_initial_watermarks(spark: SparkSession) -> DataFrame:
    """Return one initial watermark per dimension for a new warehouse."""
    rows = [
        (WATERMARK_SCHEMA_NAME, mark_name(dimension), INITIAL_WATERMARK)
        for dimension in DIMENSIONS
    ]
    return LOAD_WATERMARKS.conform(
        create_small_df(
            spark, rows, "schema_name string, table_name string, max_update_dt string"
        )
    )


def read_watermarks(tables: Tables) -> dict[Dimension, str]:
    """Return each dimension's watermark as a SQL literal, using the latest if a table has several."""
    watermarks_df = tables.read(LOAD_WATERMARKS).where(
        col("table_name").isin(*map(mark_name, DIMENSIONS))
    )
    latest = dict(
        watermarks_df.groupBy("table_name")
        .agg(expr("string(max(max_update_dt))"))
        .collect()
    )
    return {
        dimension: f"TIMESTAMP_NTZ '{latest.get(mark_name(dimension)) or INITIAL_WATERMARK}'"
        for dimension in DIMENSIONS
    }


def stage_changes(
    draft: Draft, source: Tables, dimension: Dimension, mark: str
) -> DataFrame:
    """Stage the source rows whose change date is later than the date of the watermark ``mark``."""
    # Avoid coalesce so that the predicate can be pushed down to database indexes or Parquet row groups.
    is_changed = (
        f"update_dt > date({mark}) OR (update_dt IS NULL AND create_dt > date({mark}))"
    )
    return draft.replace(
        dimension.changes, read_source_rows(source, dimension).where(is_changed)
    )


def advance_watermarks(draft: Draft, staged: Mapping[Dimension, DataFrame]) -> None:
    """Save one watermark per table, advanced to the latest change date among its staged rows."""
    change_dates = [
        df.selectExpr(
            f"'{mark_name(dimension)}' AS table_name",
            f"CAST({_CHANGE_DATE_EXPR} AS {TIMESTAMP}) AS max_update_dt",
        )
        for dimension, df in staged.items()
    ]
    schema_name = expr(
        f"coalesce(max(schema_name), '{WATERMARK_SCHEMA_NAME}') AS schema_name"
    )
    by_table = union_all([draft.read(LOAD_WATERMARKS), *change_dates]).groupBy(
        "table_name"
    )
    draft.replace(
        LOAD_WATERMARKS,
        by_table.agg(schema_name, F.max("max_update_dt").alias("max_update_dt")),
    )


def merge_changes(
    draft: Draft, source: Tables, dimensions: Sequence[Dimension]
) -> None:
    """Merge the rows changed since each dimension's watermark, and advance the watermarks."""
    watermarks = read_watermarks(draft)

    def stage_and_merge(dimension: Dimension) -> DataFrame:
        changes = stage_changes(draft, source, dimension, watermarks[dimension])
        valid_df, rejected_df = validate_source_rows(changes, dimension)
        writes = [
            partial(merge_stage, draft, dimension, valid_df),
            partial(draft.append, dimension.quarantine, rejected_df),
        ]
        run_concurrently(draft.spark, writes)
        return changes

    staged = run_concurrently(
        draft.spark, [partial(stage_and_merge, dimension) for dimension in dimensions]
    )
    advance_watermarks(draft, dict(zip(dimensions, staged)))


def incremental_source_extract(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Stage the clients, accounts and cards changed since their watermarks, and advance the watermarks.

    Returns one row per extracted row, with its table's old and new watermark.
    """
    source_tables = open_source(spark, source or path)
    with Warehouse(spark, warehouse).start_from(
        path, LOAD_WATERMARKS
    ).update() as draft:
        old_watermarks = read_watermarks(draft)
        extracts = [
            partial(stage_changes, draft, source_tables, d, old_watermarks[d])
            for d in SOURCE_DIMENSIONS
        ]
        staged = dict(zip(SOURCE_DIMENSIONS, run_concurrently(spark, extracts)))
        advance_watermarks(draft, staged)
    new_watermarks = read_watermarks(draft)
    return union_all(
        df.selectExpr(
            f"'{mark_name(dimension)}' AS table_name",
            f"{dimension.key} AS row_key",
            f"{_CHANGE_DATE_EXPR} AS changed_dt",
            f"{old_watermarks[dimension]} AS old_mark",
            f"{new_watermarks[dimension]} AS new_mark",
        )
        for dimension, df in staged.items()
    )


def incremental_account_merge(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Upsert the accounts changed since the watermark, publishing the dimension and watermark atomically."""
    with Warehouse(spark, warehouse).start_from(
        path, ACCOUNTS.table, LOAD_WATERMARKS
    ).update() as draft:
        merge_changes(draft, open_source(spark, source or path), [ACCOUNTS])
    return draft.accounts
