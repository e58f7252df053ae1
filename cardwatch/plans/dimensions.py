"""Jobs that keep the four dimensions up to date, using the merge rules in :mod:`cardwatch.operators.merge`.

Each merge stages its input, quarantines rows that can't be loaded and returns the whole dimension. The old
dimension stays readable until the new one is published.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cardwatch.operators.joins import union_all
from cardwatch.operators.merge import flag_missing_keys, merge_dimension
from cardwatch.plans.staging import stage_files, stage_source
from cardwatch.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    SOURCE_DIMENSIONS,
    TERMINALS,
    Dimension,
)
from cardwatch.session import run_concurrently
from cardwatch.sources.bank import open_source, read_source_rows
from cardwatch.sources.drops import open_landing_source
from cardwatch.sources.tables import Tables
from cardwatch.sources.warehouse import Draft, Warehouse, open_tables


def merge_stage(draft: Draft, dimension: Dimension, staged: DataFrame) -> DataFrame:
    """Merge staged rows into a dimension and return it.

    An empty staging table deletes nothing: it means that no list arrived, not that every terminal closed.
    """
    delete_missing = dimension.full_lists and not staged.isEmpty()
    merged_df = merge_dimension(
        draft.read(dimension.table), staged, dimension, delete_missing
    )
    return draft.replace(dimension.table, merged_df)


def refresh_from_source(
    draft: Draft, source: Tables, dimension: Dimension
) -> DataFrame:
    """Stage a full extract of the dimension's source table and merge it."""
    return merge_stage(draft, dimension, stage_source(draft, source, dimension))


def delete_unlisted(draft: Draft, source: Tables, dimension: Dimension) -> DataFrame:
    """Stage the source key list, delete the dimension rows missing from it, and return their keys."""
    source_keys = draft.replace(
        dimension.key_list,
        read_source_rows(source, dimension).select(dimension.key).dropna(),
    )
    flagged_df = flag_missing_keys(draft.read(dimension.table), source_keys, dimension)
    delete_condition = "false" if source_keys.isEmpty() else "unlisted"
    draft.replace(dimension.table, flagged_df.where(f"NOT {delete_condition}"))
    return flagged_df.where(delete_condition).selectExpr(
        f"'{dimension.table.name}' AS table_name", "row_key"
    )


def merge_clients(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Upsert clients, overwriting changed names, birth dates, passports and phones."""
    return _merge_source(spark, path, warehouse, source, CLIENTS)


def merge_accounts(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Upsert accounts, overwriting changed agreement dates and owners."""
    return _merge_source(spark, path, warehouse, source, ACCOUNTS)


def merge_cards(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Trim padded card numbers and upsert cards, overwriting changed accounts."""
    return _merge_source(spark, path, warehouse, source, CARDS)


def merge_terminals(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert terminals from the lists in the landing zone, and delete those that appear in no list.

    The lists for all dates are staged together, and each terminal's latest row is used.
    """
    validated = open_landing_source(open_tables(spark, path), inbox).terminals()
    with Warehouse(spark, warehouse).start_from(
        path, TERMINALS.table
    ).update() as draft:
        return merge_stage(
            draft, TERMINALS, stage_files(draft, TERMINALS.stage, validated)
        )


def delete_by_key_lists(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Delete the clients, accounts and cards no longer in the source, and return the row count per deleted key.

    Only keys are extracted. Deletes don't cascade, and an empty key list deletes nothing.
    """
    source_tables = open_source(spark, source or path)
    target = Warehouse(spark, warehouse).start_from(
        path, *[d.table for d in SOURCE_DIMENSIONS]
    )
    with target.update() as draft:
        deleted_keys = run_concurrently(
            spark,
            [
                partial(delete_unlisted, draft, source_tables, d)
                for d in SOURCE_DIMENSIONS
            ],
        )
    return (
        union_all(deleted_keys)
        .groupBy("table_name", "row_key")
        .agg(count("*").alias("deleted_rows"))
    )


def _merge_source(
    spark: SparkSession,
    path: str,
    warehouse: str | None,
    source: str | None,
    dimension: Dimension,
) -> DataFrame:
    with Warehouse(spark, warehouse).start_from(
        path, dimension.table
    ).update() as draft:
        return refresh_from_source(draft, open_source(spark, source or path), dimension)
