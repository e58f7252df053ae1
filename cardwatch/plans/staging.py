"""Validate each run's input and write it to staging tables before it is loaded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardwatch.operators.joins import union_all
from cardwatch.schemas import (
    QUARANTINE,
    SOURCE_DIMENSIONS,
    STG_TERMINALS,
    Dimension,
    Table,
)
from cardwatch.session import materialize, run_concurrently
from cardwatch.sources.bank import (
    SourceDatabase,
    validate_source_rows,
    open_source,
    read_source_rows,
)
from cardwatch.sources.drops import open_landing_source
from cardwatch.sources.tables import ValidationResult, Tables
from cardwatch.sources.warehouse import Draft, Warehouse, open_tables


def stage_files(draft: Draft, stage: Table, checked: ValidationResult) -> DataFrame:
    """Overwrite a staging table with the valid rows from the landing files, and quarantine the rejected rows."""
    writes = [
        partial(draft.replace, stage, checked.valid),
        partial(draft.append_new, QUARANTINE, checked.rejected),
    ]
    staged_df, _ = run_concurrently(draft.spark, writes)
    return staged_df


def stage_source(draft: Draft, source: Tables, dimension: Dimension) -> DataFrame:
    """Overwrite a dimension's staging and quarantine tables from a full extract, and return the staged rows."""
    source_df = read_source_rows(source, dimension)
    if isinstance(source, SourceDatabase):
        # Read once to reduce database load and write both tables from a consistent snapshot.
        source_df = materialize(source_df, dimension.source.name)
    valid_df, rejected_df = validate_source_rows(source_df, dimension)
    writes = [
        partial(draft.replace, dimension.stage, valid_df),
        partial(draft.replace, dimension.quarantine, rejected_df),
    ]
    staged_df, _ = run_concurrently(draft.spark, writes)
    return staged_df


def stage_source_tables(
    spark: SparkSession, path: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the staging tables with a full extract of the bank's clients, accounts and cards.

    ``path`` may also be a JDBC URL. Returns the union of the three staging tables, labelled by ``entity``.
    """
    source = open_source(spark, path)
    with Warehouse(spark, warehouse).update() as draft:
        staged_dfs = run_concurrently(
            spark, [partial(stage_source, draft, source, d) for d in SOURCE_DIMENSIONS]
        )
    combined_df = union_all(
        df.select(lit(dimension.entity).alias("entity"), "*")
        for dimension, df in zip(SOURCE_DIMENSIONS, staged_dfs)
    )
    audit_cols = ["create_dt", "update_dt"]
    return combined_df.select(
        *[name for name in combined_df.columns if name not in audit_cols], *audit_cols
    )


def stage_terminal_workbooks(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load a backlog of daily terminal workbooks into one staging table, tagging each row with its file date.

    Undated or unreadable files and rows that exceed the length limit are quarantined. Returns the staged rows.
    """
    validation = open_landing_source(open_tables(spark, path), inbox).terminals()
    with Warehouse(spark, warehouse).update() as draft:
        return stage_files(draft, STG_TERMINALS, validation)


def quarantine_transaction_lines(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Quarantine invalid transaction lines with a rejection reason so that they can be resubmitted.

    Returns the raw rejected lines with their file name and line number.
    """
    return _quarantine(
        Warehouse(spark, warehouse),
        open_landing_source(open_tables(spark, path), inbox).transactions().rejected,
    )


def quarantine_workbook_rows(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Quarantine invalid terminal and passport workbooks, and invalid sheet rows, with a rejection reason.

    These are urgent to fix: if a branch's snapshot is unreadable, that night's merge deletes its terminals.
    """
    landing = open_landing_source(open_tables(spark, path), inbox)
    validations = run_concurrently(spark, [landing.terminals, landing.blacklist])
    return _quarantine(
        Warehouse(spark, warehouse),
        union_all(validation.rejected for validation in validations),
    )


def _quarantine(warehouse: Warehouse, rejected: DataFrame) -> DataFrame:
    """Quarantine newly rejected rows. Returns all input rows, including those quarantined by an earlier run."""
    rejected = materialize(rejected, "rejected")
    with warehouse.update() as draft:
        draft.append_new(QUARANTINE, rejected)
    return rejected
