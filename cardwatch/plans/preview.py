"""Dry run of the nightly load: compute its changes without applying them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from cardwatch.operators.joins import union_all
from cardwatch.operators.merge import DELETED, INSERTED, UPDATED, label_changes
from cardwatch.plans.staging import stage_source
from cardwatch.schemas import (
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    FACTS_AND_DIMENSIONS,
    QUARANTINE,
    SOURCE_DIMENSIONS,
    TERMINALS,
    TEXT,
    Dimension,
    Table,
)
from cardwatch.session import run_concurrently
from cardwatch.sources.bank import open_source
from cardwatch.sources.drops import open_landing_source
from cardwatch.sources.warehouse import Warehouse, open_tables


def pending(table: Table) -> Table:
    """Define the table of pending inserts, updates and deletes for ``table``, with rows as they would be written."""
    return Table(f"pending_{table.name}", {**table.types, "change": TEXT})


def preview_nightly_run(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    inbox: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Count the rows a full nightly load would insert, update and delete in each fact and dimension table.

    The changes are not applied. They are written to ``pending_<table>`` in a separate warehouse, along with the
    rows that would be quarantined. No files are moved.
    """
    tables = open_tables(spark, path)
    source_tables = open_source(spark, source or path)
    landing = open_landing_source(tables, inbox)
    with Warehouse(spark, warehouse).apart_from(path).update() as draft:
        transactions, blacklist, terminals = validations = run_concurrently(
            spark, [landing.transactions, landing.blacklist, landing.terminals]
        )

        def preview_append(table: Table, df: DataFrame) -> None:
            draft.replace(pending(table), df.withColumn("change", lit(INSERTED)))

        def preview_merge(dimension: Dimension) -> None:
            incoming_df = (
                stage_source(draft, source_tables, dimension)
                if dimension.source
                else terminals.valid
            )
            delete_missing = dimension.full_lists and not incoming_df.isEmpty()
            labelled_df = label_changes(
                tables.read(dimension.table), incoming_df, dimension, delete_missing
            )
            draft.replace(
                pending(dimension.table), labelled_df.where("change IS NOT NULL")
            )

        writes = [
            partial(preview_append, FACT_TRANSACTIONS, transactions.valid),
            partial(preview_append, FACT_BLACKLIST, blacklist.valid),
            *[
                partial(preview_merge, dimension)
                for dimension in (*SOURCE_DIMENSIONS, TERMINALS)
            ],
            partial(
                draft.replace,
                QUARANTINE,
                union_all(validation.rejected for validation in validations),
            ),
        ]
        run_concurrently(spark, writes)

    changes_df = union_all(
        df.selectExpr(f"'{table.name}' AS table_name", change_expr)
        for table in FACTS_AND_DIMENSIONS
        for df, change_expr in [
            (tables.read(table), "'stored_rows' AS change"),
            (draft.read(pending(table)), "change"),
        ]
    )
    # Add an uncounted placeholder row per table so that empty tables with no changes still appear in the result.
    table_names_df = spark.range(1).select(
        explode(lit([table.name for table in FACTS_AND_DIMENSIONS])).alias("table_name")
    )
    count_exprs = [
        count_if(col("change") == label).alias(label)
        for label in ("stored_rows", INSERTED, UPDATED, DELETED)
    ]
    totals_df = (
        union_all([changes_df, table_names_df]).groupBy("table_name").agg(*count_exprs)
    )
    return totals_df.selectExpr(
        "*", f"stored_rows + {INSERTED} - {DELETED} AS rows_after"
    )
