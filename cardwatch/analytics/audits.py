"""Data quality audits. The warehouse enforces no constraints, so bad data can cause missed or duplicate rule hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cardwatch.functions.transactions import TRANSACTION_DAY, distinct_transactions
from cardwatch.operators.joins import skew_join, union_all
from cardwatch.operators.merge import get_latest_per_key
from cardwatch.schemas import (
    CLIENTS,
    DIM_ACCOUNTS,
    DIM_CARDS,
    DIM_CLIENTS,
    DIM_TERMINALS,
    FACT_TRANSACTIONS,
    FACTS_AND_DIMENSIONS,
    MAX_TEXT_LENGTH,
    SOURCE_DIMENSIONS,
    TEXT,
    Dimension,
    Table,
)
from cardwatch.sources.bank import validate_source_rows, open_source, read_source_rows
from cardwatch.sources.warehouse import open_tables

# Foreign key relationships: name -> (child table, foreign key column, parent table).
LINKS = {
    "transaction_card": (FACT_TRANSACTIONS, "card_num", DIM_CARDS),
    "transaction_terminal": (FACT_TRANSACTIONS, "terminal", DIM_TERMINALS),
    "card_account": (DIM_CARDS, "account_num", DIM_ACCOUNTS),
    "account_client": (DIM_ACCOUNTS, "client", DIM_CLIENTS),
}


def client_change_log(
    spark: SparkSession, path: str, source: str | None = None
) -> DataFrame:
    """List client values that the next merge would overwrite, since the dimension keeps no history (SCD Type 1).

    Returns one row per client, column and stored value, with the value and ``update_dt`` from the client's latest
    valid source row. Inserted and deleted clients are excluded.
    """
    incoming = validate_source_rows(
        read_source_rows(open_source(spark, source or path), CLIENTS), CLIENTS
    ).valid
    return get_overwritten_values(open_tables(spark, path).clients, incoming, CLIENTS)


def get_overwritten_values(
    stored: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row per key, column and stored value that merging ``incoming`` would replace. Values are strings."""
    key = dimension.key
    update_expr = f"struct({', '.join(dimension.tracked)}, update_dt) AS offer"
    comparisons = ", ".join(
        f"struct('{name}' AS column_name, string({name}) AS old_value, string(offer.{name}) AS new_value)"
        for name in dimension.tracked
    )
    return (
        skew_join(
            stored,
            get_latest_per_key(incoming, dimension).selectExpr(key, update_expr),
            key,
            "inner",
        )
        .selectExpr(key, f"inline(array({comparisons}))", "offer.update_dt")
        .where("old_value IS DISTINCT FROM new_value")
        .distinct()
    )


def reconcile_source_and_warehouse(
    spark: SparkSession, path: str, source: str | None = None
) -> DataFrame:
    """Find every client, account and card whose set of versions differs between source and warehouse.

    A version is a combination of tracked values. Returns one row per mismatched key, with its status
    (``source_only``, ``warehouse_only`` or ``different``) and its row count on each side.
    """
    tables = open_tables(spark, path)
    source_tables = open_source(spark, source or path)

    def select_versions(
        df: DataFrame, dimension: Dimension, is_source: bool
    ) -> DataFrame:
        return df.selectExpr(
            f"'{dimension.entity}' AS entity",
            f"{dimension.clean_key} AS row_key",
            f"array({', '.join(f'string({name})' for name in dimension.tracked)}) AS version",
            f"{is_source} AS at_source",
        )

    version_dfs = [
        select_versions(read_source_rows(source_tables, dim), dim, True)
        for dim in SOURCE_DIMENSIONS
    ]
    version_dfs += [
        select_versions(tables.read(dim.table), dim, False) for dim in SOURCE_DIMENSIONS
    ]
    status_expr = "if(warehouse_rows = 0, 'source_only', if(source_rows = 0, 'warehouse_only', 'different')) AS status"
    return (
        union_all(version_dfs)
        .where("row_key IS NOT NULL")
        .groupBy("entity", "row_key", "version")
        .agg(
            expr("count_if(at_source) AS in_source"),
            expr("count_if(NOT at_source) AS in_warehouse"),
        )
        .groupBy("entity", "row_key")
        .agg(
            expr("bool_or(in_source = 0 OR in_warehouse = 0) AS disagree"),
            F.sum("in_source").alias("source_rows"),
            F.sum("in_warehouse").alias("warehouse_rows"),
        )
        .where("disagree")
        .selectExpr("entity", "row_key", status_expr, "source_rows", "warehouse_rows")
    )


def broken_link_audit(spark: SparkSession, path: str) -> DataFrame:
    """Count orphaned rows, including duplicates, that reference an unknown card, terminal, account or client.

    ``padded_match`` indicates whether the key would match after trimming trailing spaces.
    """
    tables = open_tables(spark, path)

    def select_keys(link: str, table: Table, column: str, is_parent: bool) -> DataFrame:
        return tables.read(table).selectExpr(
            f"'{link}' AS link", f"{column} AS missing_key", f"{is_parent} AS known"
        )

    foreign_keys = [
        select_keys(link, table, column, False)
        for link, (table, column, _) in LINKS.items()
    ]
    parent_keys = [
        select_keys(link, parent, parent.key, True).dropna()
        for link, (_, _, parent) in LINKS.items()
    ]
    # Keys in a window partition differ only in their number of trailing spaces, so partitions stay small.
    padded_match_expr = (
        "max(known) OVER (PARTITION BY link, rtrim(missing_key)) AS padded_match"
    )
    return (
        union_all([*foreign_keys, *parent_keys])
        .groupBy("link", "missing_key")
        .agg(count("*").alias("broken_rows"), F.max("known").alias("known"))
        .selectExpr("*", padded_match_expr)
        .where("NOT known")
        .drop("known")
    )


def repeated_key_audit(spark: SparkSession, path: str) -> DataFrame:
    """Find duplicate keys. One version indicates exact duplicates; multiple versions indicate conflicting values.

    Returns one row per fact or dimension table and duplicated non-null key. The key is the table's first column.
    """
    tables = open_tables(spark, path)

    def count_rows_per_version(table: Table) -> DataFrame:
        row_counts = tables.read(table).groupBy(*table.columns).count()
        return row_counts.selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS row_key", "count"
        )

    return (
        union_all(map(count_rows_per_version, FACTS_AND_DIMENSIONS))
        .groupBy("table_name", "row_key")
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        .where("row_key IS NOT NULL AND copies > 1")
    )


def source_column_profile(
    spark: SparkSession, path: str, source: str | None = None
) -> DataFrame:
    """Profile every source column in one scan per table.

    Returns one row per table and column, with its min and max and exact counts of null, distinct, empty, padded and
    overlength values over all rows. The last three counts are null for date columns.
    """
    tables = open_source(spark, source or path)
    group_cols = ["table_name", "column_name", "is_text"]

    def unpivot_table(table: Table) -> DataFrame:
        # A zero-weight placeholder row keeps the columns of an empty table in the profile.
        placeholder = spark.range(1, numPartitions=1).selectExpr("0 AS weight")
        weighted = union_all(
            [tables.read(table).selectExpr("*", "1 AS weight"), placeholder]
        )
        values = [
            f"'{table.name}', '{name}', {dtype == TEXT}, string({name})"
            for name, dtype in table.types.items()
        ]
        stacked = weighted.selectExpr(
            f"stack({len(values)}, {', '.join(values)})", "weight"
        )
        return stacked.toDF(*group_cols, "value", "weight")

    checks = {
        "empty_values": "value = ''",
        "padded_values": "endswith(value, ' ')",
        "too_long": f"length(value) > {MAX_TEXT_LENGTH}",
    }
    return (
        union_all(unpivot_table(dimension.source) for dimension in SOURCE_DIMENSIONS)
        .groupBy(*group_cols, "value")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("total_rows"),
            expr("sum(if(value IS NULL, weight, 0))").alias("nulls"),
            count("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *[
                expr(f"if(is_text, sum(if({check}, weight, 0)), NULL) AS {name}")
                for name, check in checks.items()
            ],
        )
        .drop("is_text")
    )


def late_arrival_audit(spark: SparkSession, path: str) -> DataFrame:
    """Measure transaction arrival delay per load, to size the nightly report's lookback window.

    Returns one row per file date and ``days_late``, with its ``share`` of that date's transactions. ``days_late``
    is negative for rows dated after their file, and null for rows without a timestamp.
    """
    days_late_expr = f"datediff(update_dt, {TRANSACTION_DAY}) AS days_late"
    return (
        distinct_transactions(
            open_tables(spark, path).transactions, "update_dt", days_late_expr, "amt"
        )
        .groupBy("update_dt", "days_late")
        .agg(count("*").alias("transactions"), F.sum("amt").alias("amount"))
        .selectExpr(
            "*",
            "transactions / sum(transactions) OVER (PARTITION BY update_dt) AS share",
        )
    )


def blacklist_near_misses(spark: SparkSession, path: str) -> DataFrame:
    """Find clients whose passport number fails to match a blacklist entry only because of whitespace differences.

    Returns one row per client, passport and blacklisted variant. A variant is excluded if the passport has an exact
    blacklist match from the same date or earlier, since rule 1 then already covers the same transactions.
    """
    tables = open_tables(spark, path)
    normalized_passport = (
        r"nullif(regexp_replace(passport_num, r'[\x09-\x0D\p{Z}]', ''), '') AS bare"
    )
    blacklist = tables.blacklist.groupBy("passport_num").agg(
        F.min("entry_dt").alias("first_entry_dt")
    )
    holders = tables.clients.select("client_id", "passport_num").dropna()
    with_exact_match = skew_join(
        holders, blacklist.toDF("passport_num", "exact_entry_dt"), "passport_num"
    )
    variants = blacklist.selectExpr(
        normalized_passport, "passport_num AS listed_as", "first_entry_dt"
    )
    return (
        skew_join(
            with_exact_match.selectExpr("*", normalized_passport),
            variants,
            "bare",
            "inner",
        )
        .where(
            "listed_as <> passport_num AND (exact_entry_dt IS NULL OR first_entry_dt < exact_entry_dt)"
        )
        .select("client_id", "passport_num", "listed_as", "first_entry_dt")
        .distinct()
    )
