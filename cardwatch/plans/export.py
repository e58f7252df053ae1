"""Export a pseudonymized warehouse for analysts, with HMAC tokens replacing names, documents and card numbers."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, sha2, unhex

from cardwatch.defaults import EXAMPLE_SECRET
from cardwatch.operators.joins import union_all
from cardwatch.schemas import FACTS_AND_DIMENSIONS, Table
from cardwatch.session import run_concurrently
from cardwatch.sources.warehouse import Warehouse, open_tables

MASKED_COLUMNS = frozenset(
    [
        "card_num",
        "account_num",
        "client",
        "client_id",
        "passport_num",
        "phone",
        "last_name",
        "first_name",
        "patronimic",
    ]
)
ERASED_COLUMNS = frozenset(["date_of_birth"])

# HMAC's block size for SHA-256 and its inner and outer pad, from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def token(value: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of a string column. Nulls are preserved."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, value.cast("binary")), 256))),
        256,
    )


def export_masked_warehouse(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    secret: str = EXAMPLE_SECRET,
) -> DataFrame:
    """Copy facts and dimensions into another warehouse, tokenizing PII and nulling out birth dates.

    Tokens are deterministic across tables, so joins still work and the rules flag the same transactions. Anyone who
    can read this job's query plans can recover the secret. Returns the row count per masked column and token.
    """
    tables = open_tables(spark, path)

    def mask_table(table: Table) -> DataFrame:
        tokens = {
            name: token(col(name), secret)
            for name in table.columns
            if name in MASKED_COLUMNS
        }
        return tables.read(table).withColumns(
            tokens | dict.fromkeys(ERASED_COLUMNS, lit(None))
        )

    with Warehouse(spark, warehouse).apart_from(path).update() as draft:
        run_concurrently(
            spark,
            [
                partial(draft.replace, table, mask_table(table))
                for table in FACTS_AND_DIMENSIONS
            ],
        )
    tokens_df = union_all(
        draft.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{name}' AS column_name",
            f"{name} AS token",
        )
        for table in FACTS_AND_DIMENSIONS
        for name in table.columns
        if name in MASKED_COLUMNS
    )
    return tokens_df.groupBy(*tokens_df.columns).agg(count("*").alias("stored_rows"))
