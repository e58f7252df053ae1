"""Streaming ingestion of transaction files as they land in the inbox."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.joins import union_all
from cardwatch.schemas import FACT_TRANSACTIONS, INBOX_RECEIPTS, QUARANTINE, TEXT, Table
from cardwatch.session import materialize, run_concurrently
from cardwatch.sources.feeds import TRANSACTION_FILES, classify_files
from cardwatch.sources.inbox import FILE_IDENTITY, SCANNED_FILE_NAME, Inbox
from cardwatch.sources.tables import Tables
from cardwatch.sources.warehouse import BINARY_FILE_SCHEMA, Draft, Warehouse
from cardwatch.streaming.runner import (
    append_batch,
    publish_batches,
    create_file_stream_reader,
)

STREAMED_TRANSACTIONS = Table(
    "fact_transactions_streamed",
    {**FACT_TRANSACTIONS.types, "file_name": TEXT},
    time_column="trans_date",
)


def start_transaction_ingestion(
    folder: str,
    warehouse: Warehouse,
    every: str | None = None,
    into: Table = STREAMED_TRANSACTIONS,
) -> StreamingQuery:
    """Ingest each transaction file in ``folder`` once, publishing its valid rows, rejected rows and receipt atomically.

    Pass ``into=FACT_TRANSACTIONS`` to make the rows visible to the rules. Files stay in place until a batch load
    into the same warehouse finds their receipts and archives them. The stream tracks files by name, so a file
    redelivered under the same name is left for that batch load.
    """
    spark = warehouse.spark
    inbox = Inbox(warehouse.spark, folder)
    # The nightly job must skip a file only if its rows were loaded into the fact table.
    receipts_table = (
        INBOX_RECEIPTS
        if into is FACT_TRANSACTIONS
        else Table(f"{into.name}_receipts", INBOX_RECEIPTS.types)
    )
    warehouse.create(QUARANTINE, receipts_table)

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        batch_files = classify_files(inbox.listing()).join(
            batch, "file_name", "left_semi"
        )
        new_files = materialize(
            batch_files.join(draft.read(receipts_table), FILE_IDENTITY, "left_anti"),
            "landed-files",
        )
        valid, rejected = inbox.transactions(new_files)
        outputs = {into: valid, QUARANTINE: rejected, receipts_table: new_files}
        run_concurrently(
            spark,
            [partial(append_batch, draft, table, df) for table, df in outputs.items()],
        )

    # The stream reads only file names. Recursive lookup disables partition discovery on subfolders; their files are
    # then excluded by the join with the inbox listing.
    reader = create_file_stream_reader(spark).options(
        pathGlobFilter=f"{TRANSACTION_FILES.prefix}*", recursiveFileLookup=True
    )
    file_names = (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .load(folder)
        .selectExpr(SCANNED_FILE_NAME)
    )
    return publish_batches(file_names, warehouse, into, process_batch, every)


def summarize_ingestion(tables: Tables) -> DataFrame:
    """Return the loaded and quarantined row counts and the total loaded amount for each file."""
    loaded = tables.read(STREAMED_TRANSACTIONS).select("file_name", "trans_id", "amt")
    return (
        union_all([loaded, tables.read(QUARANTINE).select("file_name", "reason")])
        .groupBy("file_name")
        .agg(
            count("trans_id").alias("loaded"),
            count("reason").alias("quarantined"),
            F.sum("amt").alias("amount"),
        )
        .selectExpr(
            "file_name",
            f"{TRANSACTION_FILES.file_date} AS update_dt",
            "loaded",
            "quarantined",
            "amount",
        )
    )
