"""Sources and exactly-once sinks shared by the streaming jobs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from cardwatch.schemas import Table
from cardwatch.session import run_concurrently, scratch_tables, session_settings
from cardwatch.sources import filesystem
from cardwatch.sources.warehouse import Draft, Warehouse

# Without a watermark, state grows unbounded, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
BATCH_BYTES = 16 << 30

# Each batch adds a folder to every partition it appends to. Partitions with more folders than this are compacted.
MAX_FOLDERS_PER_PERIOD = 64


class CheckpointMismatchError(RuntimeError):
    """The warehouse was written from a different checkpoint, so batch ids can't identify what was already applied."""


class Revision(NamedTuple):
    """Rows to retract from a table and the rows that replace them."""

    old: DataFrame
    new: DataFrame


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in bounded batches and never skips files based on age."""
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def read_feed(
    spark: SparkSession, folder: str, table: Table, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders using the table's schema."""
    return (
        create_file_stream_reader(spark, batch_bytes)
        .option("recursiveFileLookup", True)
        .schema(table.ddl)
        .parquet(folder)
    )


def deduplicate_stream(feed: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``trans_id``, no matter how late a duplicate arrives.

    A stream can't aggregate before the shuffle without keeping state, so each task first deduplicates its own
    Arrow batches. Otherwise a producer that keeps resending one row would skew the shuffle onto a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["trans_id"]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["trans_id"]
    )


def append_to_folder(rows: DataFrame, folder: str, every: str | None) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink's metadata log hides uncommitted batches from readers."""
    writer = rows.writeStream.format("parquet").options(
        path=folder, checkpointLocation=f"{folder}/_checkpoint"
    )
    return _start(rows.sparkSession, writer, every)


def append_batch(draft: Draft, table: Table, rows: DataFrame) -> DataFrame:
    """Append a batch, compacting small files as needed, and return the rows as written."""
    draft.create(table)
    draft.compact(table, MAX_FOLDERS_PER_PERIOD)
    return draft.append(table, rows)


def apply_revision(draft: Draft, table: Table, revision: Revision) -> None:
    """Write only inserted and retracted rows. A partition is rewritten only after many batches have retracted from it."""
    writes = {table: revision.new, table.withdrawals: revision.old}
    run_concurrently(
        draft.spark,
        [partial(draft.append, target, df) for target, df in writes.items()],
    )
    _compact_table(draft, table)


def apply_derived_revision(
    draft: Draft,
    table: Table,
    old: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like :func:`apply_revision`, but ``transform`` derives the new rows from ``old``, which is evaluated only once.

    Both are written without rebalancing, so the table should have few partitions. Returns the new rows.
    """
    retracted = draft.append(table.withdrawals, old, rebalance=False)
    inserted = draft.append(table, transform(retracted), rebalance=False)
    _compact_table(draft, table)
    return inserted


def _compact_table(draft: Draft, table: Table) -> None:
    draft.settle(table, MAX_FOLDERS_PER_PERIOD)
    draft.compact(table, MAX_FOLDERS_PER_PERIOD)


def publish_batches(
    rows: DataFrame,
    warehouse: Warehouse,
    output: Table,
    process_batch: Callable[[Draft, DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    """Apply each micro-batch to a warehouse draft and publish its changes atomically with the batch id.

    Spark replays a batch if the query stopped before committing it; the published batch id makes replays
    idempotent. ``every`` is a trigger interval such as ``"1 minute"``; without one, the query processes the
    available data and stops. A batch's intermediate tables are removed once it is published.
    """
    warehouse.create(output)
    progress_key = f"stream into {output.name}"
    checkpoint = f"{warehouse.root}/_streams/{output.name}"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        progress = warehouse.current().progress
        query_id = json.loads(
            filesystem.read_text(warehouse.spark, f"{checkpoint}/metadata")
        )["id"]
        if progress.get(f"id of {progress_key}", query_id) != query_id:
            raise CheckpointMismatchError(
                f"Restore the checkpoint {checkpoint}, or stream into a new warehouse."
            )
        if batch_id <= progress.get(progress_key, -1):
            # Stateful operators commit their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_tables(warehouse.spark), warehouse.update() as draft:
            process_batch(draft, batch)
            draft.progress |= {
                progress_key: batch_id,
                f"id of {progress_key}": query_id,
            }

    writer = rows.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", checkpoint
    )
    return _start(rows.sparkSession, writer, every)


def _start(
    spark: SparkSession, writer: DataStreamWriter, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with session_settings(spark, _ROCKSDB_STATE_SETTINGS):
        return writer.start()
