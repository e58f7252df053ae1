"""Exactly-once ingestion of the files in an inbox directory.

Each file's receipt is committed atomically with its rows, and files are moved only after the commit.
If a run fails before the commit, the next run rereads the files; if it fails after, the next run only moves them.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cardwatch.plans.dimensions import merge_stage
from cardwatch.plans.facts import append_unseen
from cardwatch.plans.staging import stage_files
from cardwatch.schemas import (
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    INBOX_RECEIPTS,
    STG_BLACKLIST,
    STG_TERMINALS,
    STG_TRANSACTIONS,
    TERMINALS,
    Table,
)
from cardwatch.session import run_concurrently
from cardwatch.sources.drops import FileLandingSource
from cardwatch.sources.feeds import (
    BLACKLIST_FILES,
    QUARANTINED,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    classify_files,
)
from cardwatch.sources.inbox import FILE_IDENTITY, Inbox
from cardwatch.sources.tables import ValidationResult
from cardwatch.sources.warehouse import Draft, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class InboxBatch:
    """A batch of unprocessed inbox files (those without a receipt) and the draft they are loaded into."""

    draft: Draft
    drops: FileLandingSource

    def take_transactions(self, deduplicate: bool = False) -> DataFrame:
        """Stage the transaction files, append their valid rows and return the appended rows.

        With ``deduplicate``, only the first row for each new transaction ID is appended.
        """
        validation = self.drops.transactions()
        append = (
            partial(append_unseen, self.draft)
            if deduplicate
            else partial(self.draft.append, FACT_TRANSACTIONS)
        )
        stage = partial(
            self._stage,
            STG_TRANSACTIONS,
            validation,
            self.drops.files.where(TRANSACTION_FILES.owns_file),
        )
        appended_df, _ = run_concurrently(
            self.draft.spark, [partial(append, validation.valid), stage]
        )
        return appended_df

    def take_blacklist(self) -> DataFrame:
        """Stage the passport workbooks, then append and return their valid rows without deduplicating."""
        files_df = self.drops.files.where(BLACKLIST_FILES.owns_file)
        validation = self.drops.blacklist()
        return self.draft.append(
            FACT_BLACKLIST,
            self._stage(
                STG_BLACKLIST, validation, _mark_unreadable(files_df, validation)
            ),
        )

    def take_terminals(self) -> DataFrame:
        """Stage the terminal snapshots, merge them into the dimension and return the updated dimension."""
        files_df = self.drops.files.where(TERMINAL_FILES.owns_file)
        validation = self.drops.terminals()
        return merge_stage(
            self.draft,
            TERMINALS,
            self._stage(
                STG_TERMINALS, validation, _mark_unreadable(files_df, validation)
            ),
        )

    def _stage(
        self, staging_table: Table, validation: ValidationResult, files_df: DataFrame
    ) -> DataFrame:
        writes = [
            partial(stage_files, self.draft, staging_table, validation),
            partial(self.draft.append, INBOX_RECEIPTS, files_df),
        ]
        staged_df, _ = run_concurrently(self.draft.spark, writes)
        return staged_df


@contextmanager
def receive(inbox: Inbox, warehouse: Warehouse) -> Iterator[InboxBatch]:
    """Yield the unprocessed inbox files as a batch. On success, commit the draft and move the processed files."""
    listing_df = inbox.listing()
    with warehouse.update() as draft:
        draft.create(INBOX_RECEIPTS)
        unprocessed_df = classify_files(listing_df).join(
            draft.read(INBOX_RECEIPTS), FILE_IDENTITY, "left_anti"
        )
        yield InboxBatch(draft, FileLandingSource(inbox, unprocessed_df))
    moved_count = inbox.file_away(
        listing_df.join(draft.read(INBOX_RECEIPTS), FILE_IDENTITY)
    )
    logger.info(
        "Published version %d of %s and moved %d files",
        draft.version,
        warehouse.root,
        moved_count,
    )


def load_transaction_files(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Append the inbox's transaction files to the fact table, then archive them. Returns the appended rows."""
    with receive(inbox, warehouse) as batch:
        return batch.take_transactions()


def load_blacklist_workbooks(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Append the inbox's passport workbooks to the blacklist, then archive them. Returns the full blacklist."""
    with receive(inbox, warehouse) as batch:
        batch.take_blacklist()
    return warehouse.read(FACT_BLACKLIST)


def dispatch_and_archive_inbox(inbox: Inbox) -> DataFrame:
    """Route inbox files by name only: archive feed files, quarantine undated ones and leave the rest in place."""
    files_df = classify_files(inbox.listing())
    inbox.file_away(files_df)
    return files_df.select("file_name", "kind", "file_date", "status", "archive_name")


def _mark_unreadable(files_df: DataFrame, validation: ValidationResult) -> DataFrame:
    """Mark workbooks rejected at the file level to be quarantined instead of archived."""
    return files_df.join(
        validation.rejected.where("line_no IS NULL"), "file_name", "left"
    ).selectExpr(
        *FILE_IDENTITY,
        f"if(reason IS NULL, status, '{QUARANTINED}') AS status",
        "if(reason IS NULL, archive_name, NULL) AS archive_name",
    )
