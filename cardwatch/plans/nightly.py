"""Warehouse initialization and the nightly load job."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from cardwatch import schemas
from cardwatch.plans.dimensions import delete_unlisted, refresh_from_source
from cardwatch.plans.incremental import merge_changes, create_initial_watermarks
from cardwatch.plans.intake import receive
from cardwatch.plans.reports import report_new_hits
from cardwatch.rules.report import report_rows
from cardwatch.session import run_concurrently, scratch_tables
from cardwatch.sources.inbox import Inbox
from cardwatch.sources.tables import Tables
from cardwatch.sources.warehouse import Draft, Warehouse

logger = logging.getLogger(__name__)

CORE_TABLES = (
    *schemas.FACTS_AND_DIMENSIONS,
    schemas.STG_TRANSACTIONS,
    schemas.STG_BLACKLIST,
    *[dimension.stage for dimension in schemas.DIMENSIONS],
    *[dimension.key_list for dimension in schemas.SOURCE_DIMENSIONS],
    *[dimension.quarantine for dimension in schemas.SOURCE_DIMENSIONS],
    schemas.QUARANTINE,
    schemas.INBOX_RECEIPTS,
    schemas.FRAUD_REPORT,
    schemas.LOAD_WATERMARKS,
)
APPENDED_TABLES = (
    schemas.FACT_TRANSACTIONS,
    schemas.FACT_BLACKLIST,
    schemas.QUARANTINE,
    schemas.INBOX_RECEIPTS,
)


@dataclass(frozen=True)
class NightMode:
    """Incremental processing options for the nightly job.

    ``since_marks``: extract only the source rows changed since each table's watermark.
    ``delete_vanished``: also extract all keys, and delete clients, accounts and cards missing from the source.
    ``once_per_id``: deduplicate by transaction ID, appending only the first row for each ID not yet stored.
    ``new_hits_only``: append new hits to ``reported_hits`` instead of writing all hits to ``fraud_report``.
    """

    since_marks: bool = False
    delete_vanished: bool = False
    once_per_id: bool = False
    new_hits_only: bool = False


FULL = NightMode()
INCREMENTAL = NightMode(
    since_marks=True, delete_vanished=True, once_per_id=True, new_hits_only=True
)


def create_warehouse(warehouse: Warehouse) -> None:
    """Create missing core tables and seed the watermarks. Existing tables and watermarks are left unchanged."""
    if missing_tables := warehouse.missing(*CORE_TABLES):
        with warehouse.update() as draft:
            draft.create(*missing_tables)
            if schemas.LOAD_WATERMARKS in missing_tables:
                draft.append(
                    schemas.LOAD_WATERMARKS, create_initial_watermarks(warehouse.spark)
                )
        logger.info("Created %d tables in %s", len(missing_tables), warehouse.root)


def run_nightly(
    source: Tables,
    inbox: Inbox,
    warehouse: Warehouse,
    run_date: date,
    mode: NightMode = FULL,
) -> None:
    """Load the source tables and inbox files, build the run's fraud report, and commit everything atomically.

    Safe to retry with the same arguments after a failure at any point: no file is lost or loaded twice, and
    the report rows for the run date are not duplicated.
    """
    create_warehouse(warehouse)
    with scratch_tables(warehouse.spark), receive(inbox, warehouse) as batch:
        draft = batch.draft
        load_transactions = partial(batch.take_transactions, mode.once_per_id)
        load_source_tables = partial(_load_source, draft, source, mode)
        run_concurrently(
            warehouse.spark,
            [
                load_transactions,
                batch.take_terminals,
                batch.take_blacklist,
                load_source_tables,
            ],
        )
        logger.info("Facts and dimensions for %s are written", run_date)
        if mode.new_hits_only:
            report_new_hits(draft, run_date)
        else:
            draft.replace_period(
                schemas.FRAUD_REPORT, report_rows(draft, run_date), run_date
            )


def compact_warehouse(warehouse: Warehouse, max_folders: int) -> None:
    """Compact the directories created by nightly appends, such as those late-arriving data adds to old partitions."""
    with warehouse.update() as draft:
        run_concurrently(
            warehouse.spark,
            [partial(draft.compact, table, max_folders) for table in APPENDED_TABLES],
        )


def _load_source(draft: Draft, source: Tables, mode: NightMode) -> None:
    dimensions = schemas.SOURCE_DIMENSIONS
    if mode.since_marks:
        merge_changes(draft, source, dimensions)
    else:
        run_concurrently(
            draft.spark,
            [
                partial(refresh_from_source, draft, source, dimension)
                for dimension in dimensions
            ],
        )
    if mode.delete_vanished:
        run_concurrently(
            draft.spark,
            [
                partial(delete_unlisted, draft, source, dimension)
                for dimension in dimensions
            ],
        )
