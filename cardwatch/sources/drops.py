"""Landing sources for jobs that read incoming files without moving them."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from cardwatch.schemas import INBOX_LINES, INBOX_RECEIPTS, INBOX_WORKBOOKS
from cardwatch.sources.feeds import BLACKLIST_FILES, TERMINAL_FILES, Feed
from cardwatch.sources.inbox import FILE_IDENTITY, Inbox
from cardwatch.sources.tables import ValidationResult, Tables
from cardwatch.sources.transaction_lines import validate_transaction_lines
from cardwatch.sources.warehouse import Snapshot
from cardwatch.sources.workbooks import (
    Workbooks,
    validate_blacklist_workbooks,
    validate_terminal_workbooks,
)


class LandingSource(ABC):
    """Base class for reading the three feeds, each split into valid and rejected rows."""

    @abstractmethod
    def transactions(self) -> ValidationResult:
        """Read and validate the lines of the transaction files."""

    @abstractmethod
    def workbooks(self, feed: Feed) -> Workbooks:
        """Return a feed's workbooks, partitioned across the available cores."""

    def blacklist(self) -> ValidationResult:
        return validate_blacklist_workbooks(self.workbooks(BLACKLIST_FILES))

    def terminals(self) -> ValidationResult:
        return validate_terminal_workbooks(self.workbooks(TERMINAL_FILES))


class FileLandingSource(LandingSource):
    """A landing source backed by the listed files in an inbox folder."""

    def __init__(self, inbox: Inbox, files: DataFrame):
        self.inbox, self.files = inbox, files

    def transactions(self) -> ValidationResult:
        return self.inbox.transactions(self.files)

    def workbooks(self, feed: Feed) -> Workbooks:
        """Shuffle only the file names. Each workbook is read by the Python worker that parses it."""
        file_names_df = self.inbox.spread(
            self.files.where(feed.owns_file).select("file_name")
        )
        return Workbooks(file_names_df, self.inbox.file_reader())


class TableLandingSource(LandingSource):
    """A landing source backed by the ``inbox_lines`` and ``inbox_workbooks`` tables."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def transactions(self) -> ValidationResult:
        return validate_transaction_lines(self._tables.read(INBOX_LINES))

    def workbooks(self, feed: Feed) -> Workbooks:
        """Repartition the workbooks before parsing, since unzipping costs far more than the shuffle."""
        workbooks_df = self._tables.read(INBOX_WORKBOOKS).where(feed.owns_file)
        return Workbooks(
            workbooks_df.repartition(
                self._tables.spark.sparkContext.defaultParallelism, "file_name"
            )
        )


def open_landing_source(tables: Tables, inbox: str | None = None) -> LandingSource:
    """Open the files in ``inbox`` not yet loaded into ``tables``, or the inbox tables if no folder is given."""
    if inbox is None:
        return TableLandingSource(tables)
    folder = Inbox(tables.spark, inbox)
    files = folder.listing()
    if isinstance(tables, Snapshot) and tables.has(INBOX_RECEIPTS):
        files = files.join(tables.read(INBOX_RECEIPTS), FILE_IDENTITY, "left_anti")
    return FileLandingSource(folder, files)
