"""Feed definitions and classification of landing files by name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardwatch.functions.parsing import parse_filename_date

ARCHIVED = "archived"
QUARANTINED = "quarantined"
IGNORED = "ignored"

ARCHIVE_SUFFIX = ".backup"


@dataclass(frozen=True)
class Feed:
    """A type of landing file, identified by its file name prefix. ``dated`` feeds require a date in the name.

    The properties are SQL expressions on the ``file_name`` column.
    """

    kind: str
    prefix: str
    extension: str
    dated: bool

    @property
    def owns_file(self) -> str:
        return f"startswith(file_name, '{self.prefix}')"

    @property
    def file_date(self) -> str:
        return (
            parse_filename_date("file_name", self.extension) if self.dated else "NULL"
        )

    @property
    def lacks_date(self) -> str:
        return f"({self.file_date} IS NULL)" if self.dated else "false"

    @property
    def archive_name(self) -> str:
        return f"replace(file_name, '{self.extension}', '{self.extension}{ARCHIVE_SUFFIX}')"


# The three feeds, with the case-sensitive prefixes and extensions used by the upstream systems.
BLACKLIST_FILES = Feed("blacklist", "passport", ".xlsx", dated=False)
TERMINAL_FILES = Feed("terminals", "termin", ".xlsx", dated=True)
TRANSACTION_FILES = Feed("transactions", "transac", ".txt", dated=True)
FEEDS = (BLACKLIST_FILES, TERMINAL_FILES, TRANSACTION_FILES)


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``kind``, ``file_date``, ``status`` and ``archive_name``, derived from ``file_name`` alone."""

    def build_case_expr(
        alias: str, get_expr: Callable[[Feed], str], otherwise: str = "NULL"
    ) -> str:
        when_clauses = " ".join(
            f"WHEN {feed.owns_file} THEN {get_expr(feed)}" for feed in FEEDS
        )
        return f"CASE {when_clauses} ELSE {otherwise} END AS {alias}"

    return files.selectExpr(
        "*",
        build_case_expr("kind", lambda feed: f"'{feed.kind}'"),
        build_case_expr("file_date", lambda feed: feed.file_date),
        build_case_expr(
            "status",
            lambda feed: f"if({feed.lacks_date}, '{QUARANTINED}', '{ARCHIVED}')",
            f"'{IGNORED}'",
        ),
        build_case_expr(
            "archive_name",
            lambda feed: f"if({feed.lacks_date}, NULL, {feed.archive_name})",
        ),
    )
