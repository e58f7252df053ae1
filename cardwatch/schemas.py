"""Schema definitions for the bank's source tables and the core warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

MAX_TEXT_LENGTH = 100

TEXT = "string"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
COUNT = "bigint"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

DAY = "day"
WEEK = "week"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and its columns with their SQL types.

    A table with a ``time_column`` is partitioned on that column, with one folder per ``period`` (day or week).
    ``optional`` columns may be omitted on write and default to null.
    """

    name: str
    types: dict[str, str]
    time_column: str | None = None
    period: str = DAY
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        """The key column, which is always the first. Not enforced: keys may be null or duplicated."""
        return self.columns[0]

    @property
    def text_columns(self) -> list[str]:
        return [name for name, dtype in self.types.items() if dtype == TEXT]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def withdrawals(self) -> Table:
        """The tombstone table for rows deleted since this table's files were last rewritten."""
        return replace(self, name=f"{self.name}_withdrawn")

    def can_read(self, stored_ddl: str) -> bool:
        """Return whether ``stored_ddl`` matches this schema, allowing for optional columns added later."""
        stored_fields = stored_ddl.split(", ")
        declared_fields = {
            name: f"{name} {dtype}" for name, dtype in self.types.items()
        }
        return stored_fields == [
            field
            for name, field in declared_fields.items()
            if name not in self.optional or field in stored_fields
        ]

    def period_start(self, time: str | None = None) -> str:
        """Return SQL for the first day of the period containing ``time``, which defaults to ``time_column``."""
        day = f"date({time or self.time_column})"
        return day if self.period == DAY else f"trunc({day}, '{self.period}')"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` by name, in schema order and cast to the declared types."""
        exprs = {
            name: "NULL" if name in self.optional and name not in df.columns else name
            for name in self.types
        }
        return df.selectExpr(
            *[
                f"CAST({exprs[name]} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            ]
        )


_AUDIT_DATES = {"create_dt": DATE, "update_dt": DATE}
_CLIENT_DOCUMENTS = {
    "date_of_birth": DATE,
    "passport_num": TEXT,
    "passport_valid_to": DATE,
    "phone": TEXT,
}
_CLIENT_NAME = {"client_id": TEXT, "last_name": TEXT, "first_name": TEXT}
_TERMINAL = {
    "terminal_id": TEXT,
    "terminal_type": TEXT,
    "terminal_city": TEXT,
    "terminal_address": TEXT,
}

SRC_CLIENTS = Table(
    "src_clients",
    {**_CLIENT_NAME, "patronymic": TEXT, **_CLIENT_DOCUMENTS, **_AUDIT_DATES},
)
SRC_ACCOUNTS = Table(
    "src_accounts", {"account": TEXT, "valid_to": DATE, "client": TEXT, **_AUDIT_DATES}
)
SRC_CARDS = Table("src_cards", {"card_num": TEXT, "account": TEXT, **_AUDIT_DATES})

INBOX_LINES = Table("inbox_lines", {"file_name": TEXT, "line_no": COUNT, "line": TEXT})
INBOX_WORKBOOKS = Table("inbox_workbooks", {"file_name": TEXT, "content": "binary"})
CORRECTED_LINES = Table(
    "corrected_lines", {"correction_id": COUNT, "resent_dt": DATE, **INBOX_LINES.types}
)

FACT_TRANSACTIONS = Table(
    "fact_transactions",
    {
        "trans_id": TEXT,
        "trans_date": TIMESTAMP,
        "card_num": TEXT,
        "oper_type": TEXT,
        "amt": MONEY,
        "oper_result": TEXT,
        "terminal": TEXT,
        "update_dt": DATE,
    },
    time_column="trans_date",
)
FACT_BLACKLIST = Table("fact_blacklist", {"passport_num": TEXT, "entry_dt": DATE})

DIM_CLIENTS = Table(
    "dim_clients",
    {**_CLIENT_NAME, "patronimic": TEXT, **_CLIENT_DOCUMENTS, **_AUDIT_DATES},
)
DIM_ACCOUNTS = Table(
    "dim_accounts",
    {"account_num": TEXT, "valid_to": DATE, "client": TEXT, **_AUDIT_DATES},
)
DIM_CARDS = Table("dim_cards", {"card_num": TEXT, "account_num": TEXT, **_AUDIT_DATES})
DIM_TERMINALS = Table("dim_terminals", {**_TERMINAL, **_AUDIT_DATES})

STG_TRANSACTIONS = Table("stg_transactions", FACT_TRANSACTIONS.types)
STG_BLACKLIST = Table("stg_blacklist", FACT_BLACKLIST.types)
STG_TERMINALS = Table(
    "stg_terminals", {"file_name": TEXT, **_TERMINAL, "update_dt": DATE}
)

FRAUD_REPORT = Table(
    "fraud_report",
    {
        "event_dt": TIMESTAMP,
        "passport": TEXT,
        "fio": TEXT,
        "phone": TEXT,
        "event_type": TEXT,
        "report_dt": DATE,
    },
)
LOAD_WATERMARKS = Table(
    "load_marks", {"schema_name": TEXT, "table_name": TEXT, "max_update_dt": TIMESTAMP}
)

# Rejected lines and worksheet rows. ``line_no`` is null when a whole workbook was rejected; ``status`` is null until
# a correction for the line arrives.
REJECTED_COLUMNS = (*INBOX_LINES.columns, "reason")
QUARANTINE = Table(
    "quarantine_files",
    {**INBOX_LINES.types, "reason": TEXT, "status": TEXT},
    optional=("status",),
)
INBOX_RECEIPTS = Table(
    "inbox_receipts",
    {
        "file_name": TEXT,
        "size": COUNT,
        "modified_ns": COUNT,
        "status": TEXT,
        "archive_name": TEXT,
    },
)


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension (overwritten in place), with its source and staging tables.

    ``padded_keys``: trailing spaces are trimmed from keys before any comparison.
    ``full_lists``: the staging table is a full snapshot, so stored keys missing from it are deleted.
    """

    entity: str
    table: Table
    stage: Table
    source: Table | None = None
    padded_keys: bool = False
    full_lists: bool = False

    @property
    def key(self) -> str:
        return self.table.key

    @property
    def clean_key(self) -> str:
        """SQL for the normalized key used for comparison and storage."""
        return f"rtrim({self.key})" if self.padded_keys else self.key

    @property
    def tracked(self) -> list[str]:
        """The change-detection columns. A difference in any of them overwrites the stored row."""
        return [name for name in self.table.columns[1:] if name not in _AUDIT_DATES]

    @property
    def key_list(self) -> Table:
        """The staging table for the keys that currently exist in the source."""
        return Table(f"stg_{self.entity}_keys", {self.key: TEXT})

    @property
    def changes(self) -> Table:
        """The staging table for an incremental extract."""
        return Table(f"stg_{self.entity}_changes", self.table.types)

    @property
    def quarantine(self) -> Table:
        """The quarantine table for source rows that can't be loaded."""
        return Table(f"quarantine_{self.entity}", {**self.table.types, "reason": TEXT})


CLIENTS = Dimension(
    "clients", DIM_CLIENTS, Table("stg_clients", DIM_CLIENTS.types), SRC_CLIENTS
)
ACCOUNTS = Dimension(
    "accounts", DIM_ACCOUNTS, Table("stg_accounts", DIM_ACCOUNTS.types), SRC_ACCOUNTS
)
CARDS = Dimension(
    "cards", DIM_CARDS, Table("stg_cards", DIM_CARDS.types), SRC_CARDS, padded_keys=True
)
TERMINALS = Dimension("terminals", DIM_TERMINALS, STG_TERMINALS, full_lists=True)

SOURCE_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)
DIMENSIONS = (*SOURCE_DIMENSIONS, TERMINALS)
FACTS_AND_DIMENSIONS = (
    FACT_TRANSACTIONS,
    FACT_BLACKLIST,
    DIM_CLIENTS,
    DIM_ACCOUNTS,
    DIM_CARDS,
    DIM_TERMINALS,
)
