"""Builders for test rows and tables. All names, passports, phones and cards are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardwatch import schemas
from cardwatch.schemas import Table

NOON = datetime(2024, 3, 10, 12)
TODAY = NOON.date()
YESTERDAY = TODAY - timedelta(days=1)
TOMORROW = TODAY + timedelta(days=1)
HEADER = "id;time;amount;card;type;result;terminal"

INPUT_TABLES = (
    *schemas.FACTS_AND_DIMENSIONS,
    *[dimension.source for dimension in schemas.SOURCE_DIMENSIONS],
    schemas.LOAD_WATERMARKS,
    schemas.INBOX_LINES,
    schemas.INBOX_WORKBOOKS,
    schemas.CORRECTED_LINES,
)

_ARROW_TYPES = {
    schemas.TEXT: pa.string(),
    schemas.DATE: pa.date32(),
    schemas.TIMESTAMP: pa.timestamp("us"),
    schemas.COUNT: pa.int64(),
    schemas.MONEY: pa.decimal128(18, 2),
    "binary": pa.binary(),
}

# Terminal A is in Alba, B is in Bora, and N has a null city.
TERMINALS = [("A", "POS", "Alba"), ("B", "POS", "Bora"), ("N", "POS", None)]


def make_transaction(
    trans_id,
    seconds=0,
    terminal="A",
    amt=100,
    result="SUCCESS",
    card="card",
    loaded=TODAY,
) -> tuple:
    """Build a fact row timestamped ``seconds`` after :data:`NOON`. Pass None for a null timestamp."""
    event_time = None if seconds is None else NOON + timedelta(seconds=seconds)
    return (
        trans_id,
        event_time,
        card,
        "PAYMENT",
        None if amt is None else Decimal(amt),
        result,
        terminal,
        loaded,
    )


def make_cardholder_dimensions(
    passport_valid_to: date | None = None,
    valid_to: date | None = None,
    patronymic="Cid",
) -> dict:
    """Build dimension rows for one card, its account and its client, keyed by table name."""
    return {
        "dim_cards": [("card", "account")],
        "dim_accounts": [("account", valid_to, "client")],
        "dim_clients": [
            (
                "client",
                "Ash",
                "Bo",
                patronymic,
                None,
                "passport",
                passport_valid_to,
                "phone",
            )
        ],
    }


def to_arrow_table(table: Table, rows) -> pa.Table:
    """Convert row tuples to an Arrow table, filling missing trailing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def make_table_df(spark, table: Table, rows):
    return spark.createDataFrame(to_arrow_table(table, rows), table.ddl)


def write_tables(tables_dir: Path, **rows) -> str:
    """Write every input table as a Parquet extract and return the directory. Omitted tables are empty."""
    tables_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(table, rows.pop(table.name, [])),
            tables_dir / f"{table.name}.parquet",
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(tables_dir)
