"""Storage-independent read access to declared tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardwatch import schemas
from cardwatch.schemas import Table

# A day or a week, identified by its start date.
Period = date | str


def collect_periods(
    rows: DataFrame, table: Table, time: str | None = None
) -> list[str]:
    """Collect the distinct ``table`` periods in ``rows`` for partition pruning. The date range bounds their count."""
    starts_df = (
        rows.selectExpr(f"{table.period_start(time)} AS start").dropna().distinct()
    )
    return sorted(start for (start,) in starts_df.selectExpr("string(start)").collect())


def filter_by_periods(
    rows: DataFrame, table: Table, periods: Collection[Period]
) -> DataFrame:
    """Return the rows whose time column falls within one of the given periods."""
    if not periods:
        return rows.limit(0)
    start_dates = ", ".join(f"DATE '{period}'" for period in periods)
    # Unlike the IN filter, a plain lower bound can be pushed down to skip Parquet row groups.
    lower_bound = f"{table.time_column} >= CAST(array_min(array({start_dates})) AS {schemas.TIMESTAMP})"
    return rows.where(f"{lower_bound} AND {table.period_start()} IN ({start_dates})")


def build_key_range_predicate(rows: DataFrame, key: str) -> Column:
    """Build a range predicate covering every string ``key`` in ``rows``, for Parquet row group pruning.

    If keys increase with each load, a lookup of one load's keys reads only the footers of other loads' files.
    Non-ASCII bounds are omitted because invalid UTF-8 bytes would be corrupted on the round trip through the driver.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    lower_bound = col(key) >= min_key if min_key.isascii() else lit(True)
    return lower_bound & (col(key) <= max_key) if max_key.isascii() else lower_bound


class ValidationResult(NamedTuple):
    """Valid rows to load and rejected rows to quarantine. Rejected rows include a ``reason``."""

    valid: DataFrame
    rejected: DataFrame


class Tables(ABC):
    """A set of tables that the rules and analyses can run on."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the full table with its declared columns."""

    def read_periods(self, table: Table, periods: Collection[Period]) -> DataFrame:
        """Read the table's rows for the given days or weeks."""
        return filter_by_periods(self.read(table), table, periods)

    @property
    def transactions(self) -> DataFrame:
        return self.read(schemas.FACT_TRANSACTIONS)

    @property
    def blacklist(self) -> DataFrame:
        return self.read(schemas.FACT_BLACKLIST)

    @property
    def clients(self) -> DataFrame:
        return self.read(schemas.DIM_CLIENTS)

    @property
    def accounts(self) -> DataFrame:
        return self.read(schemas.DIM_ACCOUNTS)

    @property
    def cards(self) -> DataFrame:
        return self.read(schemas.DIM_CARDS)

    @property
    def terminals(self) -> DataFrame:
        return self.read(schemas.DIM_TERMINALS)


class ParquetExtracts(Tables):
    """A folder with one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder

    def location(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.location(table))


class DataFrameTables(Tables):
    """Tables backed by existing DataFrames."""

    def __init__(self, spark: SparkSession, rows: Mapping[Table, DataFrame]):
        super().__init__(spark)
        self._rows = rows

    def read(self, table: Table) -> DataFrame:
        return self._rows[table]


class AsOfTables(Tables):
    """A view of ``tables`` that excludes transactions from files dated after ``as_of_date``."""

    def __init__(self, tables: Tables, as_of_date: date):
        super().__init__(tables.spark)
        self._tables = tables
        self._last_day = as_of_date

    def read(self, table: Table) -> DataFrame:
        df = self._tables.read(table)
        return (
            df.where(f"update_dt <= DATE '{self._last_day}'")
            if table is schemas.FACT_TRANSACTIONS
            else df
        )
