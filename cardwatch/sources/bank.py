"""Read the bank's client, account and card tables from its database or from Parquet extracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardwatch.functions.parsing import any_too_long
from cardwatch.schemas import Dimension, Table
from cardwatch.sources.tables import ValidationResult, ParquetExtracts, Tables

JDBC_CONFIG_PREFIX = "spark.cardwatch.jdbc."
DEFAULT_CONNECTIONS = 8


class SchemaMismatchError(ValueError):
    """A declared column is missing from a source table or has a different type."""


def select_declared_columns(df: DataFrame, table: Table) -> DataFrame:
    """Validate and select the declared columns. A missing one is an error, as its nulls would overwrite a dimension."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in table.types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
    return df.select(*table.columns)


class SourceFiles(ParquetExtracts):
    """Source tables read from Parquet extracts and validated against the declared schemas."""

    def read(self, table: Table) -> DataFrame:
        return select_declared_columns(
            self.spark.read.parquet(self.location(table)), table
        )


class SourceDatabase(Tables):
    """Source tables read over JDBC: ``src_clients`` maps to ``<schema>.clients``, and so on.

    Each table is read over parallel connections, range-partitioned on ``create_dt``. That column is immutable,
    so no row is read twice. If the dates are skewed, pass ``hash_sql``, a template for the database's integer
    hash function such as ``hashtext({})``, to hash-partition on the key instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        schema: str | None = None,
        connections: int = DEFAULT_CONNECTIONS,
        hash_sql: str | None = None,
    ):
        super().__init__(spark)
        self._url = url
        self._properties = {"fetchsize": "10000", **(properties or {})}
        self._prefix = f"{schema}." if schema else ""
        self._connections = connections
        self._hash_sql = hash_sql

    def read(self, table: Table) -> DataFrame:
        table_name = self._prefix + table.name.removeprefix("src_")
        df = (
            self._read_by_key(table_name, table.key)
            if self._hash_sql
            else self._read_by_date(table_name)
        )
        return select_declared_columns(df, table)

    def _read_by_key(self, table_name: str, key: str) -> DataFrame:
        partition_expr = (
            f"COALESCE(ABS(MOD({self._hash_sql.format(key)}, {self._connections})), 0)"
        )
        predicates = [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(self._connections)
        ]
        return self.spark.read.jdbc(
            self._url, table_name, predicates=predicates, properties=self._properties
        )

    def _read_by_date(self, table_name: str) -> DataFrame:
        bounds_query = f"(SELECT MIN(create_dt) AS lo, MAX(create_dt) AS hi FROM {table_name}) bounds"
        min_date, max_date = self.spark.read.jdbc(
            self._url, bounds_query, properties=self._properties
        ).first()
        reader = self.spark.read
        if min_date != max_date:
            reader = reader.options(
                partitionColumn="create_dt",
                lowerBound=min_date,
                upperBound=max_date,
                numPartitions=self._connections,
            )
        return reader.jdbc(self._url, table_name, properties=self._properties)


def open_source(spark: SparkSession, location: str) -> Tables:
    """Open the source tables in a folder or at a JDBC URL.

    JDBC sources are configured by the session settings prefixed with :data:`JDBC_CONFIG_PREFIX`. ``schema``,
    ``connections`` and ``hashSql`` map to :class:`SourceDatabase` parameters; any others, such as ``user`` and
    ``password``, are passed through as JDBC options.
    """
    if not location.startswith("jdbc:"):
        return SourceFiles(spark, location)
    settings = spark.conf.getAll.items()
    options = {
        name.removeprefix(JDBC_CONFIG_PREFIX): value
        for name, value in settings
        if name.startswith(JDBC_CONFIG_PREFIX)
    }
    schema = options.pop("schema", None)
    hash_sql = options.pop("hashSql", None)
    connections = int(options.pop("connections", DEFAULT_CONNECTIONS))
    return SourceDatabase(spark, location, options, schema, connections, hash_sql)


def read_source_rows(source: Tables, dimension: Dimension) -> DataFrame:
    """Read a dimension's source table and rename its columns, by position, to the warehouse names."""
    return source.read(dimension.source).toDF(*dimension.table.columns)


def validate_source_rows(df: DataFrame, dimension: Dimension) -> ValidationResult:
    """Split ``df`` into valid rows and rows rejected for exceeding the warehouse's text length limit."""
    too_long = any_too_long(dimension.table.text_columns)
    return ValidationResult(
        df.where(f"NOT {too_long}"),
        df.where(too_long).withColumn("reason", lit("too_long")),
    )
