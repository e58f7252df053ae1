"""Tests for the bank source, using Spark's bundled Derby as an in-memory database in the test JVM."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardwatch.plans import sql
from cardwatch.plans.staging import stage_source_tables
from cardwatch.schemas import SOURCE_DIMENSIONS, SRC_CARDS
from cardwatch.session import session_settings
from cardwatch.sources.bank import JDBC_CONFIG_PREFIX, SchemaMismatchError, open_source
from tests.support.compare import assert_matches_sql, run_duckdb_query

JDBC_URL = "jdbc:derby:memory:bank"


@pytest.fixture(scope="module")
def database(spark, messy_folder, tmp_path_factory):
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "log")
    )
    statement = java.sql.DriverManager.getConnection(
        f"{JDBC_URL};create=true"
    ).createStatement()

    def to_sql_literal(value) -> str:
        return "NULL" if value is None else "'" + str(value).replace("'", "''") + "'"

    for dimension in SOURCE_DIMENSIONS:
        columns_ddl = dimension.source.ddl.replace("string", "varchar(400)")
        statement.execute(
            f"CREATE TABLE bank.{dimension.entity} ({columns_ddl}, unrelated int)"
        )
        for row in run_duckdb_query(messy_folder, f"FROM {dimension.source.name}"):
            statement.execute(
                f"INSERT INTO bank.{dimension.entity} VALUES ({', '.join(map(to_sql_literal, row))}, 0)"
            )
    return JDBC_URL


@pytest.mark.parametrize(
    "sharing", [{}, {"hashSql": "LENGTH({})"}], ids=["by date", "by key"]
)
def test_partitioned_jdbc_read_returns_each_row_once(
    spark, database, messy_folder, sharing
):
    options = {"schema": "bank", "connections": "3", **sharing}
    with session_settings(
        spark, {JDBC_CONFIG_PREFIX + name: value for name, value in options.items()}
    ):
        assert open_source(spark, database).read(SRC_CARDS).rdd.getNumPartitions() == 3
        assert_matches_sql(
            stage_source_tables(spark, database), messy_folder, sql.STAGED_SOURCE_TABLES
        )


def test_missing_column_or_changed_type_raises_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"card_num": [7]}), tmp_path / "src_cards.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="card_num is bigint, expected string; account is missing",
    ):
        open_source(spark, str(tmp_path)).read(SRC_CARDS)
