"""Helpers for comparing a DataFrame with expected rows or a DuckDB query over the same tables."""

import math
from collections import Counter

import duckdb

from cardwatch.schemas import FACT_BLACKLIST, STG_TERMINALS
from tests.support.rows import INPUT_TABLES, to_arrow_table
from tests.support.workbooks import read_valid_blacklist_rows, read_valid_terminal_rows

# DuckDB-to-Spark type names, where they differ. DuckDB widens a sum of counts to hugeint; Spark does not.
SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "hugeint": "bigint",
}
# With these settings Spark plans small tables as it would large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def to_multiset(df, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples, or of scalars if exactly one column is given."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with views over the input tables and the valid workbook rows."""
    conn = duckdb.connect()
    for table in INPUT_TABLES:
        conn.execute(
            f"CREATE VIEW {table.name} AS FROM '{tables_dir}/{table.name}.parquet'"
        )
    workbooks = dict(
        conn.execute("SELECT file_name, content FROM inbox_workbooks").fetchall()
    )
    conn.register(
        "terminal_list_rows",
        to_arrow_table(STG_TERMINALS, read_valid_terminal_rows(workbooks)),
    )
    conn.register(
        "blacklist_entry_rows",
        to_arrow_table(FACT_BLACKLIST, read_valid_blacklist_rows(workbooks)),
    )
    return conn


def run_duckdb_query(tables_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(tables_dir) as conn:
        return conn.execute(query).fetchall()


def assert_matches_sql(df, tables_dir: str, query: str) -> None:
    """Assert that the schema and rows, including duplicates, match the DuckDB query. Floats use a tolerance."""
    with connect_duckdb(tables_dir) as conn:
        expected = conn.execute(query).fetchall()
        duckdb_dtypes = [
            (name, str(dtype).lower()) for name, dtype, *_ in conn.description
        ]
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    actual = [tuple(row) for row in df.collect()]

    def drop_floats(row: tuple) -> tuple:
        return tuple(value for value in row if not isinstance(value, float))

    assert Counter(map(drop_floats, actual)) == Counter(map(drop_floats, expected))
    expected_by_key = {drop_floats(row): row for row in expected}
    for row in actual:
        for value, expected_value in zip(row, expected_by_key[drop_floats(row)]):
            assert value == expected_value or math.isclose(
                value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            ), row


def get_final_plan(df) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
