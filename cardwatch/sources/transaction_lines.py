"""Parse transaction file lines into rows, assigning a rejection reason to invalid lines.

The files have no quoting and whitespace is significant, so lines are split on every semicolon. Spark's CSV reader
isn't used because it provides no line numbers and silently parses the amount ``12,34`` as 1234.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cardwatch.functions.parsing import any_too_long, parse_amount, parse_timestamp
from cardwatch.schemas import FACT_TRANSACTIONS, REJECTED_COLUMNS
from cardwatch.sources.feeds import TRANSACTION_FILES
from cardwatch.sources.tables import ValidationResult

# File format: the delimiter and the field order.
SEPARATOR = ";"
FIELDS = (
    "trans_id",
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)

_RAW_FIELD_EXPRS = {
    name: f"get(fields, {position})" for position, name in enumerate(FIELDS)
}
_PARSED_FIELD_EXPRS = {
    **{name: f"nullif({expr}, '')" for name, expr in _RAW_FIELD_EXPRS.items()},
    "trans_date": parse_timestamp(_RAW_FIELD_EXPRS["trans_date"]),
    "amt": parse_amount(_RAW_FIELD_EXPRS["amt"]),
}
_REJECT_REASON_EXPR = f"""
CASE WHEN update_dt IS NULL THEN 'file_date'
     WHEN size(fields) <> {len(FIELDS)} THEN 'field_count'
     WHEN {any_too_long(_RAW_FIELD_EXPRS.values())} THEN 'too_long'
     WHEN trans_id IS NULL THEN 'trans_id'
     WHEN trans_date IS NULL AND {_RAW_FIELD_EXPRS["trans_date"]} <> '' THEN 'trans_date'
     WHEN amt IS NULL AND {_RAW_FIELD_EXPRS["amt"]} <> '' THEN 'amt'
END AS reason
"""


def validate_transaction_lines(lines_df: DataFrame) -> ValidationResult:
    """Parse and validate the transaction file lines in ``lines_df``, skipping headers and empty lines.

    Valid rows contain ``file_name``, ``line_no`` and the fact columns, with the file date as
    ``update_dt``. Rejected lines get the first matching rejection reason.
    """
    return split_parsed(parse_lines(lines_df.where(TRANSACTION_FILES.owns_file)))


def parse_lines(
    lines_df: DataFrame, load_date: str = TRANSACTION_FILES.file_date
) -> DataFrame:
    """Parse each ``line`` into the fact columns, adding a rejection ``reason`` if it is invalid."""
    fields_df = _with_columns_evaluated_once(
        lines_df, {"fields": f"split(line, '{SEPARATOR}')"}
    )
    return (
        _with_columns_evaluated_once(
            fields_df, {**_PARSED_FIELD_EXPRS, "update_dt": load_date}
        )
        .selectExpr("*", _REJECT_REASON_EXPR)
        .drop("fields")
    )


def split_parsed(parsed_df: DataFrame) -> ValidationResult:
    """Split numbered lines from :func:`parse_lines` into valid and rejected rows. Only rejects need the raw text."""
    data_df = parsed_df.where("line_no <> 1")
    return ValidationResult(
        data_df.where("reason IS NULL").selectExpr(
            "file_name", "line_no", *FACT_TRANSACTIONS.columns
        ),
        data_df.where("reason IS NOT NULL AND line <> ''").selectExpr(
            *REJECTED_COLUMNS
        ),
    )


def _with_columns_evaluated_once(
    df: DataFrame, column_exprs: Mapping[str, str]
) -> DataFrame:
    """Add columns by exploding a single-element array, so Spark doesn't re-evaluate them in every filter."""
    struct_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in column_exprs.items()
    )
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")
