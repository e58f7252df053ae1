"""Tests for transaction line parsing and validation. The malformed lines are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cardwatch.schemas import INBOX_LINES
from cardwatch.session import session_settings
from cardwatch.sources.transaction_lines import validate_transaction_lines
from tests.support.rows import make_table_df

FILE = "transactions_01032024.txt"


def run_line_checks(spark, lines):
    numbered_lines = [
        (FILE, line_no, line) for line_no, line in enumerate(["1;;;;;;", "", *lines], 1)
    ]
    return validate_transaction_lines(make_table_df(spark, INBOX_LINES, numbered_lines))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_values_are_parsed_exactly_regardless_of_time_zone_and_ansi_mode(spark, ansi):
    # The first line's timestamp falls in this time zone's daylight saving gap.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": ansi,
    }
    lines = [
        '007;2024-03-10 02:30:00.5;12,34; "1" ;a;b;c',
        "2;;-7;;;;",
        "3;;9999999999999999,9;;;;",
        "4;;;;;;",
    ]
    with session_settings(spark, settings):
        first_row, *other_rows = (
            run_line_checks(spark, lines).valid.orderBy("line_no").collect()
        )
    expected_timestamp = datetime(2024, 3, 10, 2, 30, 0, 500_000)
    assert tuple(first_row) == (
        FILE,
        3,
        "007",
        expected_timestamp,
        ' "1" ',
        "a",
        Decimal("12.34"),
        "b",
        "c",
        date(2024, 3, 1),
    )
    assert [row.amt for row in other_rows] == [-7, Decimal("9999999999999999.9"), None]
    assert {(row.trans_date, row.card_num, row.terminal) for row in other_rows} == {
        (None, None, None)
    }


def test_rejection_reason_is_first_failed_check(spark):
    invalid_dates = ["2024-02-30", "2024-3-1", "0000-01-01", " 2024-03-01"]
    invalid_times = [
        "",
        " 24:00:00",
        " 00:00:60",
        "T00:00:00",
        " 00:00:00.",
        " 00:00:00.1234567",
        " 00:00:00\n",
    ]
    invalid_amounts = ["1.5", "1,234", "1,", ",5", "+1", "1e3", "1 ", "1" * 17, "١٢"]
    reasons_by_line = {
        " ": "field_count",
        "1;;;;;;;": "field_count",
        f";x;x;{'😀' * 101};;;": "too_long",
        f";x;x;{'😀' * 100};;;": "trans_id",
        **{f"1;{day} 00:00:00;x;;;;": "trans_date" for day in invalid_dates},
        **{f"1;2024-03-01{time};x;;;;": "trans_date" for time in invalid_times},
        **{f"1;;{amount};;;;": "amt" for amount in invalid_amounts},
    }
    valid_df, rejected_df = run_line_checks(spark, reasons_by_line)
    assert dict(rejected_df.select("line", "reason").collect()) == reasons_by_line
    assert valid_df.isEmpty()
