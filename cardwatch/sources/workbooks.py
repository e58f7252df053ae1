"""Read terminal lists and passport blacklists from workbooks. Columns are mapped by position, ignoring headers."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cardwatch.functions.parsing import any_too_long, parse_date
from cardwatch.schemas import DATE, TEXT, Table
from cardwatch.session import materialize
from cardwatch.sources import xlsx
from cardwatch.sources.feeds import BLACKLIST_FILES, TERMINAL_FILES, Feed
from cardwatch.sources.tables import ValidationResult

cloudpickle.register_pickle_by_value(xlsx)

# Workbook schemas: each sheet's name and its columns in order, starting at column A.
BLACKLIST_SHEET = Table("blacklist", {"entry_dt": DATE, "passport_num": TEXT})
TERMINAL_SHEET = Table(
    "terminals",
    {
        "terminal_id": TEXT,
        "terminal_type": TEXT,
        "terminal_city": TEXT,
        "terminal_address": TEXT,
    },
)


class Workbooks(NamedTuple):
    """Workbook ``files`` by ``file_name``, with either a ``content`` column or an executor-side ``fetch`` function."""

    files: DataFrame
    fetch: xlsx.Fetch = xlsx.given_contents


def validate_blacklist_workbooks(workbooks: Workbooks) -> ValidationResult:
    """Parse and validate the passport blacklist files in ``workbooks``."""
    return _validate_sheets(workbooks, BLACKLIST_FILES, BLACKLIST_SHEET)


def validate_terminal_workbooks(workbooks: Workbooks) -> ValidationResult:
    """Parse and validate the terminal files in ``workbooks``, using the file date as ``update_dt``."""
    return _validate_sheets(workbooks, TERMINAL_FILES, TERMINAL_SHEET)


def _read_sheet_cells(workbooks: Workbooks, sheet: Table) -> DataFrame:
    """Read the sheet's cells as strings."""
    date_columns = [
        position for position, dtype in enumerate(sheet.types.values()) if dtype == DATE
    ]
    unpack = partial(
        xlsx.unpack_sheets,
        sheet.name,
        len(sheet.columns),
        date_columns,
        workbooks.fetch,
    )
    return materialize(
        workbooks.files.mapInArrow(unpack, xlsx.ROWS), f"{sheet.name}-cells"
    )


def _validate_sheets(
    workbooks: Workbooks, feed: Feed, sheet: Table
) -> ValidationResult:
    """Split sheet rows into valid and rejected rows. A file-level error yields one reject with a null ``line_no``."""
    file_date_check = f"if({feed.lacks_date}, 'file_date', NULL) AS fault"
    cells_df = _read_sheet_cells(
        workbooks._replace(
            files=workbooks.files.where(feed.owns_file).selectExpr("*", file_date_check)
        ),
        sheet,
    )

    raw_exprs = {
        name: f"get(cells, {position})" for position, name in enumerate(sheet.columns)
    }
    date_exprs = {
        name: parse_date(raw_exprs[name])
        for name, dtype in sheet.types.items()
        if dtype == DATE
    }
    reason_exprs = [
        "fault",
        f"if({any_too_long(raw_exprs.values())}, 'too_long', NULL)",
    ]
    reason_exprs += [
        f"if({raw_exprs[name]} IS NOT NULL AND {expr} IS NULL, '{name}', NULL)"
        for name, expr in date_exprs.items()
    ]
    is_data = f"line_no <> 1 AND coalesce({', '.join(raw_exprs.values())}) IS NOT NULL"
    checked_df = cells_df.where(f"fault IS NOT NULL OR ({is_data})").selectExpr(
        "*", f"coalesce({', '.join(reason_exprs)}) AS reason"
    )

    column_exprs = {
        **raw_exprs,
        **date_exprs,
        **({"update_dt": feed.file_date} if feed.dated else {}),
    }
    return ValidationResult(
        checked_df.where("reason IS NULL").selectExpr(
            "file_name", *[f"{expr} AS {name}" for name, expr in column_exprs.items()]
        ),
        checked_df.where("reason IS NOT NULL").selectExpr(
            "file_name", "line_no", "to_json(cells) AS line", "reason"
        ),
    )
