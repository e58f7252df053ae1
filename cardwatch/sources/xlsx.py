"""Extract the cells of one sheet from an xlsx file, which is a zip archive of XML parts.

This module is pickled by value for executors, so it imports nothing else from the package.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterator
from datetime import date, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

ROWS = "file_name string, line_no bigint, cells array<string>, fault string"
_ARROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "fault": pa.string(),
    }
)
BATCH_ROWS = 10_000

# Yields the rows of Arrow batches one at a time, each with its file's ``content``.
Fetch = Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]

# Number format IDs that the xlsx standard reserves for dates, and the epochs of its two date systems.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_EXCEL_EPOCH_1900 = date(1899, 12, 30)
_EXCEL_EPOCH_1904 = date(1904, 1, 1)

# Control characters, and underscores that could be mistaken for the start of an escape, are encoded like ``_x000D_``.
_ESCAPE = re.compile("_x(00[01][0-9A-F]|005F)_")

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)


def _extract_text(node: Element) -> str:
    """Extract the plain or rich text of a string item, excluding phonetic hints."""
    text = "".join(
        part.text or "" for part in [*node.findall("{*}t"), *node.findall("{*}r/{*}t")]
    )
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )


class CellError(str):
    """The error value of a failed formula, such as ``#N/A``."""


class Workbook:
    """An open workbook. ``sheets`` maps each sheet name to its part in the archive."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        root = self._part("xl/workbook.xml")
        by_id, by_type = {}, {}
        for relationship in self._part("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            by_id[relationship.attrib["Id"]] = by_type[
                posixpath.basename(relationship.get("Type", ""))
            ] = part
        self.sheets = {
            sheet.get("name"): by_id[value]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        shared_strings = (
            self._part(by_type["sharedStrings"]).findall("{*}si")
            if "sharedStrings" in by_type
            else []
        )
        self._strings = [_extract_text(item) for item in shared_strings]
        self._date_styles = (
            self._find_date_styles(self._part(by_type["styles"]))
            if "styles" in by_type
            else set()
        )
        uses_1904_epoch = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.iterfind("{*}workbookPr")
        )
        self._day_zero = _EXCEL_EPOCH_1904 if uses_1904_epoch else _EXCEL_EPOCH_1900

    def rows(
        self, sheet: str, width: int, date_columns: Collection[int]
    ) -> Iterator[tuple[int, list[str | None]]]:
        """Yield each row's number and first ``width`` cells as strings. Dates in ``date_columns`` use YYYY-MM-DD."""
        row_number = 0
        with self._archive.open(self.sheets[sheet]) as stream:
            for _, row in ElementTree.iterparse(stream):
                if not row.tag.endswith("}row"):
                    continue
                row_number = int(row.get("r", row_number + 1))
                cells, column = [None] * width, -1
                for cell in row.iterfind("{*}c"):
                    column = (
                        _column_index(cell.attrib["r"])
                        if "r" in cell.attrib
                        else column + 1
                    )
                    if column < width:
                        cells[column] = self._cell(cell, column in date_columns) or None
                yield row_number, cells
                row.clear()

    def _cell(self, cell: Element, is_date_column: bool) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.iterfind("{*}is")))
        if cell_type == "s" and raw_value:
            return self._strings[int(raw_value)]
        if cell_type == "e":
            return CellError(raw_value or "#")
        if cell_type == "d" and raw_value and is_date_column:
            return raw_value.partition("T")[0]
        if cell_type != "n" or not raw_value:
            return raw_value
        number = float(raw_value)
        is_date = is_date_column and int(cell.get("s", 0)) in self._date_styles
        if (
            is_date
            and (date.min - self._day_zero).days
            <= number
            <= (date.max - self._day_zero).days
        ):
            return (self._day_zero + timedelta(days=number // 1)).isoformat()
        if raw_value.isdigit() or not number.is_integer():
            return raw_value
        decimal_value = Decimal(raw_value)
        return (
            str(int(decimal_value))
            if decimal_value == int(decimal_value)
            else raw_value
        )

    def _part(self, name: str) -> Element:
        return ElementTree.fromstring(self._archive.read(name))

    @staticmethod
    def _find_date_styles(styles: Element) -> set[int]:
        format_ids = set(_DATE_FORMAT_IDS)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            placeholders = re.sub(
                r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode", "")
            )
            if re.search("[dy]", placeholders, re.IGNORECASE):
                format_ids.add(int(custom_format.attrib["numFmtId"]))
        cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
        return {
            index
            for index, style in enumerate(cell_styles)
            if int(style.get("numFmtId", 0)) in format_ids
        }


def given_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Implement :data:`Fetch` for rows that already include their ``content``."""
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def unpack_sheets(
    sheet: str,
    width: int,
    date_columns: Collection[int],
    fetch: Fetch,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse batches of workbooks into the :data:`ROWS` schema.

    A workbook with a file-level ``fault``, set upstream or found during parsing, yields a single row with that error.
    """

    def iter_rows(workbook: Workbook) -> Iterator[dict]:
        for row_number, cells in workbook.rows(sheet, width, date_columns):
            has_cell_error = row_number != 1 and any(
                isinstance(cell, CellError) for cell in cells
            )
            yield {
                "line_no": row_number,
                "cells": cells,
                "fault": "cell_error" if has_cell_error else None,
            }

    def parse_workbook(content: bytes) -> Iterator[dict]:
        """Return all of the sheet's rows, or a single error row if it is missing or unreadable.

        Large sheets are read twice, first to check for corruption, so they are never held in memory.
        """
        try:
            workbook = Workbook(content)
            if sheet not in workbook.sheets:
                return iter([{"fault": "missing_sheet"}])
            rows = iter_rows(workbook)
            first_batch = list(itertools.islice(rows, BATCH_ROWS))
            return iter_rows(workbook) if sum(1 for _ in rows) else iter(first_batch)
        except _CORRUPT_FILE_ERRORS:
            return iter([{"fault": "unreadable"}])

    records = (
        {"file_name": file["file_name"], **row}
        for file in fetch(batches)
        for row in (
            [{"fault": file["fault"]}]
            if file["fault"]
            else parse_workbook(file["content"])
        )
    )
    while batch := list(itertools.islice(records, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch, _ARROW_SCHEMA)
