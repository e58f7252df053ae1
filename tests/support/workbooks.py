"""Build small xlsx files and parse them with regexes as an independent check on the library's reader."""

import html
import io
import re
import zipfile
from datetime import date, datetime, timedelta

EXCEL_EPOCH = date(1899, 12, 30)

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'


def build_workbook_from_xml(
    sheet_name: str,
    rows_xml: str,
    strings_xml: str = "",
    styles_xml: str = _STYLES_XML,
    settings_xml: str = "",
) -> bytes:
    """Build a workbook whose second sheet has the given name and row XML."""
    relationship_types = {
        "worksheets/sheet1": "worksheet",
        "worksheets/sheet2": "worksheet",
    }
    relationships_xml = "".join(
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{relationship_types.get(part, part)}" Target="{part}.xml"/>'
        for number, part in enumerate(
            [*relationship_types, "styles", "sharedStrings"], 1
        )
    )
    sheets_xml = f'<sheet name="cover" sheetId="1" r:id="rId1"/><sheet name="{sheet_name}" sheetId="2" r:id="rId2"/>'
    parts = {
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{settings_xml}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{styles_xml}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook(sheet_name: str, rows) -> bytes:
    """Build a workbook with a header followed by ``rows``. Cells may be strings, integers, dates or None."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, date):
            return f'<c r="{address}" s="1"><v>{(value - EXCEL_EPOCH).days}</v></c>'
        if isinstance(value, int):
            return f'<c r="{address}"><v>{value}</v></c>'
        return (
            ""
            if value is None
            else f'<c r="{address}" t="inlineStr"><is><t>{html.escape(value)}</t></is></c>'
        )

    def render_row(row_number: int, values) -> str:
        return f'<row r="{row_number}">{"".join(render_cell(f"{c}{row_number}", v) for c, v in zip("ABCDE", values))}</row>'

    return build_workbook_from_xml(
        sheet_name,
        "".join(
            render_row(row_number, values)
            for row_number, values in enumerate([("header",), *rows], 1)
        ),
    )


def read_valid_terminal_rows(workbooks: dict[str, bytes]) -> list[tuple]:
    return [
        (file_name, *cells, file_date)
        for file_name, content in workbooks.items()
        if file_name.startswith("termin")
        and (date_match := re.search(r"_([0-9]{8})\.xlsx", file_name))
        and (file_date := _try_parse_date(date_match[1], "%d%m%Y"))
        for cells in _read_sheet_rows(content, "terminals", "ABCD")
    ]


def read_valid_blacklist_rows(workbooks: dict[str, bytes]) -> list[tuple]:
    return [
        (passport, entry_date and _try_parse_date(entry_date, "%Y-%m-%d"))
        for file_name, content in workbooks.items()
        if file_name.startswith("passport")
        for entry_date, passport in _read_sheet_rows(content, "blacklist", "AB")
        if entry_date is None
        or (len(entry_date) == 10 and _try_parse_date(entry_date, "%Y-%m-%d"))
    ]


def _try_parse_date(text: str, date_format: str) -> date | None:
    try:
        return datetime.strptime(text, date_format).date()
    except ValueError:
        return None


def _read_sheet_rows(content: bytes, sheet_name: str, columns: str) -> list[list]:
    """Return the non-empty rows after the header, skipping rows with a value over 100 characters."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_match = re.search(
        rf'name="{sheet_name}" sheetId="(\d+)"', parts["xl/workbook.xml"]
    )
    if not sheet_match:
        return []
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    cells = re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>',
        parts[f"xl/worksheets/sheet{sheet_match[1]}.xml"],
        re.DOTALL,
    )
    rows = {}
    for column, row_number, attributes, body in cells:
        text = _strip_xml_tags(body)
        if 't="s"' in attributes:
            text = _strip_xml_tags(shared_strings[int(text)])
        elif 's="1"' in attributes:
            text = str(EXCEL_EPOCH + timedelta(days=int(text)))
        if row_number != "1" and column in columns and text:
            rows.setdefault(row_number, {})[column] = text
    return [
        [row.get(c) for c in columns]
        for row in rows.values()
        if max(map(len, row.values())) <= 100
    ]


def _strip_xml_tags(xml: str) -> str:
    return html.unescape(re.sub("<[^>]*>", "", xml))
