"""Tests for workbook parsing and validation. The passport numbers and corrupt workbooks are synthetic."""

from cardwatch.plans.staging import quarantine_workbook_rows
from cardwatch.sources.drops import open_landing_source
from cardwatch.sources.tables import ParquetExtracts
from cardwatch.sources.xlsx import Workbook
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.rows import TODAY, write_tables
from tests.support.workbooks import build_workbook_from_xml, build_workbook


def read_workbook_rows(content: bytes, num_columns: int, date_columns=()) -> list:
    return list(Workbook(content).rows("data", num_columns, date_columns))


def test_parses_rich_text_shared_strings_escapes_and_missing_cell_references():
    shared_strings_xml = "<si><r><t>Al</t></r><r><t>ba </t></r><rPh><t>hint</t></rPh></si><si><t>a_x000D__x005F_x000D_</t></si>"
    rows_xml = '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'
    rows_xml += '<row r="5"><c r="B5"><v>1.2E3</v></c><c r="AA5"/></row>'
    assert read_workbook_rows(
        build_workbook_from_xml("data", rows_xml, shared_strings_xml), 2
    ) == [(1, ["Alba ", "a\r_x000D_"]), (5, [None, "1200"])]


def test_serial_dates_are_parsed_using_number_format_and_workbook_epoch():
    formats_xml = '<numFmt numFmtId="164" formatCode="dd.mm.yyyy"/><numFmt numFmtId="165" formatCode="[Red]0"/>'
    styles_xml = f'<numFmts>{formats_xml}</numFmts><cellXfs><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    row_xml = '<row><c s="0"><v>1.75</v></c><c s="1"><v>1</v></c><c s="0"><v>99999999</v></c></row>'
    content = build_workbook_from_xml(
        "data",
        row_xml,
        styles_xml=styles_xml,
        settings_xml='<workbookPr date1904="1"/>',
    )
    assert read_workbook_rows(content, 3, date_columns=[0, 1, 2]) == [
        (1, ["1904-01-02", "1", "99999999"])
    ]


def test_every_sheet_row_is_loaded_or_quarantined(spark, tmp_path):
    valid_rows = [
        (TODAY, "0012 "),
        (str(TODAY), 1234),
        (None, "undated"),
        (TODAY, None),
        (),
        (None, None, "a remark"),
    ]
    invalid_rows = [("2024-02-30", "a"), (45000, "b"), (TODAY, "c" * 101)]
    files = {
        "passport.xlsx": build_workbook("blacklist", invalid_rows + valid_rows),
        "passport_cut.xlsx": build_workbook("blacklist", valid_rows)[:200],
        "passport_empty.xlsx": b"",
        "passport_other.xlsx": build_workbook("Blacklist", valid_rows),
        "terminals.xlsx": build_workbook("terminals", [("T1",), ("T2",)]),
        "rota.xlsx": b"",
    }
    folder = write_tables(tmp_path, inbox_workbooks=files.items())

    loaded = to_multiset(
        open_landing_source(ParquetExtracts(spark, folder)).blacklist().valid,
        "entry_dt",
        "passport_num",
    )
    assert loaded == dict.fromkeys(
        [(TODAY, "0012 "), (TODAY, "1234"), (None, "undated"), (TODAY, None)], 1
    )
    assert to_multiset(quarantine_workbook_rows(spark, folder)) == {
        ("passport.xlsx", 2, '["2024-02-30","a"]', "entry_dt"): 1,
        ("passport.xlsx", 3, '["45000","b"]', "entry_dt"): 1,
        ("passport.xlsx", 4, f'["{TODAY}","{"c" * 101}"]', "too_long"): 1,
        ("passport_cut.xlsx", None, None, "unreadable"): 1,
        ("passport_empty.xlsx", None, None, "unreadable"): 1,
        ("passport_other.xlsx", None, None, "missing_sheet"): 1,
        ("terminals.xlsx", None, None, "file_date"): 1,
    }


def test_blacklist_entries_match_independent_reader(spark, tables_folder):
    entries_df = (
        open_landing_source(ParquetExtracts(spark, tables_folder))
        .blacklist()
        .valid.select("passport_num", "entry_dt")
    )
    assert_matches_sql(entries_df, tables_folder, "FROM blacklist_entry_rows")


def test_handles_long_numbers_iso_dates_cell_errors_and_large_sheets(spark, tmp_path):
    rows_xml = '<row r="2"><c t="d"><v>2024-03-10T00:00:00</v></c><c><v>12345678901234567890.0</v></c></row>'
    rows_xml += '<row><c/><c t="e"><v>#N/A</v></c></row>'
    bulk_rows_xml = "<row><c/><c><v>7</v></c></row>" * 25_000
    files = {
        "passport.xlsx": build_workbook_from_xml("blacklist", rows_xml + bulk_rows_xml),
        "passport_cut.xlsx": build_workbook_from_xml(
            "blacklist", bulk_rows_xml + "<row>"
        ),
    }
    folder = write_tables(tmp_path, inbox_workbooks=files.items())

    loaded = to_multiset(
        open_landing_source(ParquetExtracts(spark, folder)).blacklist().valid,
        "entry_dt",
        "passport_num",
    )
    assert loaded == {(TODAY, "12345678901234567890"): 1, (None, "7"): 25_000}
    rejected = to_multiset(quarantine_workbook_rows(spark, folder), "line", "reason")
    assert rejected == {('[null,"#N/A"]', "cell_error"): 1, (None, "unreadable"): 1}
