from datetime import date

import pytest
from pyspark.errors import AnalysisException

from cardwatch.plans.intake import (
    dispatch_and_archive_inbox,
    load_blacklist_workbooks,
    load_transaction_files,
)
from cardwatch.schemas import FACT_TRANSACTIONS, QUARANTINE
from cardwatch.session import session_settings
from cardwatch.sources.feeds import classify_files
from cardwatch.sources.inbox import Inbox, with_line_numbers
from cardwatch.streaming.intake import start_transaction_ingestion
from tests.support.compare import to_multiset
from tests.support.rows import HEADER
from tests.support.workbooks import build_workbook

MARCH_1 = date(2024, 3, 1)
EXPECTED_OUTCOMES = {
    "passport.xlsx": ("blacklist", None, "archived", "passport.xlsx.backup"),
    "terminals_01032024.xlsx": (
        "terminals",
        MARCH_1,
        "archived",
        "terminals_01032024.xlsx.backup",
    ),
    "transac.txt_01032024.txt": (
        "transactions",
        MARCH_1,
        "archived",
        "transac.txt.backup_01032024.txt.backup",
    ),
    "transac_31022024.txt_01032024.txt": ("transactions", None, "quarantined", None),
    "transac_01010000.txt": ("transactions", None, "quarantined", None),
    "terminals_01032024.txt": ("terminals", None, "quarantined", None),
    "Transactions_01032024.txt": (None, None, "ignored", None),
    "_notes": (None, None, "ignored", None),
}


def read_folder_contents(folder) -> dict[str, str]:
    return {file.name: file.read_text() for file in folder.iterdir() if file.is_file()}


def test_files_are_classified_by_name_and_moved_unchanged(spark, tmp_path):
    for name in EXPECTED_OUTCOMES:
        (tmp_path / name).write_text(name)
    inbox = Inbox(spark, str(tmp_path))

    assert to_multiset(dispatch_and_archive_inbox(inbox)) == {
        (name, *outcome): 1 for name, outcome in EXPECTED_OUTCOMES.items()
    }
    assert set(to_multiset(dispatch_and_archive_inbox(inbox), "status")) == {"ignored"}
    for folder, status in {
        "_archive": "archived",
        "_quarantine": "quarantined",
        ".": "ignored",
    }.items():
        expected = {
            new_name or name: name
            for name, (*_, file_status, new_name) in EXPECTED_OUTCOMES.items()
            if file_status == status
        }
        assert read_folder_contents(tmp_path / folder) == expected


def test_incomplete_upload_is_not_listed(spark, tmp_path):
    (tmp_path / "transactions_01032024.txt._COPYING_").write_text("half a file")
    assert Inbox(spark, str(tmp_path)).listing().isEmpty()


def test_archiving_is_idempotent_and_never_overwrites(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path))
    for content in ("first", "second"):
        (tmp_path / "passport.xlsx").write_text(content)
        files_df = classify_files(inbox.listing())
        assert [inbox.file_away(files_df), inbox.file_away(files_df)] == [1, 0]
    assert read_folder_contents(tmp_path / "_archive") == {
        "passport.xlsx.backup": "first",
        "passport.xlsx.backup.1": "second",
    }


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["" if line_no % 7 == 0 else f"ё\r{line_no}" for line_no in range(1, 400)]
    line_endings = {"transac 1+1%20.txt": "\n", "transac_б.txt": "\r\n"}
    for name, ending in line_endings.items():
        (tmp_path / name).write_bytes("".join(line + ending for line in lines).encode())
    inbox = Inbox(spark, str(tmp_path))
    listing_df = inbox.listing()
    (tmp_path / "transac_too_late.txt").write_text("not listed")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = to_multiset(with_line_numbers(inbox.scan_lines(listing_df)))
    assert actual == {
        (name, line_no, line): 1
        for name in line_endings
        for line_no, line in enumerate(lines, 1)
    }


@pytest.mark.parametrize("streamed", [False, True])
def test_loads_exactly_the_listed_files_despite_unusual_names(
    spark, tmp_path, warehouse, streamed
):
    folder = tmp_path / "inbox"
    (folder / "day=old").mkdir(parents=True)
    dated_names = [
        "transac_10032024.txt",
        "transac 12:30_09032024.txt",
        "transac[*_09032024.txt",
        "transac_08032024.txt.gz",
    ]
    for name in [
        *dated_names,
        "transac_old.gz",
        "day=old/transac_01032024.txt",
        f"day=old/{dated_names[0]}",
    ]:
        (folder / name).write_text(f"{HEADER}\r\n{name};;1;;;;\r\n")
    if streamed:
        start_transaction_ingestion(
            str(folder), warehouse, into=FACT_TRANSACTIONS
        ).awaitTermination()

    assert load_transaction_files(Inbox(spark, str(folder)), warehouse).count() == (
        0 if streamed else len(dated_names)
    )
    assert to_multiset(warehouse.read(FACT_TRANSACTIONS), "trans_id", "terminal") == {
        (name, None): 1 for name in dated_names
    }
    assert to_multiset(
        warehouse.read(QUARANTINE), "file_name", "line_no", "reason"
    ) == {("transac_old.gz", 2, "file_date"): 1}
    assert [
        len(read_folder_contents(folder / name))
        for name in (".", "_archive", "_quarantine", "day=old")
    ] == [0, 4, 1, 2]


def test_loads_exactly_the_listed_workbooks(spark, tmp_path, warehouse):
    folder = tmp_path / "inbox"
    names = ["passport.xlsx", "passport 12:30.xlsx", "passport.gz"]
    (folder / "day=old").mkdir(parents=True)
    for name in [*names, "day=old/passport.xlsx"]:
        (folder / name).write_bytes(build_workbook("blacklist", [(MARCH_1, name)]))
    loaded_df = load_blacklist_workbooks(Inbox(spark, str(folder)), warehouse)
    assert to_multiset(loaded_df) == {(name, MARCH_1): 1 for name in names}


def test_file_deleted_after_listing_raises_path_not_found(spark, tmp_path):
    file = tmp_path / "transac_10032024.txt"
    inbox = Inbox(spark, str(tmp_path))
    file.write_text(HEADER)
    listing_df = inbox.listing()
    file.unlink()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        inbox.transactions(listing_df)
