"""Tests for the nightly job, starting from an empty warehouse, with simulated crashes before and after publishing."""

from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from unittest.mock import patch

import pytest

from cardwatch import schemas
from cardwatch.plans.nightly import (
    CORE_TABLES,
    INCREMENTAL,
    NightMode,
    compact_warehouse,
    create_warehouse,
    run_nightly,
)
from cardwatch.plans.preview import pending, preview_nightly_run
from cardwatch.plans.reports import REPORTED_HITS
from cardwatch.sources.bank import open_source
from cardwatch.sources.inbox import Inbox
from cardwatch.sources.warehouse import Draft, Warehouse
from tests.support.compare import to_multiset
from tests.support.rows import (
    HEADER,
    NOON,
    TERMINALS,
    TODAY,
    TOMORROW,
    YESTERDAY,
    make_cardholder_dimensions,
    make_transaction,
    write_tables,
)
from tests.support.workbooks import build_workbook

# The last line and the empty workbook are intentionally malformed.
LINES = [
    HEADER,
    "1;2024-03-10 12:00:00;5,5;card;PAYMENT;SUCCESS;A",
    "2;2024-03-10 13:00:00;7;card;;;B",
    "3;oops",
]
FILES = {
    "transactions_10032024.txt": "\n".join(LINES).encode(),
    "terminals_10032024.xlsx": build_workbook("terminals", TERMINALS),
    "passport_list.xlsx": build_workbook("blacklist", [(TODAY, "passport")]),
    "passport_broken.xlsx": b"",
    "notes.txt": b"stays",
}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def build_expected_report(run_date) -> Counter:
    one_pm = NOON + timedelta(hours=1)
    previous_day = run_date - timedelta(days=1)
    hits = [
        (NOON, "1", previous_day),
        (one_pm, "1", previous_day),
        (one_pm, "3", run_date),
    ]
    return Counter(
        (event_time, "passport", "Ash Bo Cid", "phone", event_type, report_date)
        for event_time, event_type, report_date in hits
    )


def list_relative_paths(folder) -> set[str]:
    return {
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    }


@pytest.fixture
def inbox_folder(tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, content in FILES.items():
        (tmp_path / "inbox" / name).write_bytes(content)
    return tmp_path / "inbox"


@pytest.fixture
def run(spark, tmp_path, inbox_folder, warehouse):
    source_tables = {
        name.replace("dim_", "src_"): rows
        for name, rows in make_cardholder_dimensions().items()
    }
    source_path = write_tables(
        tmp_path / "source", **source_tables | {"src_cards": [("card   ", "account")]}
    )
    return partial(
        run_nightly,
        open_source(spark, source_path),
        Inbox(spark, str(inbox_folder)),
        warehouse,
    )


def test_create_warehouse_is_idempotent(warehouse):
    create_warehouse(warehouse)
    create_warehouse(warehouse)
    assert warehouse.current().version == 1
    assert not warehouse.missing(*CORE_TABLES)
    assert to_multiset(warehouse.read(schemas.LOAD_WATERMARKS), "max_update_dt") == {
        datetime(1900, 1, 1): 4
    }


def test_loads_exactly_once_despite_crashes_before_and_after_publish(
    run, warehouse, inbox_folder
):
    create_warehouse(warehouse)
    with patch.object(Draft, "publish", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        run(TODAY)
    assert warehouse.current().transactions.isEmpty()
    assert list_relative_paths(inbox_folder) == set(FILES)

    with patch.object(Inbox, "file_away", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        run(TODAY)
    assert list_relative_paths(inbox_folder) == set(FILES)

    run(TODAY)
    snapshot = warehouse.current()
    assert to_multiset(snapshot.transactions, "trans_id") == {"1": 1, "2": 1}
    assert to_multiset(snapshot.blacklist) == {("passport", TODAY): 1}
    assert to_multiset(snapshot.cards, "card_num") == {"card": 1}
    assert to_multiset(snapshot.read(schemas.QUARANTINE), "line_no", "reason") == {
        (4, "field_count"): 1,
        (None, "unreadable"): 1,
    }
    assert to_multiset(snapshot.read(schemas.FRAUD_REPORT)) == build_expected_report(
        TODAY
    )
    assert list_relative_paths(inbox_folder) == {
        "_archive/transactions_10032024.txt.backup",
        "_archive/terminals_10032024.xlsx.backup",
        "_archive/passport_list.xlsx.backup",
        "_quarantine/passport_broken.xlsx",
        "notes.txt",
    }


def test_next_run_appends_facts_and_report_and_keeps_terminals_when_file_is_missing(
    run, warehouse, inbox_folder
):
    run(TODAY)
    (inbox_folder / "transactions_11032024.txt").write_text(
        f"{HEADER}\n4;{YESTERDAY} 01:00:00;1;card;;;A\n"
    )
    run(TOMORROW)
    compact_warehouse(warehouse, max_folders=1)

    snapshot = warehouse.current()
    assert to_multiset(
        snapshot.read(schemas.STG_TRANSACTIONS), "trans_id", "update_dt"
    ) == {("4", TOMORROW): 1}
    assert snapshot.transactions.count() == 3
    assert snapshot.terminals.count() == len(TERMINALS)
    assert to_multiset(snapshot.read(schemas.FRAUD_REPORT)) == build_expected_report(
        TODAY
    ) + build_expected_report(TOMORROW)
    assert (
        len(snapshot.folders(schemas.INBOX_RECEIPTS)),
        snapshot.read(schemas.INBOX_RECEIPTS).count(),
    ) == (1, 5)


@pytest.fixture
def stored(tmp_path, warehouse):
    """Seed a transaction duplicated in the inbox, a card missing from the source, and an account updated in the source."""
    dimensions = make_cardholder_dimensions(valid_to=YESTERDAY) | {
        "dim_cards": [("card", "account"), ("gone", "account")]
    }
    rows_by_table = {
        "fact_transactions": [make_transaction("1")],
        "dim_terminals": [("A", "POS", "Bora"), ("closed",)],
        **dimensions,
    }
    warehouse.start_from(
        write_tables(tmp_path / "stored", **rows_by_table),
        *schemas.FACTS_AND_DIMENSIONS,
    )
    create_warehouse(warehouse)


def test_incremental_run_publishes_once_and_recovers_from_crashes(
    run, warehouse, inbox_folder, stored
):
    initial_version = warehouse.current().version
    for patcher in (patch.object(Draft, "publish"), patch.object(Inbox, "file_away")):
        with patcher as mock_step, pytest.raises(SimulatedCrash):
            mock_step.side_effect = SimulatedCrash
            run(TODAY, INCREMENTAL)
    assert warehouse.current().version == initial_version + 1
    run(TODAY, INCREMENTAL)

    snapshot = warehouse.current()
    assert to_multiset(snapshot.transactions, "trans_id") == {"1": 1, "2": 1}
    assert to_multiset(snapshot.cards, "card_num") == {"card": 1}
    # The source rows have null dates, so none is newer than the watermark.
    assert to_multiset(snapshot.accounts, "valid_to") == {YESTERDAY: 1}
    assert snapshot.read(schemas.QUARANTINE).count() == 2
    assert to_multiset(
        snapshot.read_with_period(REPORTED_HITS, "night"),
        "trans_id || ' is ' || event_type",
        "night",
    ) == Counter(
        [("1 is 2", YESTERDAY), ("1 is 1", TODAY), ("2 is 1", TODAY), ("2 is 3", TODAY)]
    )
    assert len(list_relative_paths(inbox_folder / "_archive")) == 3


def test_new_hits_report_includes_hits_from_intervening_jobs(
    run, warehouse, inbox_folder, stored
):
    run(TODAY, NightMode(new_hits_only=True))
    (inbox_folder / "transactions_11032024.txt").write_text(
        f"{HEADER}\n4;{TODAY} 13:30:00;1;card;;;A\n"
    )
    run(TODAY)
    run(TOMORROW, NightMode(new_hits_only=True))
    new_hits_df = warehouse.current().read_periods(REPORTED_HITS, [TOMORROW])
    assert to_multiset(new_hits_df, "trans_id", "event_type") == {
        ("4", "1"): 1,
        ("4", "3"): 1,
    }


def test_preview_leaves_inputs_unchanged_and_matches_actual_run(
    spark, tmp_path, run, warehouse, inbox_folder, stored
):
    run_preview = partial(
        preview_nightly_run,
        spark,
        warehouse.root,
        inbox=str(inbox_folder),
        source=f"{tmp_path}/source",
    )
    with pytest.raises(ValueError, match="outside"):
        run_preview(warehouse=f"{warehouse.root}/preview")
    paths_before = list_relative_paths(tmp_path / "warehouse"), set(FILES)
    counts = {
        row.table_name: row[1:]
        for row in run_preview(warehouse=f"{tmp_path}/preview").collect()
    }
    assert (
        list_relative_paths(tmp_path / "warehouse"),
        list_relative_paths(inbox_folder),
    ) == paths_before
    assert (counts["dim_terminals"], counts["dim_accounts"]) == (
        (2, 2, 1, 1, 3),
        (1, 0, 1, 0, 1),
    )

    preview_warehouse = Warehouse(spark, f"{tmp_path}/preview")
    assert to_multiset(
        preview_warehouse.read(pending(schemas.DIM_TERMINALS)).where(
            "change = 'deleted'"
        ),
        "terminal_id",
    ) == {"closed": 1}
    run(TODAY)
    assert to_multiset(preview_warehouse.read(schemas.QUARANTINE)) == to_multiset(
        warehouse.read(schemas.QUARANTINE)
    )
    assert all(
        warehouse.read(table).count() == counts[table.name][-1]
        for table in schemas.FACTS_AND_DIMENSIONS
    )
