from dataclasses import replace
from pathlib import Path

import pytest

from cardwatch.schemas import (
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    QUARANTINE,
    TEXT,
    WEEK,
    Table,
)
from cardwatch.sources.tables import (
    ParquetExtracts,
    collect_periods,
    build_key_range_predicate,
)
from cardwatch.sources.warehouse import ConcurrentPublishError, Snapshot, open_tables
from tests.support.compare import to_multiset, get_final_plan
from tests.support.rows import (
    TODAY,
    TOMORROW,
    make_table_df,
    make_transaction,
    write_tables,
)

TWO_DAY_TRANSACTIONS = [
    make_transaction("today"),
    make_transaction("tomorrow", 86400),
    make_transaction("undated", None),
]


def append(warehouse, rows, table=FACT_TRANSACTIONS):
    with warehouse.update() as txn:
        txn.append(table, make_table_df(warehouse.spark, table, rows))


def test_failed_update_is_not_visible_and_snapshots_are_immutable(spark, warehouse):
    append(warehouse, [("old",)], FACT_BLACKLIST)
    initial_snapshot = warehouse.current()
    with pytest.raises(KeyboardInterrupt), warehouse.update() as txn:
        txn.replace(FACT_BLACKLIST, make_table_df(spark, FACT_BLACKLIST, [("lost",)]))
        raise KeyboardInterrupt
    append(warehouse, [("new",)], FACT_BLACKLIST)

    assert to_multiset(warehouse.read(FACT_BLACKLIST), "passport_num") == {
        "old": 1,
        "new": 1,
    }
    assert to_multiset(initial_snapshot.blacklist, "passport_num") == {"old": 1}


def test_first_commit_wins_for_concurrent_updates(warehouse):
    with pytest.raises(ConcurrentPublishError), warehouse.update() as stale_txn:
        stale_txn.create(FACT_BLACKLIST)
        warehouse.create(FACT_TRANSACTIONS)
    assert warehouse.missing(FACT_BLACKLIST, FACT_TRANSACTIONS) == [FACT_BLACKLIST]


def test_readers_resolve_latest_version(spark, warehouse):
    assert isinstance(open_tables(spark, warehouse.root), ParquetExtracts)
    for version in range(1, 20):
        with warehouse.update() as txn:
            txn.progress["count"] = version
        assert warehouse.current().progress == {"count": version}
    assert isinstance(open_tables(spark, warehouse.root), Snapshot)


def test_reading_one_day_prunes_other_partitions(warehouse):
    append(warehouse, TWO_DAY_TRANSACTIONS)
    day_df = warehouse.current().read_periods(FACT_TRANSACTIONS, [TOMORROW])
    assert to_multiset(day_df, "trans_id") == {"tomorrow": 1}
    assert {Path(file).parent.name for file in day_df.inputFiles()} == {
        f"day={TOMORROW}"
    }


def test_empty_overwrite_clears_only_target_week_partition(warehouse):
    weekly_table = replace(FACT_TRANSACTIONS, period=WEEK)
    append(warehouse, TWO_DAY_TRANSACTIONS, weekly_table)
    with warehouse.update() as txn:
        assert collect_periods(txn.read(weekly_table), weekly_table) == [
            "2024-03-04",
            "2024-03-11",
        ]
        txn.replace_periods(
            weekly_table, txn.read(weekly_table).limit(0), ["2024-03-04"]
        )
    assert to_multiset(warehouse.read(weekly_table), "trans_id") == {
        "tomorrow": 1,
        "undated": 1,
    }


def test_adopted_files_are_read_in_place_and_retained_after_appends_and_compaction(
    warehouse, tmp_path
):
    folder = write_tables(
        tmp_path / "old extracts", fact_transactions=TWO_DAY_TRANSACTIONS
    )
    warehouse.start_from(folder, FACT_TRANSACTIONS)
    assert warehouse.current().folders(FACT_TRANSACTIONS) == []
    append(warehouse, TWO_DAY_TRANSACTIONS)
    append(warehouse, TWO_DAY_TRANSACTIONS[1:])
    warehouse.start_from(folder, FACT_TRANSACTIONS)

    with warehouse.update() as txn:
        original_folders = set(txn.folders(FACT_TRANSACTIONS))
        txn.compact(FACT_TRANSACTIONS)
        with pytest.raises(ValueError, match="adopted"):
            txn.replace_periods(FACT_TRANSACTIONS, txn.transactions, [TODAY])
    compacted_snapshot = warehouse.current()
    assert to_multiset(compacted_snapshot.transactions, "trans_id") == {
        "today": 2,
        "tomorrow": 3,
        "undated": 3,
    }
    assert to_multiset(
        compacted_snapshot.read_periods(FACT_TRANSACTIONS, [TODAY]), "trans_id"
    ) == {"today": 2}
    assert list(compacted_snapshot.folders_per_period(FACT_TRANSACTIONS).values()) == [
        1,
        1,
        1,
    ]
    assert [
        Path(retained_folder).name
        for retained_folder in original_folders
        & set(compacted_snapshot.folders(FACT_TRANSACTIONS))
    ] == [f"day={TODAY}"]


def test_compaction_skips_already_compacted_folders(spark, warehouse):
    with warehouse.update() as txn:
        for passport in "abcd":
            txn.append(
                FACT_BLACKLIST, make_table_df(spark, FACT_BLACKLIST, [(passport,)])
            )
            txn.compact(FACT_BLACKLIST)
    assert len(txn.folders(FACT_BLACKLIST)) == 2
    assert to_multiset(txn.blacklist, "passport_num") == dict.fromkeys("abcd", 1)


def test_unused_folders_excludes_retained_and_pinned_versions(spark, warehouse):
    written_folders = []
    for passport in ("pinned", "expired", "kept", "current"):
        with warehouse.update() as txn:
            if written_folders:
                assert to_multiset(txn.pinned("first").blacklist, "passport_num") == {
                    "pinned": 1
                }
            txn.replace(
                FACT_BLACKLIST, make_table_df(spark, FACT_BLACKLIST, [(passport,)])
            )
        written_folders += txn.writes()
    assert warehouse.unused_folders(keep_versions=2) == [
        f"{warehouse.root}/{written_folders[1]}"
    ]
    with pytest.raises(ValueError, match="at least one version"):
        warehouse.unused_folders(keep_versions=0)


def test_read_raises_on_unknown_table_or_schema_mismatch(warehouse):
    warehouse.create(FACT_BLACKLIST)
    assert warehouse.read(FACT_BLACKLIST).dtypes == list(FACT_BLACKLIST.types.items())
    with pytest.raises(LookupError, match="no table fact_transactions"):
        warehouse.read(FACT_TRANSACTIONS)
    with pytest.raises(ValueError, match="declared as"):
        warehouse.read(Table(FACT_BLACKLIST.name, {"passport_num": TEXT}))


def test_added_optional_column_is_null_in_existing_rows(warehouse):
    old_schema_table = Table(
        QUARANTINE.name,
        {
            name: data_type
            for name, data_type in QUARANTINE.types.items()
            if name != "status"
        },
    )
    append(warehouse, [("old.txt", 2, "", "field_count")], old_schema_table)
    append(warehouse, [("new.txt", 2, "", "field_count", "resolved")], QUARANTINE)
    assert to_multiset(warehouse.read(QUARANTINE), "file_name", "status") == {
        ("old.txt", None): 1,
        ("new.txt", "resolved"): 1,
    }
    with pytest.raises(ValueError, match="declared as"):
        warehouse.read(old_schema_table)


def test_key_range_predicate_is_pushed_down_without_dropping_matches(spark, warehouse):
    append(
        warehouse,
        [make_transaction(trans_id) for trans_id in ("01", "02", "03", "04", "é")],
    )
    snapshot = warehouse.current()

    def read_by_ids(*ids):
        keys_df = make_table_df(
            spark, FACT_TRANSACTIONS, [make_transaction(trans_id) for trans_id in ids]
        ).select("trans_id")
        return snapshot.read_keys(FACT_TRANSACTIONS, keys_df).where(
            build_key_range_predicate(keys_df, "trans_id")
        )

    for ids in [(), ("02", "03"), ("04", "é"), ("é",)]:
        assert to_multiset(read_by_ids(*ids), "trans_id") == dict.fromkeys(ids, 1)
    assert (
        "GreaterThanOrEqual(trans_id,02), LessThanOrEqual(trans_id,03)"
        in get_final_plan(read_by_ids("02", "03"))
    )
