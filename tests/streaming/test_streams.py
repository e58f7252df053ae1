"""Streaming job tests. Each query is restarted for every batch, so these also cover checkpoint recovery."""

from collections import Counter
from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardwatch import schemas
from cardwatch.session import new_scratch_path
from cardwatch.sources.filesystem import list_names
from cardwatch.sources.tables import ParquetExtracts
from cardwatch.sources.warehouse import Draft
from cardwatch.streaming import activity, alerts, runner
from cardwatch.streaming.dimensions import start_dimension_upsert
from cardwatch.streaming.intake import summarize_ingestion, start_transaction_ingestion
from cardwatch.streaming.live import LIVE_ALERTS, start_live_alerts
from tests.support.compare import to_multiset
from tests.support.rows import (
    HEADER,
    NOON,
    TERMINALS,
    TODAY,
    TOMORROW,
    YESTERDAY,
    to_arrow_table,
    make_cardholder_dimensions,
    make_transaction,
    write_tables,
)

# The test date is a Sunday, so this offset from noon is both a day and a week boundary.
SECONDS_TO_MIDNIGHT = 12 * 3600


class WatchedFolder:
    def __init__(self, spark, parent_dir, table=schemas.FACT_TRANSACTIONS):
        self.table = table
        self.folder = parent_dir / f"feed of {table.name}"
        self.folder.mkdir()
        self.stream = runner.read_feed(spark, str(self.folder), table)

    def land(self, *rows) -> None:
        pq.write_table(
            to_arrow_table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def feed(spark, tmp_path):
    return WatchedFolder(spark, tmp_path)


@pytest.fixture
def deliver(feed, warehouse):
    """Return a helper that writes a batch to the feed, runs a query to completion and reads its output table."""

    def run(start_query, table, *rows):
        feed.land(*rows)
        start_query(feed.stream, warehouse=warehouse).awaitTermination()
        return warehouse.read(table)

    return run


@pytest.fixture
def dimensions(spark, tmp_path):
    return ParquetExtracts(
        spark,
        write_tables(
            tmp_path / "tables",
            dim_terminals=TERMINALS,
            **make_cardholder_dimensions(valid_to=TODAY),
        ),
    )


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def make_rejected_transaction(trans_id, seconds, amt=100, **kwargs):
    return make_transaction(trans_id, seconds, amt=amt, result="REJECT", **kwargs)


def test_duplicates_are_dropped_regardless_of_lateness(spark, feed, tmp_path):
    old_row = make_transaction("1", -1e8)
    row_with_nulls = make_transaction("01", None, card=None)
    new_row = make_transaction("2")
    for batch in [
        (old_row, old_row, row_with_nulls, new_row),
        (row_with_nulls, old_row, make_transaction("3", -2e8)),
    ]:
        feed.land(*batch)
        activity.start_distinct_transactions(
            feed.stream, str(tmp_path / "out")
        ).awaitTermination()
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == Counter(
        [old_row, row_with_nulls, new_row, make_transaction("3", -2e8)]
    )


def test_document_alerts_are_deduplicated_and_compacted(deliver, dimensions, warehouse):
    run_batch = partial(
        deliver,
        partial(alerts.start_document_alerts, dimensions=dimensions),
        alerts.DOCUMENT_ALERTS,
    )
    expired = make_transaction("expired", SECONDS_TO_MIDNIGHT)
    with patch.object(runner, "MAX_FOLDERS_PER_PERIOD", 1):
        run_batch(make_transaction("valid", SECONDS_TO_MIDNIGHT - 1), expired, expired)
        run_batch(expired, make_transaction("later", SECONDS_TO_MIDNIGHT + 1))
        alerts_df = run_batch(expired)
    assert to_multiset(alerts_df, "trans_id", "event_type") == {
        ("expired", "2"): 1,
        ("later", "2"): 1,
    }
    assert len(warehouse.current().folders(alerts.DOCUMENT_ALERTS)) == 1


def test_late_rows_raise_and_retract_city_hop_alerts_across_week_boundary(
    deliver, dimensions
):
    run_batch = partial(
        deliver,
        partial(alerts.start_city_hop_alerts, dimensions=dimensions),
        alerts.CITY_HOP_ALERTS,
    )
    run_batch(
        make_transaction("a", 0, "A"),
        make_transaction("b", 1, "B"),
        make_transaction("after", SECONDS_TO_MIDNIGHT + 1800, "B"),
    )
    alerts_df = run_batch(make_transaction("before", SECONDS_TO_MIDNIGHT - 1800, "A"))
    assert to_multiset(alerts_df, "prev_trans_id", "trans_id") == {
        ("a", "b"): 1,
        ("before", "after"): 1,
    }
    assert to_multiset(
        run_batch(make_transaction("between", SECONDS_TO_MIDNIGHT, "N")), "trans_id"
    ) == {"b": 1}


def test_late_rows_raise_and_retract_amount_probing_alerts(deliver):
    run_batch = partial(
        deliver, alerts.start_amount_probing_alerts, alerts.PROBING_ALERTS
    )
    second_reject = make_rejected_transaction("2", 600, amt=20, card=None)
    assert run_batch(
        second_reject, make_transaction("3", 1200, amt=10, card=None)
    ).isEmpty()
    assert to_multiset(
        run_batch(second_reject, make_rejected_transaction("1", 0, amt=30, card=None))
    ) == {("3", None, at(1200), 10, 30, 20): 1}
    assert run_batch(make_transaction("between", 1, card=None)).isEmpty()


def test_retry_is_first_success_strictly_after_reject(deliver):
    run_batch = partial(deliver, activity.start_reject_retries, activity.REJECT_RETRIES)
    retries_df = run_batch(
        make_rejected_transaction("r", SECONDS_TO_MIDNIGHT - 1),
        make_transaction("same time", SECONDS_TO_MIDNIGHT - 1),
    )
    assert to_multiset(retries_df, "trans_id", "retry_trans_id") == {("r", None): 1}
    assert to_multiset(
        run_batch(make_transaction("last moment", SECONDS_TO_MIDNIGHT + 1199)),
        "retry_trans_id",
    ) == {"last moment": 1}
    assert to_multiset(
        run_batch(
            make_transaction("b", SECONDS_TO_MIDNIGHT),
            make_transaction("a", SECONDS_TO_MIDNIGHT),
        ),
        "retry_trans_id",
    ) == {"a": 1}


def test_reject_windows_slide_by_twenty_minutes_and_include_late_rows(deliver):
    run_batch = partial(
        deliver, activity.start_terminal_reject_windows, activity.REJECT_WINDOWS
    )
    assert to_multiset(
        run_batch(
            make_rejected_transaction("1", 0),
            make_rejected_transaction("2", 1200),
            make_rejected_transaction("3", 3599.9),
        )
    ) == {("A", NOON, 3, 3, 300): 1}
    windows_df = run_batch(
        make_rejected_transaction("1", 0),
        make_transaction("4", 1),
        make_rejected_transaction("5", 3600, amt=None),
        make_rejected_transaction("6", None),
    )
    assert to_multiset(windows_df) == {
        ("A", NOON, 4, 3, 300): 1,
        ("A", at(1200), 3, 3, 200): 1,
    }


def test_late_row_merges_sessions_exactly_once_when_batch_is_replayed(deliver):
    run_batch = partial(deliver, activity.start_card_sessions, activity.CARD_SESSIONS)
    assert (
        run_batch(
            make_transaction("1", SECONDS_TO_MIDNIGHT - 1200),
            make_transaction("3", SECONDS_TO_MIDNIGHT + 1200),
        ).count()
        == 2
    )

    def fail_after_publish(draft, original_publish=Draft.publish):
        original_publish(draft)
        raise RuntimeError("stopped")

    with patch.object(Draft, "publish", fail_after_publish), pytest.raises(
        StreamingQueryException
    ):
        run_batch(make_rejected_transaction("2", SECONDS_TO_MIDNIGHT, amt=None))
    sessions_df = run_batch(make_transaction("1", SECONDS_TO_MIDNIGHT - 1200))
    assert to_multiset(sessions_df) == {
        (
            "card",
            at(SECONDS_TO_MIDNIGHT - 1200),
            at(SECONDS_TO_MIDNIGHT + 1200),
            3,
            1,
            200,
        ): 1
    }


def test_upsert_ignores_stale_rows_and_reverted_changes(spark, tmp_path, warehouse):
    existing_rows = [
        ("stale", None, "old", YESTERDAY, None),
        ("back", None, "old", YESTERDAY, None),
    ]
    warehouse.start_from(
        write_tables(tmp_path / "tables", dim_accounts=existing_rows),
        schemas.DIM_ACCOUNTS,
    )
    feed = WatchedFolder(spark, tmp_path, schemas.SRC_ACCOUNTS)
    null_key_row = (None,) * 5
    for batch in [
        [
            ("stale", None, "newest", None, TOMORROW),
            ("back", None, "other", None, TODAY),
            null_key_row,
        ],
        [
            ("stale", None, "older", None, TODAY),
            ("back", None, "old", None, TOMORROW),
            null_key_row,
            ("x" * 101,),
        ],
    ]:
        feed.land(*batch)
        start_dimension_upsert(
            feed.stream, schemas.ACCOUNTS, warehouse
        ).awaitTermination()
    expected = {
        ("stale", None, "newest", YESTERDAY, TOMORROW): 1,
        existing_rows[1]: 1,
        null_key_row: 2,
    }
    assert to_multiset(warehouse.read(schemas.DIM_ACCOUNTS)) == expected
    assert warehouse.read(schemas.ACCOUNTS.quarantine).count() == 1


def test_each_transaction_file_is_loaded_once(tmp_path, warehouse):
    (tmp_path / "inbox").mkdir()
    for file_names in [
        ("transac_10032024.txt", "notes_10032024.txt"),
        ("transac_latest.txt",),
    ]:
        for file_name in file_names:
            # The last line is intentionally malformed.
            (tmp_path / "inbox" / file_name).write_text(
                "\n".join([HEADER, "1;;1,5;;;;", "", "1;;1,5;;;;", "oops"])
            )
        start_transaction_ingestion(
            str(tmp_path / "inbox"), warehouse
        ).awaitTermination()
    assert to_multiset(summarize_ingestion(warehouse.current())) == {
        ("transac_10032024.txt", TODAY, 2, 1, 3): 1,
        ("transac_latest.txt", None, 0, 3, None): 1,
    }


def test_live_alerts_reflect_dimension_updates(spark, tmp_path, warehouse):
    transactions = [
        make_transaction("1", 0, "A"),
        make_transaction("1", 0, "A"),
        make_transaction("2", 60, "B"),
    ]
    tables_dir = write_tables(
        tmp_path / "tables",
        fact_transactions=transactions,
        dim_terminals=TERMINALS,
        **make_cardholder_dimensions(),
    )
    warehouse.start_from(tables_dir, *schemas.FACTS_AND_DIMENSIONS)
    feeds = {
        table.name: WatchedFolder(spark, tmp_path, table)
        for table in schemas.FACTS_AND_DIMENSIONS
    }

    def run_batch(**row_by_table) -> list[str]:
        for table_name, row in row_by_table.items():
            feeds[table_name].land(row)
        start_live_alerts(
            {feed.table: feed.stream for feed in feeds.values()}, warehouse
        ).awaitTermination()
        return sorted(
            to_multiset(
                warehouse.read(LIVE_ALERTS), "trans_id || ' is type ' || event_type"
            ).elements()
        )

    assert run_batch(fact_transactions=make_transaction("3", card="new card")) == [
        "2 is type 3"
    ]
    assert run_batch(fact_transactions=make_transaction("2", 59, "A")) == [
        "2 is type 3"
    ]
    assert warehouse.current().transactions.count() == 4
    assert run_batch(dim_terminals=("A", "POS", "Bora")) == []
    assert run_batch(fact_blacklist=("passport", TODAY)) == [
        "1 is type 1",
        "2 is type 1",
    ]
    assert run_batch(dim_cards=("new card  ", "account")) == [
        "1 is type 1",
        "2 is type 1",
        "3 is type 1",
    ]


def test_live_job_deduplicates_by_id_regardless_of_event_time(
    spark, tmp_path, feed, warehouse
):
    warehouse.start_from(
        write_tables(
            tmp_path / "tables", **make_cardholder_dimensions(valid_to=YESTERDAY)
        ),
        *schemas.FACTS_AND_DIMENSIONS,
    )
    original_rows = [
        make_transaction("undated", None),
        make_transaction("moved"),
        make_transaction("twice", amt=1),
    ]
    for batch in (
        [*original_rows, make_transaction("twice", amt=2)],
        [original_rows[0], make_transaction("moved", 30 * 86400)],
    ):
        feed.land(*batch)
        start_live_alerts({feed.table: feed.stream}, warehouse).awaitTermination()
    assert to_multiset(warehouse.current().transactions) == Counter(original_rows)
    assert to_multiset(warehouse.read(LIVE_ALERTS), "trans_id") == {
        "moved": 1,
        "twice": 1,
    }


def test_stream_fails_when_warehouse_is_restored_without_checkpoint(deliver, tmp_path):
    run_batch = partial(
        deliver, alerts.start_amount_probing_alerts, alerts.PROBING_ALERTS
    )
    run_batch(make_transaction("1"))
    (tmp_path / "warehouse" / "_streams").rename(tmp_path / "lost")
    with pytest.raises(StreamingQueryException, match="Restore the checkpoint"):
        run_batch(make_transaction("2"))


def count_parquet_rows(folder) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


@pytest.mark.parametrize(
    ("start", "table", "growth"),
    [
        (activity.start_reject_retries, activity.REJECT_RETRIES, 1),
        (activity.start_card_sessions, activity.CARD_SESSIONS, 0),
        (activity.start_terminal_reject_windows, activity.REJECT_WINDOWS, 0),
    ],
)
def test_late_row_for_hot_key_has_bounded_write_amplification(
    spark, deliver, tmp_path, small_slices, start, table, growth
):
    scratch_dir = new_scratch_path(spark, "unused").rpartition("/")[0]
    scratch_entries_before = list_names(spark, scratch_dir)
    initial_count = deliver(
        start,
        table,
        *[make_rejected_transaction(str(n), n // 3 * 7200 + n % 3) for n in range(900)],
    ).count()
    parquet_rows_before = count_parquet_rows(tmp_path / "warehouse")
    assert (
        deliver(start, table, make_rejected_transaction("late", 7205)).count()
        == initial_count + growth
    )
    assert count_parquet_rows(tmp_path / "warehouse") - parquet_rows_before <= 8
    assert list_names(spark, scratch_dir) == scratch_entries_before


def test_upsert_writes_only_affected_keys_until_retractions_are_compacted(
    spark, tmp_path, warehouse
):
    existing_rows = [(str(key), None, "old") for key in range(500)]
    warehouse.start_from(
        write_tables(tmp_path / "tables", dim_accounts=existing_rows),
        schemas.DIM_ACCOUNTS,
    )
    feed = WatchedFolder(spark, tmp_path, schemas.SRC_ACCOUNTS)
    parquet_row_counts = []
    for day in (YESTERDAY, TODAY, TOMORROW):
        feed.land(("7", None, str(day), None, day))
        with patch.object(runner, "MAX_FOLDERS_PER_PERIOD", 2):
            start_dimension_upsert(
                feed.stream, schemas.ACCOUNTS, warehouse
            ).awaitTermination()
        assert to_multiset(warehouse.read(schemas.DIM_ACCOUNTS), "client") == {
            "old": 499,
            str(day): 1,
        }
        parquet_row_counts.append(count_parquet_rows(tmp_path / "warehouse"))
    assert parquet_row_counts[1] < 10 and not warehouse.current().has(
        schemas.DIM_ACCOUNTS.withdrawals
    )
