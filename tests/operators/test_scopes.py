from cardwatch.operators.scopes import CardTimeRanges
from cardwatch.schemas import FACT_TRANSACTIONS
from cardwatch.session import session_settings
from cardwatch.sources.tables import ParquetExtracts
from tests.support.compare import to_multiset
from tests.support.metrics import costs
from tests.support.rows import (
    TODAY,
    TOMORROW,
    make_table_df,
    make_transaction,
    write_tables,
)

SECONDS_TO_MIDNIGHT = 12 * 3600


def test_time_ranges_span_midnight_and_cover_only_incoming_cards(spark):
    incoming_rows = [
        make_transaction("new", SECONDS_TO_MIDNIGHT - 10, card=None),
        make_transaction("undated", None),
    ]
    history = [
        *[
            make_transaction(str(offset), SECONDS_TO_MIDNIGHT - 10 + offset, card=None)
            for offset in (-100.5, -100, 0, 100, 100.5)
        ],
        make_transaction("other card", SECONDS_TO_MIDNIGHT - 10),
        make_transaction("undated", None, card=None),
    ]
    time_ranges = CardTimeRanges.around(
        make_table_df(spark, FACT_TRANSACTIONS, incoming_rows), 100
    )
    history_df = make_table_df(spark, FACT_TRANSACTIONS, history)

    assert time_ranges.periods(FACT_TRANSACTIONS) == [str(TODAY), str(TOMORROW)]
    assert to_multiset(time_ranges.inside(history_df), "trans_id") == {
        "-100": 1,
        "0": 1,
        "100": 1,
    }
    assert set(
        to_multiset(history_df.exceptAll(time_ranges.inside(history_df)), "trans_id")
    ) == {"-100.5", "100.5", "other card", "undated"}
    assert set(
        to_multiset(time_ranges.from_arrivals_on().inside(history_df), "trans_id")
    ) == {"0", "100"}
    assert set(
        to_multiset(time_ranges.up_to_arrivals().inside(history_df), "trans_id")
    ) == {"-100", "0"}


def test_unrelated_cards_are_not_shuffled_when_ranges_are_too_large_to_broadcast(
    spark, tmp_path
):
    history = [
        make_transaction(str(n), card=str(n) if n else None) for n in range(1000)
    ]
    time_ranges = CardTimeRanges.around(
        make_table_df(spark, FACT_TRANSACTIONS, history[:10]), 100
    )
    history_df = ParquetExtracts(
        spark, write_tables(tmp_path, fact_transactions=history)
    ).transactions
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), costs(
        spark
    ) as metrics:
        assert to_multiset(time_ranges.picked_from(history_df), "trans_id") == {
            str(n): 1 for n in range(10)
        }
    assert metrics.shuffled_rows < 50
