from cardwatch.streaming import activity
from tests.streaming.test_streams import (
    SECONDS_TO_MIDNIGHT,
    WatchedFolder,
    at,
    make_rejected_transaction,
)
from tests.support.compare import to_multiset
from tests.support.rows import make_transaction


def test_windows_span_week_boundary_and_are_not_kept_in_state_store(
    spark, tmp_path, warehouse
):
    source = WatchedFolder(spark, tmp_path)
    for batch in [
        [
            make_rejected_transaction("1", SECONDS_TO_MIDNIGHT - 1),
            make_rejected_transaction("2", SECONDS_TO_MIDNIGHT - 1, amt=None),
            make_transaction("3", SECONDS_TO_MIDNIGHT, result=None),
        ],
        [
            make_rejected_transaction("4", SECONDS_TO_MIDNIGHT + 1200),
            make_rejected_transaction("5", SECONDS_TO_MIDNIGHT, terminal="B"),
        ],
        [
            make_transaction("6", SECONDS_TO_MIDNIGHT - 1200),
            make_transaction("7", SECONDS_TO_MIDNIGHT - 1201),
        ],
    ]:
        source.land(*batch)
        query = activity.start_terminal_reject_windows(source.stream, warehouse)
        query.awaitTermination()
        assert sum(
            operator.numRowsUpdated for operator in query.lastProgress.stateOperators
        ) == len(batch)
    assert to_multiset(warehouse.read(activity.REJECT_WINDOWS)) == {
        ("A", at(SECONDS_TO_MIDNIGHT - 1200), 5, 3, 200): 1
    }
