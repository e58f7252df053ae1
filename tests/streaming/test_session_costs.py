from cardwatch.streaming import activity
from tests.streaming.test_streams import WatchedFolder
from tests.support.compare import to_multiset
from tests.support.metrics import costs
from tests.support.rows import make_transaction


def test_new_rows_are_shuffled_once_each_for_deduplication_and_sessionization(
    spark, tmp_path, warehouse
):
    source = WatchedFolder(spark, tmp_path)
    source.land(
        *[make_transaction(str(n), n * 60, card=str(n % 100)) for n in range(1000)]
    )
    with costs(spark) as metrics:
        activity.start_card_sessions(source.stream, warehouse).awaitTermination()
    assert to_multiset(warehouse.read(activity.CARD_SESSIONS), "transactions") == {
        1: 1000
    }
    assert metrics.shuffled_rows < 2100
