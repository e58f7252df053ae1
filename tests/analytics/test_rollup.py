import re

from cardwatch.analytics import activity, sql
from tests.support.compare import assert_matches_sql, get_final_plan
from tests.support.rows import TERMINALS, make_transaction, write_tables


def test_rollup_counts_cards_without_grouping_by_card(spark, tmp_path):
    times = (None, 0, 86400)
    cards = (None, "a", "b", "c", "d")
    transactions = [
        make_transaction(str(n), times[n % 3], "ABNX"[n % 4], card=cards[n % 5])
        for n in range(100)
    ]
    folder = write_tables(
        tmp_path, fact_transactions=transactions, dim_terminals=TERMINALS
    )
    assert_matches_sql(
        activity.turnover_rollup(spark, folder), folder, sql.TURNOVER_ROLLUP
    )
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]",
        get_final_plan(activity.turnover_rollup(spark, folder)),
    )
    assert grouping_keys and not any("card_num" in keys for keys in grouping_keys)
