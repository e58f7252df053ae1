"""Check that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from cardwatch.analytics import sketches
from cardwatch.rules.sql import DISTINCT_TRANSACTIONS
from tests.support.compare import run_duckdb_query

ACTIVE_CARDS = f"""
WITH uses AS (SELECT DISTINCT city, day, card_num FROM ({DISTINCT_TRANSACTIONS}) WHERE card_num IS NOT NULL)
SELECT city, day + age, count(DISTINCT card_num) FILTER (age = 0) AS today, count(DISTINCT card_num)
FROM (SELECT *, unnest(range(7))::INT AS age FROM uses WHERE day IS NOT NULL) GROUP BY 1, 2 HAVING today > 0
"""
SORTED_AMOUNTS = f"""
SELECT city, oper_type, list(amt ORDER BY amt) FROM ({DISTINCT_TRANSACTIONS}) WHERE amt IS NOT NULL GROUP BY 1, 2
"""


@pytest.fixture(params=["large", "messy"])
def folder(request, data_dir, messy_folder):
    return f"{data_dir}/sf0.1" if request.param == "large" else messy_folder


def test_active_card_estimates_are_within_five_percent(spark, folder, warehouse):
    exact = {row[:2]: row[2:] for row in run_duckdb_query(folder, ACTIVE_CARDS)}
    estimates = sketches.approx_distinct_cards(spark, folder, warehouse.root).collect()
    assert (
        len(estimates) == len(exact) == warehouse.read(sketches.CARD_SKETCHES).count()
    )
    for row in estimates:
        assert row[2:] == pytest.approx(exact[row[:2]], rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact = {row[:2]: row[2] for row in run_duckdb_query(folder, SORTED_AMOUNTS)}
    estimates = sketches.approx_amount_quantiles(spark, folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        amounts = exact[row[:2]]
        assert row.transactions == len(amounts)
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.002 * len(amounts) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, folder):
    estimates = sketches.approx_busiest_keys(spark, folder).collect()
    for kind, key in {"card": "card_num", "terminal": "terminal"}.items():
        exact = dict(
            run_duckdb_query(
                folder, f"SELECT {key}, count({key}) FROM fact_transactions GROUP BY 1"
            )
        )
        total = sum(exact.values())
        reported = {row.key_value: row for row in estimates if row.kind == kind}
        assert {
            value for value, count in exact.items() if count >= 0.002 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert exact[value] >= 0.001 * total
            assert abs(row.estimated_rows - exact[value]) <= 0.001 * total
            assert row.total_rows == total
