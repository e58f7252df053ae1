import numpy as np

from cardwatch.learning.segments import (
    FEATURE_COLUMNS,
    SEGMENT_MODEL,
    learn_card_segments,
)
from cardwatch.session import session_settings
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.rows import make_transaction, write_tables

SPENDING_HABITS = """
SELECT card_num, avg(ln(amt)) AS mean_log_amt, avg(if(oper_type IN ('WITHDRAW', 'DEPOSIT'), 1, 0)) AS cash_share,
       avg(if(hour(trans_date) < 6, 1, 0)) AS night_share
FROM (SELECT DISTINCT * FROM fact_transactions)
WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND amt > 0 GROUP BY 1 HAVING count(*) >= 10
"""


def test_four_segments_explain_most_of_the_variance(spark, data_dir, warehouse):
    cards_pdf = learn_card_segments(
        spark, f"{data_dir}/sf0.01", warehouse.root
    ).toPandas()
    points, labels = (
        cards_pdf[list(FEATURE_COLUMNS)].to_numpy(),
        cards_pdf["segment"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(4)
        ]
    )

    assert (
        set(labels)
        == set(to_multiset(warehouse.read(SEGMENT_MODEL), "segment"))
        == {0, 1, 2, 3}
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.98
    assert distances[labels, np.arange(len(labels))].sum() <= 0.3 * (points**2).sum()


def test_features_match_sql_and_segments_are_independent_of_partitioning(
    spark, messy_folder
):
    cards_df = learn_card_segments(spark, messy_folder)
    assert_matches_sql(cards_df.drop("segment"), messy_folder, SPENDING_HABITS)
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert to_multiset(learn_card_segments(spark, messy_folder)) == to_multiset(
            cards_df
        )


def test_single_card_with_zero_variance_forms_one_segment(spark, tmp_path):
    folder = write_tables(
        tmp_path, fact_transactions=[make_transaction(str(n)) for n in range(10)]
    )
    assert to_multiset(learn_card_segments(spark, folder), "card_num", "segment") == {
        ("card", 0): 1
    }
