from cardwatch.operators.joins import join_with_match_flag, optional_join, skew_join
from cardwatch.session import session_settings, create_small_df
from tests.support.compare import LARGE_DATA_CONF, to_multiset, get_final_plan


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    counts_df = spark.range(5000).selectExpr("id % 1000 AS key").groupBy("key").count()
    with session_settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(
            skew_join(skewed_df, counts_df, "key").groupBy("key").sum("id", "count")
        )
        assert "skew=true" not in get_final_plan(
            skewed_df.join(counts_df, "key", "left").groupBy("key").sum("id", "count")
        )


def test_optional_join_splits_hot_key_on_right_side(spark):
    right_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    left_df = spark.range(1100).selectExpr("nullif(id, 7) AS key")
    agg_exprs = ["count(*)", "count(id)", "sum(id)"]
    with session_settings(spark, LARGE_DATA_CONF):
        totals_df = optional_join(left_df, right_df, "key").selectExpr(*agg_exprs)
        assert "skew=true" in get_final_plan(totals_df)
        assert (
            totals_df.collect()
            == left_df.join(right_df, "key", "left").selectExpr(*agg_exprs).collect()
        )


def test_null_unmatched_and_duplicate_keys_follow_left_join_semantics(spark):
    left_df = create_small_df(
        spark,
        [(None,), (None,), ("both",), ("both",), ("left",), ("left",)],
        "key string",
    )
    right_df = create_small_df(
        spark,
        [(None, 1), (None, 2), ("both", 3), ("both", None), ("right", 4)],
        "key string, n int",
    )
    expected = to_multiset(left_df.join(right_df, "key", "left"))
    with session_settings(spark, LARGE_DATA_CONF):
        assert (
            to_multiset(optional_join(left_df, right_df, "key"), "key", "n") == expected
        )
        flagged_df = left_df.selectExpr("key", "key = 'both' AS found")
        assert (
            to_multiset(
                join_with_match_flag(flagged_df, right_df, "key", "found"), "key", "n"
            )
            == expected
        )
