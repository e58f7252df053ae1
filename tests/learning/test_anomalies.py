import math

from cardwatch.learning.anomalies import (
    learn_transaction_anomalies,
    observations,
    score,
)
from cardwatch.schemas import DIM_TERMINALS, FACT_TRANSACTIONS
from tests.support.compare import run_duckdb_query
from tests.support.rows import TERMINALS, make_table_df, make_transaction, write_tables

SECONDS_PER_DAY = 86400


def test_anomalies_are_scored_against_per_card_baseline(spark, tmp_path):
    day_rows = [
        make_transaction(
            f"day {n}", n * SECONDS_PER_DAY, "A", 10 + n % 5, card="by day"
        )
        for n in range(60)
    ]
    night_rows = [
        make_transaction(
            f"night {n}", (n + 0.5) * SECONDS_PER_DAY, "B", 5000 + n, card="by night"
        )
        for n in range(60)
    ]
    anomalies = [
        make_transaction("place", 0, "B", 12, card="by day"),
        make_transaction("time", SECONDS_PER_DAY / 2, "A", 12, card="by day"),
        make_transaction("amount", 0, "A", 5000, card="by day"),
    ]
    # Duplicates of an anomalous transaction must not make it look normal for the card.
    folder = write_tables(
        tmp_path,
        fact_transactions=day_rows + night_rows + anomalies * 40,
        dim_terminals=TERMINALS,
    )

    top_rows = (
        learn_transaction_anomalies(spark, folder)
        .orderBy("score", ascending=False)
        .take(3)
    )
    kinds = ["place", "time", "amount"]
    main_reasons = {
        row.trans_id: max(kinds, key=lambda kind: row[f"{kind}_surprise"])
        for row in top_rows
    }
    assert main_reasons == dict(zip(kinds, kinds))


def test_each_transaction_with_card_and_date_gets_one_finite_score(
    spark, tables_folder
):
    scored = learn_transaction_anomalies(spark, tables_folder).collect()
    expected_ids_sql = "SELECT DISTINCT trans_id FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL"
    assert sorted(row[:1] for row in scored) == sorted(
        run_duckdb_query(tables_folder, expected_ids_sql)
    )
    assert all(math.isfinite(row.score) and row.score >= 0 for row in scored)


def test_saved_model_scores_new_transactions(spark, tmp_path, warehouse):
    training_rows = [make_transaction(str(n), n * SECONDS_PER_DAY) for n in range(30)]
    folder = write_tables(
        tmp_path / "tables", fact_transactions=training_rows, dim_terminals=TERMINALS
    )
    learn_transaction_anomalies(spark, folder, warehouse.root)

    new_rows = [
        make_transaction("home", 0, "A"),
        make_transaction("away", 0, "B"),
        make_transaction("new card", 0, "B", card="other"),
    ]
    observations_df = observations(
        make_table_df(spark, FACT_TRANSACTIONS, new_rows),
        make_table_df(spark, DIM_TERMINALS, TERMINALS),
    )
    scores = dict(
        score(warehouse.current(), observations_df)
        .select("trans_id", "score")
        .collect()
    )
    assert scores["away"] > scores["new card"] > scores["home"]
