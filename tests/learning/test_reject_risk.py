import math
from statistics import fmean

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import spark_partition_id

from cardwatch.defaults import TRAINING_CUTOFF
from cardwatch.learning import reject_risk
from cardwatch.learning.reject_risk import build_examples, learn_reject_risk, score
from cardwatch.sources.tables import ParquetExtracts
from tests.support.brute_force import roc_auc
from tests.support.compare import run_duckdb_query
from tests.support.rows import TODAY, make_transaction, write_tables

HOLDOUT_SET = f"""
SELECT DISTINCT trans_id, oper_result = 'REJECT', amt FROM fact_transactions
WHERE trans_date >= '{TRAINING_CUTOFF}' AND oper_result IN ('SUCCESS', 'REJECT')
"""


def test_holdout_risks_are_calibrated_and_beat_amount_baseline(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scored = learn_reject_risk(spark, folder).collect()
    amount_baseline = [
        (-math.inf if amount is None else amount, rejected)
        for _, rejected, amount in run_duckdb_query(folder, HOLDOUT_SET)
    ]
    assert roc_auc([(row.risk, row.rejected) for row in scored]) > roc_auc(
        amount_baseline
    )
    assert fmean(row.risk for row in scored) == pytest.approx(
        fmean(row.rejected for row in scored), abs=0.02
    )


def test_scores_all_messy_holdout_rows_without_label_leakage(
    spark, messy_folder, tmp_path, warehouse
):
    scored = learn_reject_risk(spark, messy_folder, warehouse.root).collect()
    assert sorted(row[:2] for row in scored) == sorted(
        row[:2] for row in run_duckdb_query(messy_folder, HOLDOUT_SET)
    )
    risks = {row.trans_id: row.risk for row in scored}
    assert all(0 <= risk <= 1 for risk in risks.values())

    rows = run_duckdb_query(messy_folder, "FROM fact_transactions")
    relabelled_rows = [
        (*row[:5], "REJECT", *row[6:]) if row[0] in risks else row for row in rows
    ]
    terminals = run_duckdb_query(messy_folder, "FROM dim_terminals")
    folder = write_tables(
        tmp_path / "altered", fact_transactions=relabelled_rows, dim_terminals=terminals
    )
    assert dict(
        learn_reject_risk(spark, folder).drop("rejected").collect()
    ) == pytest.approx(risks, abs=1e-6)

    tables = ParquetExtracts(spark, folder)
    saved_model_scores = score(
        warehouse.current(), build_examples(tables.transactions, tables.terminals)
    ).collect()
    assert {
        row.trans_id: row.risk for row in saved_model_scores if row.trans_id in risks
    } == pytest.approx(risks)


def test_risk_defaults_to_half_without_training_data(spark, tmp_path):
    folder = write_tables(tmp_path, fact_transactions=[make_transaction("1")])
    assert learn_reject_risk(spark, folder, cutoff=TODAY).collect() == [
        ("1", False, 0.5)
    ]


def test_training_partitions_respect_row_limit(spark, tmp_path, monkeypatch):
    transactions = [
        make_transaction(str(n), -86400, amt=n, result="SUCCESS" if n % 3 else "REJECT")
        for n in range(300)
    ]
    partition_sizes = []
    original_fit = LogisticRegression.fit

    def spy_fit(estimator, df):
        partition_sizes.extend(
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(reject_risk, "ROWS_PER_FITTING_TASK", 50, raising=False)
    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    learn_reject_risk(
        spark, write_tables(tmp_path, fact_transactions=transactions), cutoff=TODAY
    )
    assert sum(partition_sizes) == 300 and max(partition_sizes) <= 50
