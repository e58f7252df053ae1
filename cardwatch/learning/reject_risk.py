"""Predict a transaction's rejection probability, to distinguish expected rejections from anomalous ones.

The model is a logistic regression on amount, time of day, operation type and terminal type, plus target
encodings of the historical reject rate per card, terminal and city.
"""

from __future__ import annotations

import math
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, expr, lit

from cardwatch.defaults import TRAINING_CUTOFF
from cardwatch.functions.transactions import (
    AT_NIGHT,
    REJECTED,
    SUCCEEDED,
    TRANSACTION_DAY,
    distinct_transactions,
)
from cardwatch.operators.joins import skew_join
from cardwatch.schemas import TEXT, Table
from cardwatch.session import (
    materialize,
    run_concurrently,
    session_settings,
    create_small_df,
)
from cardwatch.sources.tables import Tables
from cardwatch.sources.warehouse import Draft, Warehouse, open_tables

WEIGHTS = Table("reject_model_weights", {"feature": TEXT, "weight": "double"})
TARGET_ENCODINGS = {
    key: Table(f"reject_model_{key}", {key: TEXT, f"{key}_lifts": "array<double>"})
    for key in ("city", "terminal", "card_num")
}
INTERCEPT = "intercept"

# Training rows use out-of-fold target encodings, with folds assigned by day, to prevent target leakage.
# Scoring uses the extra fold index FOLDS, whose encoding includes all training data.
FOLDS = 5
# Smooth each target encoding with this many pseudo-observations at the base rate.
PRIOR_STRENGTH = 20
# Fit a separate slope per order of magnitude of the amount, so a few outliers can't flatten the whole curve.
AMOUNT_DECADES = 6
ROWS_PER_FITTING_TASK = 250_000

_FEATURE_EXPRESSIONS = {
    **{
        f"amount_from_1e{k}": f"least(greatest(log10(amt) - {k}, 0), 1)"
        for k in range(AMOUNT_DECADES)
    },
    "no_amount": "(amt > 0) IS NOT TRUE",
    "night": AT_NIGHT,
    "withdrawal": "oper_type = 'WITHDRAW'",
    "deposit": "oper_type = 'DEPOSIT'",
    "atm": "terminal_type = 'ATM'",
    **{f"{key}_lift": f"{key}_lifts[fold]" for key in TARGET_ENCODINGS},
}
# Impute zero for null values and unseen categories.
FEATURES = {
    name: f"coalesce(double({sql}), 0)" for name, sql in _FEATURE_EXPRESSIONS.items()
}


def build_examples(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return the model inputs and label for each successful or rejected transaction that has a timestamp."""
    terminal_lookup_df = terminals.groupBy(col("terminal_id").alias("terminal")).agg(
        F.min("terminal_city").alias("city"),
        F.min("terminal_type").alias("terminal_type"),
    )
    labeled_df = transactions.where(
        f"trans_date IS NOT NULL AND ({SUCCEEDED} OR {REJECTED})"
    )
    columns = [
        "trans_date",
        "card_num",
        "oper_type",
        "amt",
        "terminal",
        f"{REJECTED} AS rejected",
    ]
    return skew_join(
        distinct_transactions(labeled_df, *columns), terminal_lookup_df, "terminal"
    )


def train(draft: Draft, rows: DataFrame) -> None:
    """Fit the model on the output of :func:`build_examples` and write it to the draft."""
    rows = materialize(
        rows.selectExpr("*", f"pmod(unix_date({TRANSACTION_DAY}), {FOLDS}) AS fold"),
        "training-rows",
    )
    total_count, reject_count = rows.agg(count("*"), count_if("rejected")).first()
    base_rate = (reject_count + 1) / (total_count + 2)
    encodings = {
        table: _compute_target_encoding(rows, key, base_rate)
        for key, table in TARGET_ENCODINGS.items()
    }
    run_concurrently(
        draft.spark,
        [partial(draft.replace, table, df) for table, df in encodings.items()],
    )

    weights = {INTERCEPT: math.log(base_rate / (1 - base_rate))}
    if 0 < reject_count < total_count:
        feature_exprs = [f"{sql} AS {name}" for name, sql in FEATURES.items()]
        model = _fit(
            _with_target_encodings(rows, draft).selectExpr(*feature_exprs, "rejected")
        )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
        }
    draft.replace(
        WEIGHTS, create_small_df(draft.spark, list(weights.items()), WEIGHTS.ddl)
    )


def score(model: Tables, rows: DataFrame) -> DataFrame:
    """Add ``risk`` to the output of :func:`build_examples` using a saved model. The rows' labels are not used."""
    weights = dict(model.read(WEIGHTS).collect())
    terms = [
        weights[name] * expr(sql) for name, sql in FEATURES.items() if name in weights
    ]
    risk = 1 / (1 + exp(-sum(terms, lit(weights[INTERCEPT]))))
    return _with_target_encodings(rows.withColumn("fold", lit(FOLDS)), model).select(
        *rows.columns, risk.alias("risk")
    )


def learn_reject_risk(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train the rejection model on transactions before ``cutoff`` and score those on or after it.

    Saves the model and returns one row per held-out successful or rejected transaction, with its predicted ``risk``.
    """
    tables = open_tables(spark, path)
    model_store = Warehouse(spark, warehouse)
    is_before_cutoff = expr(f"trans_date < TIMESTAMP_NTZ '{cutoff}'")
    with model_store.update() as draft:
        train(
            draft,
            build_examples(
                tables.transactions.where(is_before_cutoff), tables.terminals
            ),
        )
    scored_df = score(
        model_store.current(),
        build_examples(tables.transactions.where(~is_before_cutoff), tables.terminals),
    )
    return scored_df.select("trans_id", "rejected", "risk")


def _fit(features_df: DataFrame) -> LogisticRegressionModel:
    """Fit the logistic regression with a bounded number of rows per task.

    Fitting caches its input, which takes ten times its on-disk size. File size is therefore a poor basis for
    partitioning, so each task reads a single file with a capped row count.
    """
    spark = features_df.sparkSession
    file_per_task_conf = {
        "spark.sql.files.maxRecordsPerFile": str(ROWS_PER_FITTING_TASK),
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
    }
    with session_settings(spark, file_per_task_conf):
        # Fitting reads its input several times, so materialize it to avoid recomputing the joins.
        materialized_df = materialize(features_df, "features")
        labeled_df = materialized_df.select(
            array_to_vector(array(*FEATURES)), col("rejected").cast("double")
        )
        return LogisticRegression(regParam=1e-4).fit(
            labeled_df.toDF("features", "label")
        )


def _compute_target_encoding(rows: DataFrame, key: str, base_rate: float) -> DataFrame:
    """Compute ln(smoothed reject rate / base rate) per key: once per held-out fold, then over all folds."""
    lifts_sql = ", ".join(
        f"ln((count_if(fold <> {held_out_fold} AND rejected) / {base_rate:e} + {PRIOR_STRENGTH})"
        f" / (count_if(fold <> {held_out_fold}) + {PRIOR_STRENGTH}))"
        for held_out_fold in range(FOLDS + 1)
    )
    return (
        rows.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(expr(f"array({lifts_sql}) AS {key}_lifts"))
    )


def _with_target_encodings(rows: DataFrame, model: Tables) -> DataFrame:
    for key, table in TARGET_ENCODINGS.items():
        rows = skew_join(rows, model.read(table), key)
    return rows
