"""Cluster cards by spending behaviour, so that each card can be compared with its peer group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_if,
    expr,
    lit,
    log,
    stddev_pop,
    struct,
)

from cardwatch.functions.transactions import (
    AT_NIGHT,
    HAS_CARD_AND_TIME,
    distinct_transactions,
)
from cardwatch.schemas import Table
from cardwatch.session import materialize, run_concurrently, create_small_df
from cardwatch.sources.tables import Tables
from cardwatch.sources.warehouse import Draft, Warehouse, open_tables

FEATURE_COLUMNS = ("mean_log_amt", "cash_share", "night_share")
CASH_TYPES = ("WITHDRAW", "DEPOSIT")
MIN_TRANSACTIONS = 10

# ``centre`` is standardised with ``means`` and ``spreads`` (standard deviations), which are the same in every row.
SEGMENT_MODEL = Table(
    "card_segment_model",
    {
        "segment": "int",
        **dict.fromkeys(["centre", "means", "spreads"], "array<double>"),
    },
)

# k-means can converge to a poor local optimum, so run it with several seeds and keep the best model.
NUM_INITIALISATIONS = 4
CARDS_PER_PARTITION = 200_000
MIN_PARTITIONS = 4


def spending_habits(transactions: DataFrame) -> DataFrame:
    """Compute :data:`FEATURE_COLUMNS` for each card with enough dated, positive-amount transactions."""
    valid_df = transactions.where(f"{HAS_CARD_AND_TIME} AND amt > 0")
    count = F.count("*")
    # A decimal sum doesn't depend on the order of the rows, which keeps the segments reproducible.
    log_amt_sum = F.sum(log("amt").cast("decimal(18,15)")).cast("double")
    return (
        distinct_transactions(valid_df, "card_num", "trans_date", "amt", "oper_type")
        .groupBy("card_num")
        .agg(
            count.alias("transactions"),
            (log_amt_sum / count).alias("mean_log_amt"),
            (count_if(col("oper_type").isin(*CASH_TYPES)) / count).alias("cash_share"),
            (count_if(expr(AT_NIGHT)) / count).alias("night_share"),
        )
        .where(col("transactions") >= MIN_TRANSACTIONS)
        .drop("transactions")
    )


def train(draft: Draft, features_df: DataFrame, segments: int) -> None:
    """Fit k-means on all cards and write the centres to the draft, numbered by ascending mean log amount."""
    moments = [
        array(*[F.round(agg_fn(name), 10) for name in FEATURE_COLUMNS])
        for agg_fn in (avg, stddev_pop)
    ]
    n_cards, means, stddevs = features_df.agg(F.count("*"), *moments).first()
    centres = (
        _fit_best_centres(
            features_df, n_cards, _standardise_features(means, stddevs), segments
        )
        if n_cards
        else []
    )
    rows = [
        (segment, centre, means, stddevs)
        for segment, centre in enumerate(sorted(centres))
    ]
    draft.replace(SEGMENT_MODEL, create_small_df(draft.spark, rows, SEGMENT_MODEL.ddl))


def assign_segments(model_tables: Tables, features_df: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest saved centre, or null if the model has no centres."""
    candidates = []
    for segment, centre, means, stddevs in model_tables.read(SEGMENT_MODEL).collect():
        distance = sum(
            (value - coord) ** 2
            for value, coord in zip(_standardise_features(means, stddevs), centre)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(segment).alias("segment"))
        )
    nearest = (
        array_min(array(*candidates))["segment"]
        if candidates
        else lit(None).cast("int")
    )
    return features_df.withColumn("segment", nearest)


def learn_card_segments(
    spark: SparkSession, path: str, warehouse: str | None = None, segments: int = 4
) -> DataFrame:
    """Cluster cards by mean log amount, share of cash transactions and share of night-time transactions.

    Saves the centres and scaling parameters, and returns one row per card with enough transactions: its three
    features and its ``segment``. The result is deterministic for a given input.
    """
    features_df = materialize(
        spending_habits(open_tables(spark, path).transactions), "spending-habits"
    )
    store = Warehouse(spark, warehouse)
    with store.update() as draft:
        train(draft, features_df, segments)
    return assign_segments(store.current(), features_df)


def _standardise_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    scaling = zip(FEATURE_COLUMNS, means, stddevs)
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in scaling
    ]


def _fit_best_centres(
    features_df: DataFrame, n_cards: int, features: list[Column], segments: int
) -> list[list[float]]:
    # Initial centres are sampled per partition, so partitioning must depend on the data and not on the Spark cluster.
    vectors_df = (
        features_df.repartition(
            max(n_cards // CARDS_PER_PARTITION, MIN_PARTITIONS), "card_num"
        )
        .sortWithinPartitions("card_num")
        .select(array_to_vector(array(*features)).alias("features"))
    )
    # The block solver fails when there are fewer distinct points than segments.
    fit_tasks = [
        partial(KMeans(k=segments, seed=seed, solver="row").fit, vectors_df)
        for seed in range(NUM_INITIALISATIONS)
    ]
    best_model = min(
        run_concurrently(features_df.sparkSession, fit_tasks),
        key=lambda model: float(f"{model.summary.trainingCost:.9g}"),
    )
    return [centre.round(10).tolist() for centre in best_model.clusterCenters()]
