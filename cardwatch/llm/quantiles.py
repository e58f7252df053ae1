"""Quantile sketches stored as tables of counts in logarithmic bins.

The method is from Masson et al., "DDSketch" (2019). Sketches merge by adding counts, so the result is independent
of row order and partitioning, and stored sketches can be updated incrementally.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ERROR = 0.005
# Smaller values, including zero, are clamped to this one. A sketch has at most 100 bins per factor of e above it.
SMALLEST_VALUE = 1e-6
_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the ``count`` of values per key and ``bin``."""
    bin_number = ceil(
        log(greatest(value_column, lit(SMALLEST_VALUE))) / math.log(_BIN_GROWTH_FACTOR)
    )
    return df.groupBy(*keys, bin_number.alias("bin")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bin counts."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the ``count`` of values per key, with one quantile column for each name in ``probabilities``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
    bin_value = 2 * F.pow(lit(_BIN_GROWTH_FACTOR), "bin") / (_BIN_GROWTH_FACTOR + 1)
    estimates = [
        F.min(when(col("reached") >= p, bin_value)).alias(name)
        for name, p in probabilities.items()
    ]
    with_cdf = merge_sketches(sketches, keys).withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
