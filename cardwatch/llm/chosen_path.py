"""Find groups of similar sets with the Chosen Path algorithm.

The method is from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is
represented by its MinHash sketch, a fixed number of sampled tokens. Each bucket samples one or two sketch positions and
splits its sets by their token there. Similar sets are likely to share a child bucket, while dissimilar sets separate
quickly. Small buckets are compared by brute force. All runs are processed together, one level per Spark pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from cardwatch.llm.batches import from_list_array
from cardwatch.llm.links import LINK_SUMMARY, summarise_links
from cardwatch.llm.shingles import SKETCH_SIZE
from cardwatch.operators.components import find_component_roots
from cardwatch.operators.joins import skew_join, union_all
from cardwatch.session import materialize


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding pairs of similarity at least ``threshold`` with probability at least ``recall``.

    Buckets of at most ``small_bucket`` sets are compared by brute force. A bucket that is still larger after
    ``max_depth`` splits becomes a candidate group without further comparison.
    """

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 512
    max_depth: int = 6

    def __post_init__(self):
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall between 0 and 1."
            )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch positions for a candidate pair. Uses half of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), (1 - self.recall) / 2, "right"
            )
        )

    @property
    def runs(self) -> int:
        """Number of runs needed to stay within the other half of the false-negative budget, even at ``max_depth``."""
        agreement, collision_prob = np.linspace(0, 1, SKETCH_SIZE + 1), 1.0
        for _ in range(self.max_depth):
            child_prob = agreement * collision_prob
            collision_prob = (
                child_prob + (1 - child_prob) * self.second_draw * child_prob
            )
        agreement_pmf = self._agreement_odds()
        return next(
            runs
            for runs in count(1)
            if agreement_pmf @ (1 - collision_prob) ** runs <= (1 - self.recall) / 2
        )

    @property
    def second_draw(self) -> float:
        """Probability of sampling a second position, so a pair at the threshold shares one child bucket on average."""
        return 1 / self.threshold - 1

    def _agreement_odds(self) -> np.ndarray:
        match_prob = self.threshold
        mismatch_prob = 1 - self.threshold
        n = SKETCH_SIZE
        return np.array(
            [
                math.comb(n, k) * match_prob**k * mismatch_prob ** (n - k)
                for k in range(n + 1)
            ]
        )


def find_candidate_groups(sketches: DataFrame, config: SearchConfig) -> DataFrame:
    """Group rows of ``node`` and ``sketch``. Return each node with candidates and its group's minimum node, ``root``."""
    roots = sketches.withColumn(
        "bucket", explode(sequence(lit(1), lit(config.runs).cast("long")))
    )
    paths = roots.select("node", explode(_child_buckets(config)).alias("bucket"))
    small_buckets, edges = [], []
    for depth in range(1, config.max_depth + 1):
        bucket_sizes = paths.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("node").alias("leader")
        )
        assignments = materialize(
            skew_join(paths, bucket_sizes.where("size > 1"), "bucket", "inner"),
            "buckets",
        )
        if depth == 1:
            sketches = materialize(
                sketches.join(assignments, "node", "left_semi"), "sketches"
            )
        small_buckets.append(assignments.where(col("size") <= config.small_bucket))
        large_buckets = assignments.where(col("size") > config.small_bucket)
        if depth == config.max_depth or large_buckets.isEmpty():
            edges.append(large_buckets)
            break
        comparisons = _compare_with_leaders(large_buckets, sketches, config)
        edges.append(comparisons.where("candidate"))
        paths = comparisons.select("node", explode("children").alias("bucket"))

    edges.append(
        _brute_force(union_all(small_buckets), sketches, config.least_agreement)
    )
    components = find_component_roots(
        union_all(df.select("node", "leader") for df in edges)
    )
    return components.union(components.selectExpr("root AS node", "root").distinct())


def _child_buckets(config: SearchConfig) -> Column:
    """Return the ids of the children of ``bucket`` that a ``sketch`` is assigned to."""

    def hash_child_bucket(draw: int) -> Column:
        position = pmod(xxhash64("bucket", lit(draw)), SKETCH_SIZE).cast("int")
        return xxhash64("bucket", lit(draw), get("sketch", position))

    has_second_draw = pmod(xxhash64("bucket"), 2**20) < config.second_draw * 2**20
    return when(
        has_second_draw, array(hash_child_bucket(0), hash_child_bucket(1))
    ).otherwise(array(hash_child_bucket(0)))


def _compare_with_leaders(
    large_buckets: DataFrame, sketches: DataFrame, config: SearchConfig
) -> DataFrame:
    """Prune near-duplicates of each bucket's leader from the recursion, since splitting cannot separate them.

    They become the leader's candidates, as does every set close enough to the leader to be a candidate of one of them.
    """
    pairs = skew_join(
        large_buckets.join(sketches, "node"),
        sketches.toDF("leader", "other"),
        "leader",
        "inner",
    )
    agreement = expr("size(filter(sketch, (tag, place) -> tag = other[place]))")
    prune_threshold = config.threshold * SKETCH_SIZE
    comparisons = pairs.withColumn("agreement", agreement).select(
        "node",
        "leader",
        (
            col("agreement") >= prune_threshold - (SKETCH_SIZE - config.least_agreement)
        ).alias("candidate"),
        when(col("agreement") < prune_threshold, _child_buckets(config)).alias(
            "children"
        ),
    )
    return materialize(comparisons, "crowded")


def _brute_force(
    assignments: DataFrame, sketches: DataFrame, min_agreement: int
) -> DataFrame:
    """Link candidate pairs within each small bucket. Runs often produce identical buckets, which are deduplicated."""

    def compare_all_pairs(bucket: pa.Table) -> pa.Table:
        minhashes = from_list_array(bucket["sketch"].combine_chunks())[1].reshape(
            -1, SKETCH_SIZE
        )
        is_candidate = np.zeros((len(minhashes), len(minhashes)), bool)
        for row in range(1, len(minhashes)):
            is_candidate[row, :row] = (minhashes[:row] == minhashes[row]).sum(
                axis=1, dtype=np.uint8
            ) >= min_agreement
        return summarise_links(bucket, *np.nonzero(is_candidate))

    buckets = assignments.groupBy("bucket").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    distinct_buckets = buckets.groupBy("nodes").agg(F.min("bucket").alias("bucket"))
    members = distinct_buckets.select(
        "bucket", explode("nodes").alias("node"), lit(1).alias("copies")
    )
    return (
        members.join(sketches, "node")
        .groupBy("bucket")
        .applyInArrow(compare_all_pairs, LINK_SUMMARY)
    )
