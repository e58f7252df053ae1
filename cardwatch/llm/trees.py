"""Compute the depth-first order of trees of any size and shape using pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.totals import with_exclusive_prefix_sums
from cardwatch.operators.joins import skew_join, union_all
from cardwatch.session import materialize


def depth_first_positions(forest: DataFrame) -> DataFrame:
    """Return each node's preorder ``position`` in its tree, given ``node`` and ``parent`` columns.

    Roots have a null parent and position 0, and siblings are ordered by ``node``. The number of passes is logarithmic
    in tree depth, later passes process only deep nodes, and no pass collects a node's children into one partition.
    """
    forest = materialize(forest.select("node", "parent"), "forest")
    jump_tables = _build_jump_tables(forest)
    subtree_sizes = _propagate_sums(
        jump_tables, forest.selectExpr("node", "1L AS value"), "node", "ancestor"
    )
    prefix_sums = with_exclusive_prefix_sums(
        forest.join(subtree_sizes, "node"), ["parent"], ["node"], {"elder": "value"}
    )
    offsets = materialize(
        prefix_sums.selectExpr("node", "if(parent IS NULL, 0, 1 + elder) AS value"),
        "offsets",
    )
    return _propagate_sums(jump_tables, offsets, "ancestor", "node").toDF(
        "node", "position"
    )


def _build_jump_tables(forest: DataFrame) -> list[DataFrame]:
    """Build jump tables, where table k maps each node to its ``ancestor`` 2 ** k levels up, if it has one."""
    jump_tables = []
    jumps = forest.toDF("node", "ancestor").where("ancestor IS NOT NULL")
    while not jumps.isEmpty():
        jump_tables.append(jumps)
        doubled = skew_join(
            jumps.toDF("node", "halfway"),
            jumps.toDF("halfway", "ancestor"),
            "halfway",
            "inner",
        )
        jumps = materialize(doubled.drop("halfway"), "jumps")
    return jump_tables


def _propagate_sums(
    jump_tables: list[DataFrame], values: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Sum each node's ``value`` with those of all its descendants or all its ancestors, depending on direction.

    Every distance has a unique binary representation, so applying each jump table once counts each node exactly once.
    """
    partial_sums = [values]
    for jumps in reversed(jump_tables):
        messages = skew_join(
            jumps.select(src_col, dst_col).toDF("node", "taker"),
            union_all(partial_sums),
            "node",
            "inner",
        )
        partial_sums.append(
            materialize(
                messages.groupBy("taker").agg(F.sum("value")).toDF("node", "value"),
                "sums",
            )
        )
    return union_all(partial_sums).groupBy("node").agg(F.sum("value").alias("value"))
