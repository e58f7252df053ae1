"""Shared helpers for similarity joins: exact deduplication, tiling of large groups, and clustering of linked rows.

Tasks never emit individual pairs. Each task emits one row per linked node, with the number of rows it is linked to and
its ``leader``, the smallest node reachable within the task. This is enough to count links and find connected components.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    sequence,
)

from cardwatch.operators.components import find_component_roots
from cardwatch.operators.joins import skew_join, union_all
from cardwatch.session import materialize

LINK_SUMMARY = "node long, n_links long, leader long"
TILE = ("low_block", "high_block")


class DeduplicatedItems(NamedTuple):
    """Similarity join input after exact deduplication.

    ``members`` maps each ``id`` to its ``fingerprint``. ``nodes`` has one row per fingerprint, with its ``content``,
    member count (``copies``) and smallest member id (``node``).
    """

    members: DataFrame
    nodes: DataFrame


def merge_exact_duplicates(df: DataFrame) -> DeduplicatedItems:
    """Deduplicate (``id``, ``fingerprint``, ``content``) rows. A repeated id keeps its smallest fingerprint."""
    members = df.groupBy("id").agg(
        F.min("fingerprint").alias("fingerprint"),
        min_by("content", "fingerprint").alias("content"),
    )
    nodes = members.groupBy("fingerprint").agg(
        F.min("id").alias("node"),
        count("*").alias("copies"),
        first("content").alias("content"),
    )
    return DeduplicatedItems(
        members.select("id", "fingerprint"), materialize(nodes, "nodes")
    )


def replicate_to_tiles(df: DataFrame, block: Column, n_blocks: Column) -> DataFrame:
    """Replicate each row to every ``TILE`` that pairs its ``block`` with one of the first ``n_blocks`` blocks."""
    block_pairs = df.where(n_blocks > 0).select(
        "*",
        block.cast("int").alias("block"),
        explode(sequence(lit(0), n_blocks.cast("int") - 1)).alias("other"),
    )
    return with_tile(block_pairs)


def with_tile(block_pairs: DataFrame) -> DataFrame:
    """Add the ``TILE`` key columns for each (``block``, ``other``) pair and drop ``other``."""
    return block_pairs.withColumns(
        dict(zip(TILE, (least("block", "other"), greatest("block", "other"))))
    ).drop("other")


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray | bool]:
    """Return the row indices of a tile's two blocks and a mask that selects each pair exactly once."""
    low, high = (tile[name][0].as_py() for name in TILE)
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    return left, right, low != high or left[:, None] < right


def summarise_links(table: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate pairs of linked row indices into a ``LINK_SUMMARY``. ``table`` must have ``node`` and ``copies``."""
    nodes = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    sorted_nodes, ranks = np.unique(nodes, return_inverse=True)
    leaders = np.arange(len(sorted_nodes))
    left = ranks[left]
    right = ranks[right]
    while len(left):
        np.minimum.at(leaders, np.maximum(left, right), np.minimum(left, right))
        while (leaders[leaders] != leaders).any():
            leaders = leaders[leaders]
        is_unmerged = leaders[left] != leaders[right]
        left = leaders[left[is_unmerged]]
        right = leaders[right[is_unmerged]]
    is_linked = n_links > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "n_links": n_links[is_linked].astype(np.int64),
            "leader": sorted_nodes[leaders[ranks[is_linked]]],
        }
    )


def find_linked_members(items: DeduplicatedItems, summaries: DataFrame) -> DataFrame:
    """Return each linked ``id`` with its ``n_links`` and ``root``, the smallest id in its connected component.

    Exact duplicates count as linked to each other.
    """
    summaries = materialize(summaries, "links")
    duplicate_links = items.nodes.selectExpr(
        "node", "fingerprint", "copies - 1 AS n_links", "node AS root"
    )
    combined = union_all(
        [
            duplicate_links,
            summaries.drop("leader"),
            find_component_roots(summaries.select("node", "leader")),
        ]
    )
    nodes = combined.groupBy("node").agg(
        F.max("fingerprint").alias("fingerprint"),
        F.sum("n_links").alias("n_links"),
        F.min("root").alias("root"),
    )
    return skew_join(
        items.members, nodes.where("n_links > 0"), "fingerprint", "inner"
    ).drop("fingerprint")


def assign_clusters(
    df: DataFrame, linked: DataFrame, id_col: str, cluster_col: str
) -> DataFrame:
    """Return ``id_col``, ``n_links``, ``cluster_col`` and ``kept`` per row, keeping each cluster's smallest id."""
    joined = skew_join(
        df.select(id_col), linked.withColumnRenamed("id", id_col), id_col
    )
    kept_expr = f"(root <> {id_col}) IS NOT TRUE AS kept"
    return joined.selectExpr(
        id_col,
        "zeroifnull(n_links) AS n_links",
        f"coalesce(root, {id_col}) AS {cluster_col}",
        kept_expr,
    )
