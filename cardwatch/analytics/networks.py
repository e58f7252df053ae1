"""Graph analytics on clients that share identifiers and cards that share terminals."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat_ws, count, expr, lit

from cardwatch.operators.components import find_component_roots
from cardwatch.operators.joins import skew_join
from cardwatch.rules.links import map_clients_to_cards
from cardwatch.session import materialize, materialize_result
from cardwatch.sources.tables import Tables
from cardwatch.sources.warehouse import open_tables

SEED_WEIGHT = 0.5
ITERATIONS_PER_CHECKPOINT = 2
EDGES_PER_PIECE = 100_000
# Each task emits one partial sum per destination node, so larger tasks reduce shuffle volume.
EDGES_PER_TASK = 4_000_000


def _get_blacklisted_clients(tables: Tables) -> DataFrame:
    """Return the ``client_id`` of every client with a blacklisted passport, regardless of entry date."""
    blacklisted_passports = tables.blacklist.select("passport_num").distinct()
    return (
        skew_join(tables.clients, blacklisted_passports, "passport_num", "left_semi")
        .select("client_id")
        .distinct()
    )


def linked_client_rings(spark: SparkSession, path: str) -> DataFrame:
    """Find connected components (rings) of clients sharing passports or phones, and count their blacklisted members.

    Returns one row per client, with the ring's minimum client ID as ``ring_id``. Null and empty values create no edges.

    Each client is linked only to the minimum client ID with the same value, so a placeholder phone number shared by
    millions of clients creates one edge per client rather than one per pair.
    """
    tables = open_tables(spark, path)
    clients = tables.clients.where(col("client_id").isNotNull())
    identifiers = (
        clients.unpivot("client_id", ["passport_num", "phone"], "kind", "value")
        .where(col("value") != "")
        .select("client_id", concat_ws(":", "kind", "value").alias("claim"))
    )
    anchors = identifiers.groupBy("claim").agg(
        F.min("client_id").alias("anchor"), count("*").alias("claims")
    )
    edges = skew_join(
        identifiers, anchors.where(col("claims") > 1), "claim", "inner"
    ).select("client_id", "anchor")

    members = (
        clients.select("client_id")
        .distinct()
        .join(
            find_component_roots(edges).toDF("client_id", "root"), "client_id", "left"
        )
        .join(
            _get_blacklisted_clients(tables).withColumn("barred", lit(True)),
            "client_id",
            "left",
        )
        .select("client_id", coalesce("root", "client_id").alias("ring_id"), "barred")
    )
    members = materialize(members, "ring-members")
    rings = members.groupBy("ring_id").agg(
        count("*").alias("ring_size"), count("barred").alias("blacklisted_members")
    )
    return skew_join(members, rings, "ring_id", "inner").select(
        "client_id", *rings.columns
    )


def card_risk_propagation(
    spark: SparkSession, path: str, passes: int = 10
) -> DataFrame:
    """Propagate risk scores from the cards of blacklisted clients to other cards through shared terminals.

    Each iteration sets a terminal's risk to the mean risk of its cards, then sets a card's risk to the average of
    its own seed and the mean risk of its terminals.

    Returns one row per card that used a terminal, with its ``seed`` (1 for a blacklisted holder, otherwise 0), its
    number of ``terminals`` and its final ``risk`` between 0 and 1.
    """
    tables = open_tables(spark, path)
    seeds = map_clients_to_cards(
        _get_blacklisted_clients(tables).toDF("client"), tables.accounts, tables.cards
    )

    def propagate_risk() -> DataFrame:
        indexed_cards, edges = _build_indexed_graph(tables.transactions, seeds)
        with _prepartition_edges(
            edges, "card_num"
        ) as join_on_card, _prepartition_edges(edges, "terminal") as join_on_terminal:
            cards = indexed_cards.selectExpr(
                "number AS card_num", "degree", "double(seed) AS risk"
            )
            degree = expr("count(*) AS degree")
            mean_risk = expr("sum(risk) / count(*)")
            weighted_risk = (
                SEED_WEIGHT * (col("card_num") % 2) + (1 - SEED_WEIGHT) * mean_risk
            )
            for iteration in range(1, passes + 1):
                terminals = (
                    join_on_card(cards)
                    .groupBy("terminal")
                    .agg(degree, mean_risk.alias("risk"))
                )
                cards = (
                    join_on_terminal(terminals)
                    .groupBy("card_num")
                    .agg(degree, weighted_risk.alias("risk"))
                )
                if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == passes:
                    cards = materialize(cards, "card-risk")
        risk_scores = indexed_cards.join(
            cards.selectExpr("card_num AS number", "risk"), "number"
        )
        return risk_scores.selectExpr("card_num", "seed", "degree AS terminals", "risk")

    return materialize_result(spark, propagate_risk, "card-risk")


def _build_indexed_graph(
    transactions: DataFrame, seeds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the cards with their node ID (``number``), ``seed`` and ``degree``, and the edges as pairs of node IDs.

    Numeric IDs are cheaper to shuffle than strings. A card's ID is odd if the card is in ``seeds``.
    """
    pairs = materialize(
        transactions.select("card_num", "terminal").dropna().distinct(), "pairs"
    )
    degrees = pairs.groupBy("card_num").agg(expr("count(*) AS degree"))
    seeded = degrees.join(seeds.withColumn("seed", lit(1)), "card_num", "left").fillna(
        {"seed": 0}
    )
    cards = materialize(
        seeded.selectExpr("*", "2 * monotonically_increasing_id() + seed AS number"),
        "cards",
    )
    terminals = (
        pairs.select("terminal")
        .distinct()
        .selectExpr("*", "monotonically_increasing_id() AS place")
    )
    with_card_ids = skew_join(
        pairs, cards.select("card_num", "number"), "card_num", "inner"
    ).drop("card_num")
    indexed_edges = skew_join(
        with_card_ids, materialize(terminals, "terminals"), "terminal", "inner"
    )
    return cards, materialize(
        indexed_edges.selectExpr("number AS card_num", "place AS terminal"), "edges"
    )


@contextmanager
def _prepartition_edges(
    edges: DataFrame, node: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and sort the edges by ``node`` once, cache them, and yield a function that joins node values to them.

    High-degree nodes are salted into buckets, and their values are replicated to each bucket. The values must include
    the node's ``degree``. If an executor is lost, its cached partitions are recomputed from the materialized edges.
    """
    n_buckets = f"ceil(degree / {EDGES_PER_PIECE})"
    n_edges = edges.count()
    # Small enough to broadcast: there is at most one skewed node per EDGES_PER_PIECE edges.
    skewed_nodes = (
        edges.groupBy(node)
        .agg(expr("count(*) AS degree"))
        .where(f"degree > {EDGES_PER_PIECE}")
    )
    with_degree = edges.join(broadcast(skewed_nodes), node, "left").fillna(
        {"degree": 1}
    )
    salted = with_degree.selectExpr(
        *edges.columns, f"pmod(xxhash64(card_num, terminal), {n_buckets}) AS piece"
    )
    cores = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        (n_edges // (EDGES_PER_TASK * cores) + 1) * cores,
        n_edges // EDGES_PER_PIECE + 2,
    )
    cached = (
        salted.repartition(max(n_partitions, 2), node, "piece")
        .sortWithinPartitions(node, "piece")
        .persist()
    )

    def join_node_values(values: DataFrame) -> DataFrame:
        return cached.join(
            values.selectExpr("*", f"explode(sequence(0, {n_buckets} - 1)) AS piece"),
            [node, "piece"],
        )

    try:
        # Spark only reuses a cached DataFrame's partitioning once the cache is materialized.
        cached.count()
        yield join_node_values
    finally:
        cached.unpersist()
