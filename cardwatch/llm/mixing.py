"""Curriculum data mixing, with source weights that change over the course of training.

A source's schedule lists its weights at evenly spaced knots from the start of training to the end, with linear
interpolation between them. Its integral determines the source's share of the words. The integral up to a position is
the number of words required from the source by then, so inverting it gives each document's position in training. There
may be any number of sources, such as one per web site.

Sizes are word counts. A null or empty text has size 0 and is never sampled. A null source is a regular group, and ids
are optional. Duplicate rows all count and are sampled together. Documents are never split, regardless of length.
Hashes determine the sampling order and break ties, so the result is deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from cardwatch.llm.corpus import (
    broadcast_if_small,
    join_groups,
    row_key,
    text_or_empty,
    words,
)
from cardwatch.llm.totals import with_exclusive_prefix_sums
from cardwatch.session import materialize

# Schedules with mean weights 5, 2 and 1: the mix starts closer to uniform and becomes more skewed during training.
SHARPENING_SCHEDULES = ((3.5, 5.0, 6.5), (3.0, 2.0, 1.0), (1.5, 1.0, 0.5))


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``copies`` and a join ``key`` for each distinct row."""
    size = F.size(words(text_or_empty())).cast("long")
    grouped = docs.groupBy(
        "doc_id", "source", size.alias("size"), _document_key().alias("key")
    )
    return materialize(grouped.agg(count("*").alias("copies")), "sizes")


def assign_schedules_round_robin(
    sizes: DataFrame, schedules: Sequence[Sequence[float]] = SHARPENING_SCHEDULES
) -> DataFrame:
    """Return ``source`` and ``weights``, assigning schedules round-robin to the sources sorted by name, nulls last."""
    numbered = with_exclusive_prefix_sums(
        sizes.select("source").distinct(), [], ["source"], {"place": "1"}
    )
    choices = array(
        *[lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    return numbered.select(
        "source",
        get(choices, (col("place") % len(schedules)).cast("int")).alias("weights"),
    )


def plan_mix(
    sizes: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add the per-source ``source_size`` and ``target`` and the per-document ``positions`` to ``sizes``.

    ``schedules`` has one row per ``source``, with two or more non-negative ``weights``. A source with a missing or
    all-zero schedule is not sampled. The targets sum to ``share`` of all words, but each is capped at ``max_epochs``
    times its source's size; any shortfall is redistributed to the other sources by weight.

    ``positions`` holds a training position between 0 and 1 for each time the document is sampled. A source is exhausted
    before any of its documents repeats, and misses its target by at most half a document.
    """
    sources = _compute_source_targets(sizes, schedules, share, max_epochs)
    hashed = sizes.withColumns(
        {"draw": xxhash64("key", lit(seed)), "words": col("size") * col("copies")}
    )
    with_offsets = join_groups(
        with_exclusive_prefix_sums(
            hashed, ["source"], ["draw", "key"], {"ahead": "words"}
        ),
        sources,
        ["source"],
    )

    epochs = sequence(lit(0), lit(math.ceil(max_epochs) - 1))
    midpoints = transform(
        epochs,
        lambda epoch: epoch * col("source_size") + col("ahead") + col("words") / 2,
    )
    selected = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        selected,
        lambda midpoint: _invert_weight_integral(
            midpoint / col("target") * col("weight")
        ),
    )
    return with_offsets.select(
        *sizes.columns, "source_size", "target", positions.alias("positions")
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` once per position in ``plan``, range-sorted by position across and within files."""
    samples = materialize(
        plan.select("key", explode("positions").alias("position")), "takes"
    )
    keyed_docs = docs.select(_document_key().alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.join(broadcast_if_small(samples), "key")
        .orderBy("position", "key")
        .select("row.*")
    )


def with_stored_positions(df: DataFrame) -> DataFrame:
    """Add a global row number, ``position``, to rows read from Parquet files written in training order.

    Spark reads files in arbitrary order, so they are ordered by name. Rows that are not backed by a file get null.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn("position", lit(None).cast("long"))
    rows = df.select(metadata["file_path"], metadata["row_index"], struct("*")).toDF(
        "file", "index", "row"
    )
    file_offsets = with_exclusive_prefix_sums(
        rows.groupBy("file").count(), [], ["file"], {"ahead": "count"}
    )
    joined = rows.join(
        broadcast_if_small(materialize(file_offsets, "file-offsets")), "file"
    )
    return joined.select(
        col("row").withField("position", expr("ahead + index")).alias("row")
    ).select("row.*")


def _document_key() -> Column:
    return row_key("source", "text")


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Return each source's size, ``target``, ``weights``, and their integral at each knot (``areas``) and in total."""
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive.")
    source_sizes = sizes.groupBy("source").agg(
        expr("sum(size * copies) AS source_size")
    )
    validated_weights_sql = """CASE WHEN weights IS NULL THEN array(0D, 0D)
        WHEN size(weights) > 1 AND forall(weights, weight -> weight >= 0) THEN CAST(weights AS array<double>)
        ELSE raise_error('A schedule needs two or more weights, none negative.') END"""
    areas_sql = """transform(weights, (weight, knot) ->
        (aggregate(slice(weights, 1, knot + 1), 0D, (a, b) -> a + b) - (weights[0] + weight) / 2)
        / (size(weights) - 1))"""
    integrated = (
        join_groups(
            source_sizes, schedules.select("source", "weights"), ["source"], "left"
        )
        .withColumn("weights", expr(validated_weights_sql))
        .withColumn("areas", expr(areas_sql))
        .withColumns(
            {
                "weight": element_at("areas", -1),
                "cap": col("source_size") * float(max_epochs),
            }
        )
    )
    sources = materialize(integrated, "sources")
    words_per_weight = _words_per_weight(sources, share, max_epochs)
    return sources.withColumn(
        "target", least("cap", col("weight") * words_per_weight)
    ).drop("cap")


def _words_per_weight(sources: DataFrame, share: float, max_epochs: float) -> float:
    """Return the words allocated per unit of weight to sources below their cap (water-filling).

    Sources reach their caps in order of cap per weight. Each source gives a candidate value by assuming that exactly
    the preceding sources are capped. A wrong assumption underestimates the value, so the maximum is the correct one.
    """
    total_words, max_weight = sources.selectExpr(
        "sum(source_size)", "max(weight)"
    ).first()
    if not max_weight:
        return 0.0
    # Decimal sums are order-independent, so reruns are bit-identical. Scaling makes any weight fit the decimal type.
    scale = 2.0 ** math.ceil(math.log2(max_weight))
    weight_sql = f"CAST(weight / {scale}D AS decimal(25, 24))"
    weighted = sources.where("weight > 0").selectExpr(
        "source", "source_size", "weight", "cap / weight AS supply"
    )
    prefix_sums = with_exclusive_prefix_sums(
        weighted,
        [],
        ["supply", "source"],
        {"dry_words": "source_size", "dry_weight": weight_sql},
    )
    remaining_words = float(share * total_words) - col("dry_words") * float(max_epochs)
    remaining_weight = (
        weighted.selectExpr(f"sum({weight_sql})").scalar() - col("dry_weight")
    ).cast("double") * scale
    return prefix_sums.agg(
        F.max(try_divide(remaining_words, remaining_weight))
    ).first()[0]


def _invert_weight_integral(area: Column) -> Column:
    """Return the position where the integral of ``weights`` reaches ``area``, by solving a quadratic between knots."""
    n_segments = F.size("weights") - 1
    knot = F.size(
        F.filter(
            F.slice("areas", 2, n_segments - 1), lambda knot_area: knot_area < area
        )
    )
    start = get("weights", knot)
    end = get("weights", knot + 1)
    residual = (area - get("areas", knot)) * n_segments
    root = sqrt(greatest(start * start + 2 * (end - start) * residual, lit(0.0)))
    return (knot + zeroifnull(try_divide(2 * residual, start + root))) / n_segments
