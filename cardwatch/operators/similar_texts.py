"""Similarity self-join for texts within edit distance 2, without a cross join per block.

Split the shorter text of a pair into five segments. Two edits affect at most two of them, so the other three
appear unchanged in the longer text, at positions known up to a shift. A hash of those three is the signature
used as the join key. Hot signatures are refined with the variants formed by deleting up to two characters from
the two wildcard segments, as any two texts within two edits also share a variant. Neither step misses a pair.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from cardwatch.operators.joins import skew_join
from cardwatch.session import materialize, get_shuffle_partitions

MAX_EDITS = 2
NUM_SEGMENTS = 5
HOT_SIGNATURE_THRESHOLD = 64

# A layout holds the indexes of the two wildcard segments, how much longer the text is than its match, and how
# much of that difference falls in the first wildcard segment. Adjacent wildcard segments need no shift.
_INDEX_LAYOUTS = [
    (first, second, 0, 0) for first, second in combinations(range(NUM_SEGMENTS), 2)
]
_PROBE_LAYOUTS = [
    (first, second, length_diff, shift)
    for first, second in combinations(range(NUM_SEGMENTS), 2)
    for length_diff in range(MAX_EDITS + 1)
    for shift in ([0] if second == first + 1 else range(length_diff - 1, 2))
]

# All variants of the wildcard segments with zero, one or two characters deleted.
_DELETIONS = """
array_distinct(flatten(
    transform(sequence(0, length(open)), i ->
        transform(sequence(i, length(open)), j ->
            concat(left(open, i), substr(open, i + 2, j - i), substr(open, j + 3))))))
"""


def find_similar_pairs(
    df: DataFrame,
    block_col: str,
    text_col: str,
    hot_threshold: int = HOT_SIGNATURE_THRESHOLD,
) -> DataFrame:
    """Return each unordered pair of distinct, similar texts in a block as ``text_a``, ``text_b`` and ``edits``."""
    texts = df.selectExpr(block_col, f"{text_col} AS text").dropna().distinct()
    texts = texts.repartition(
        get_shuffle_partitions(df.sparkSession), block_col, "text"
    )
    index_df = _compute_signatures(texts, block_col, _INDEX_LAYOUTS)
    probe_df = _compute_signatures(texts, block_col, _PROBE_LAYOUTS)
    hot_df = materialize(
        index_df.groupBy("signature").count().where(f"count > {hot_threshold}"),
        "crowded-signatures",
    )

    def refine_hot_signatures(signatures: DataFrame, alias: str) -> DataFrame:
        return (
            skew_join(signatures, hot_df, "signature")
            .selectExpr(
                "*", f"explode(if(count IS NULL, array(''), {_DELETIONS})) AS variant"
            )
            .selectExpr(
                block_col,
                "xxhash64(signature, variant) AS signature",
                f"text AS {alias}",
            )
        )

    return (
        refine_hot_signatures(index_df, "text_a")
        # Spark underestimates the size of exploded rows and might otherwise broadcast them.
        .hint("merge")
        .join(refine_hot_signatures(probe_df, "text_b"), [block_col, "signature"])
        .where("(length(text_a), text_a) < (length(text_b), text_b)")
        .selectExpr(
            block_col,
            "text_a",
            "text_b",
            f"levenshtein(text_a, text_b, {MAX_EDITS}) AS edits",
        )
        .where("edits >= 0")
        .distinct()
    )


def _compute_signatures(
    texts: DataFrame, block_col: str, layouts: list[tuple[int, int, int, int]]
) -> DataFrame:
    """For each text and layout, hash the three fixed segments and concatenate the two wildcard ones as ``open``."""

    def offset(segment: str) -> str:
        return f"int(short * ({segment}) DIV {NUM_SEGMENTS})"

    ends = [
        offset("one"),
        f"{offset('one + 1')} + shift",
        f"{offset('two')} + shift",
        f"{offset('two + 1')} + growth",
    ]
    spans = zip(["0", *ends], [*ends, "short + growth"])
    prefix, first, middle, second, suffix = [
        f"substr(text, {start} + 1, {end} - ({start}))" for start, end in spans
    ]
    return (
        texts.selectExpr(
            "*",
            f"inline(array({', '.join(map(str, layouts))})) AS (one, two, growth, shift)",
        )
        .selectExpr("*", "length(text) - growth AS short")
        .where("short >= 0")
        .selectExpr(
            block_col,
            "text",
            f"xxhash64({block_col}, short, one, two, {prefix}, {middle}, {suffix}) AS signature",
            f"concat({first}, {second}) AS open",
        )
    )
