"""Partition an ordered corpus into contiguous shards, minimizing the size of the largest shard.

Documents with identical text form a group that is never split across shards. Groups are ordered by their minimum
``doc_id``. A binary search finds the minimum capacity at which greedy packing fits in the requested number of shards.

A document's size is its UTF-8 byte length plus one for a separator; null text is treated as empty. Every input row,
including duplicates, gets its own slot, and null ids sort last. If a group or a very long text exceeds the average
shard size, greedy packing leaves shards unused; these are filled by splitting the largest shards. Some shards remain
empty if there are too few groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    struct,
    unhex,
)

from cardwatch.llm.corpus import text_or_empty
from cardwatch.llm.totals import with_exclusive_prefix_sums
from cardwatch.operators.joins import skew_join, union_all
from cardwatch.session import materialize

# Each refinement splits a byte range, and NEIGHBOURS ranges on either side of it, into 2 ** ZOOM_BITS subranges each.
ZOOM_BITS = 8
NEIGHBOURS = 3


class OffsetRange(NamedTuple):
    """A bucket of ``count`` group end offsets, from ``first`` to ``last``, that differ only in their low ``bits``."""

    first: int
    last: int
    count: int
    bits: int


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Assign each row to a shard.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, and the row's ``slot`` and byte ``offset`` in that shard.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    text_bytes = text_or_empty().cast("binary")
    digests = docs.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("digest"),
        struct(isnull("doc_id"), "doc_id", monotonically_increasing_id()).alias(
            "member"
        ),
    )
    hashed_docs = materialize(digests, "digests")
    groups = hashed_docs.groupBy("digest").agg(
        F.min("doc_id").alias("leader"), F.max("member").alias("last_member")
    )
    grouped = skew_join(hashed_docs, groups, "digest", "inner")
    ordered = with_exclusive_prefix_sums(
        grouped, [], ["leader", "digest", "member"], {"start": "size", "rank": "1"}
    )
    group_end = "if(member = last_member, start + size, NULL) AS end"
    layout = materialize(
        ordered.selectExpr("doc_id", "size", "text_crc32", "start", "rank", group_end),
        "layout",
    )

    cuts = lit(find_minimax_cuts(layout.select("end").dropna(), shards)).cast(
        "array<long>"
    )
    sharded = layout.withColumn(
        "shard", F.size(F.filter(cuts, lambda cut: cut <= col("start")))
    )
    shard_starts = sharded.groupBy("shard").agg(
        F.min("rank").alias("first_rank"), F.min("start").alias("first_byte")
    )
    return sharded.join(broadcast(shard_starts), "shard").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "rank - first_rank AS slot",
        "start - first_byte AS offset",
    )


def find_minimax_cuts(end_offsets: DataFrame, shards: int) -> list[int]:
    """Return each shard's end offset, chosen from the distinct candidate offsets in column ``end``.

    The search runs on a coarse histogram of the offsets. Whenever a shard reaches capacity inside a range with unknown
    interior offsets, Spark refines that range, until both the chosen capacity and the one below it are checked exactly.
    The histogram therefore grows with the number of shards but only logarithmically with corpus size.
    """
    min_offset, total_bytes, count = end_offsets.selectExpr(
        "min(end)", "max(end)", "count(*)"
    ).first()
    if not count:
        return []
    buckets = [OffsetRange(min_offset, total_bytes, count, total_bytes.bit_length())]
    while True:
        offsets = [
            0,
            *(end for bucket in buckets for end in (bucket.first, bucket.last)),
        ]
        capacity = _find_min_capacity(offsets, shards)
        limits = {
            cut + size
            for size in (capacity - 1, capacity)
            for cut in [0, *_find_greedy_cuts(offsets, size, shards - 1)]
        }
        to_refine = _find_ranges_to_refine(buckets, limits)
        if not to_refine:
            return _split_largest_shards(
                offsets, _find_greedy_cuts(offsets, capacity, shards)
            )
        buckets = sorted(
            {*buckets, *_refine_ranges(end_offsets, to_refine)} - to_refine
        )


def _find_greedy_cuts(offsets: list[int], capacity: int, shards: int) -> list[int]:
    """Return the cut points from greedily extending each shard to the last known offset within ``capacity``."""
    cuts = [0]
    for _ in range(shards):
        cuts.append(offsets[bisect_right(offsets, cuts[-1] + capacity) - 1])
    return cuts[1:]


def _split_largest_shards(offsets: list[int], greedy_cuts: list[int]) -> list[int]:
    """For each empty shard, split the largest splittable shard near its midpoint."""
    cuts = sorted({0, *greedy_cuts})
    while len(cuts) <= len(greedy_cuts):
        candidates = [
            (start - end, abs(2 * cut - start - end), cut)
            for start, end in zip(cuts, cuts[1:])
            for cut in offsets[bisect_right(offsets, start) : bisect_left(offsets, end)]
        ]
        if not candidates:
            break
        insort(cuts, min(candidates)[-1])
    return cuts[1:]


def _find_min_capacity(offsets: list[int], shards: int) -> int:
    total = offsets[-1]
    return bisect_left(
        range(total + 1),
        True,
        key=lambda capacity: _find_greedy_cuts(offsets, capacity, shards)[-1] == total,
    )


def _find_ranges_to_refine(
    buckets: list[OffsetRange], limits: Iterable[int]
) -> set[OffsetRange]:
    """Return the ranges that may contain a better cut for any limit, plus neighbours that the cuts may shift into."""
    to_refine = set()
    for limit in limits:
        index = max(
            bisect_right(buckets, limit, key=lambda bucket: bucket.first) - 1, 0
        )
        if (
            buckets[index].count > 2
            and buckets[index].first < limit < buckets[index].last
        ):
            to_refine.update(
                buckets[max(index - NEIGHBOURS, 0) : index + NEIGHBOURS + 1]
            )
    return {bucket for bucket in to_refine if bucket.count > 2}


def _refine_ranges(
    end_offsets: DataFrame, buckets: Iterable[OffsetRange]
) -> list[OffsetRange]:
    prefixes_by_bits = defaultdict(list)
    for bucket in buckets:
        prefixes_by_bits[bucket.bits].append(bucket.first >> bucket.bits)
    matching_offsets = union_all(
        end_offsets.where(shiftright("end", bits).isin(prefixes)).withColumn(
            "bits", lit(max(bits - ZOOM_BITS, 0))
        )
        for bits, prefixes in prefixes_by_bits.items()
    )
    subranges = matching_offsets.groupBy("bits", expr("shiftright(end, bits)")).agg(
        F.min("end").alias("first"),
        F.max("end").alias("last"),
        F.count("*").alias("count"),
    )
    return [
        OffsetRange(*row) for row in subranges.select(*OffsetRange._fields).collect()
    ]
