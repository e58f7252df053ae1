"""Find near-duplicate documents with a Jaccard similarity join on word shingles.

:mod:`cardwatch.llm.chosen_path` builds candidate groups from MinHash sketches. Only candidate texts are read a second
time, and every link is verified on the full shingle sets.

Words are lowercased before comparison. A text shorter than the shingle size forms a single shingle. Rows with a null
id, or a null or empty text, are never linked and are always kept. Rows sharing a ``doc_id`` count as one document and
get the same result; conflicting texts are resolved by hash. The threshold is inclusive. Texts are never truncated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, size, when

from cardwatch.llm.batches import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    text_chunks,
)
from cardwatch.llm.chosen_path import SearchConfig, find_candidate_groups
from cardwatch.llm.corpus import broadcast_if_small, to_valid_utf8, exclude_keys
from cardwatch.llm.links import (
    LINK_SUMMARY,
    TILE,
    find_linked_members,
    merge_exact_duplicates,
    summarise_links,
    split_tile,
    assign_clusters,
    with_tile,
)
from cardwatch.llm.shingles import (
    compute_minhash,
    count_intersections,
    build_shingle_sets,
)
from cardwatch.operators.joins import skew_join
from cardwatch.session import materialize, materialize_result

# Groups are verified in blocks of about this many shingles. Each set adds a fixed SET_OVERHEAD to its shingle count.
BLOCK_SHINGLES = 2**17
SET_OVERHEAD = 128
# With at most this many non-core blocks, comparing all of them is cheaper than prefix filtering. Results are the same.
FEW_BLOCKS = 8


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_links`` (number of similar documents), ``class_id`` and ``kept`` for each row.

    ``class_id`` is the smallest ``doc_id`` in the connected component, and that document is kept.
    """
    return assign_clusters(
        docs, _link_documents(docs, shingle_words, search), "doc_id", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`cluster_near_duplicates` marks as ``kept``, unchanged."""
    duplicate_ids = (
        _link_documents(docs, shingle_words, search).where("id <> root").select("id")
    )
    return exclude_keys(docs, col("doc_id"), duplicate_ids)


def _link_documents(
    docs: DataFrame, shingle_words: int, search: SearchConfig
) -> DataFrame:
    def find_links() -> DataFrame:
        texts = docs.dropna(subset=["doc_id", "text"]).select(
            col("doc_id").cast("long").alias("id"), to_valid_utf8()
        )
        items = merge_exact_duplicates(
            materialize(
                _with_shingle_sets(texts, shingle_words, sketched=True), "sketches"
            )
        )
        groups = materialize(
            find_candidate_groups(
                items.nodes.selectExpr("node", "content AS sketch"), search
            ),
            "groups",
        )
        candidate_texts = texts.join(
            broadcast_if_small(groups.toDF("id", "root")), "id"
        )
        shingle_sets = _with_shingle_sets(
            candidate_texts, shingle_words, sketched=False
        ).withColumnRenamed("id", "node")
        join_keys = ["node", "fingerprint"]
        sets_with_counts = shingle_sets.join(
            items.nodes.drop("content"), join_keys
        ).dropDuplicates(join_keys)
        return find_linked_members(
            items,
            _compute_exact_links(
                materialize(sets_with_counts, "sets"), search.threshold
            ),
        )

    return materialize_result(docs.sparkSession, find_links, "linked")


def _with_shingle_sets(
    texts: DataFrame, shingle_words: int, sketched: bool
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``fingerprint`` and ``content``, dropping rows with no words.

    ``content`` is the MinHash sketch if ``sketched`` is true, and the full set otherwise.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingle_sets = build_shingle_sets(chunk["text"], shingle_words)
            contents = [
                compute_minhash(shingles) if sketched else shingles.view(np.int64)
                for shingles in shingle_sets
            ]
            rows = chunk.drop_columns("text").append_column(
                "fingerprint", pa.array(map(xxhash.xxh128_digest, shingle_sets))
            )
            content = to_list_array(
                lengths_to_offsets(list(map(len, contents))), np.concatenate(contents)
            )
            yield rows.append_column("content", content).filter(
                pa.array([len(shingles) > 0 for shingles in shingle_sets])
            )

    added_fields = f"fingerprint binary, content array<{'int' if sketched else 'long'}>"
    return texts.mapInArrow(
        shingle_batches,
        ", ".join([*map(" ".join, texts.drop("text").dtypes), added_fields]),
    )


def _compute_exact_links(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return link summaries for each candidate group, using exact Jaccard similarity.

    Each set is encoded as its symmetric difference from the group's root, which is compact and gives the same
    distances. Sets within half the maximum Jaccard distance of the root form the core. By the triangle inequality they
    are all linked and need no comparison, so only pairs involving a non-core set are compared, tile by tile.
    """
    roots = shingle_sets.where("node = root").selectExpr("root", "content AS base")
    diff_expr = "concat(sort_array(array_except(content, base)), array_except(base, content)) AS changes"
    diffs = skew_join(shingle_sets, roots, "root", "inner").selectExpr(
        "root",
        "node",
        "copies",
        "size(content) AS size",
        "size(base) AS root_size",
        diff_expr,
    )
    distance = expr("2 * size(changes) / (bigint(size) + root_size + size(changes))")
    members = materialize(
        diffs.withColumn("core", distance < (1 - threshold) / 2), "differences"
    )

    block_fraction = (size("changes") + SET_OVERHEAD) / BLOCK_SHINGLES
    group_stats = members.groupBy("root").agg(
        expr("sum(if(core, copies, 0)) AS core_copies"),
        ceil(F.sum(when(col("core"), block_fraction).otherwise(0))).alias(
            "core_blocks"
        ),
        ceil(F.sum(when(col("core"), 0).otherwise(block_fraction))).alias(
            "outer_blocks"
        ),
    )
    with_stats = skew_join(members, group_stats, "root", "inner")
    core_links = with_stats.where("core").selectExpr(
        "node", "core_copies - copies AS n_links", "root AS leader"
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right, pair_mask = split_tile(tile)
        offsets, changes = from_list_array(tile["changes"].combine_chunks())
        lengths = np.diff(offsets)
        sizes = tile["size"].to_numpy().astype(np.int64)
        diff_sizes = (
            lengths[left, None]
            + lengths[right]
            - 2 * count_intersections(offsets, changes, left, right)
        )
        size_sums = sizes[left, None] + sizes[right]
        rows, columns = np.nonzero(
            ((size_sums - diff_sizes) / (size_sums + diff_sizes) >= threshold)
            & pair_mask
        )
        return summarise_links(tile, left[rows], right[columns])

    block = expr(
        "if(core, outer_blocks, 0) + pmod(xxhash64(node), if(core, core_blocks, outer_blocks))"
    )
    with_blocks = with_stats.where("outer_blocks > 0").withColumn(
        "block", block.cast("int")
    )
    projected = with_blocks.select("root", "node", "copies", "size", "changes", "block")
    tiles = with_tile(
        projected.join(_find_candidate_blocks(with_blocks, threshold), "node")
    )
    return core_links.union(
        tiles.groupBy("root", *TILE).applyInArrow(verify_tile, LINK_SUMMARY)
    )


def _find_candidate_blocks(members: DataFrame, threshold: float) -> DataFrame:
    """Use prefix filtering to pair each ``node`` with every block (``other``) that may contain a similar set.

    Under any global shingle order, two similar sets share a shingle in their prefixes. The prefix length is the maximum
    number of unmatched shingles plus one. The root's shingles are ordered last and collapsed into one probe, so a
    passage common to the whole group does not by itself create candidates. In a chain of near duplicates, each set is
    therefore compared only with its neighbours' blocks.
    """
    n_added = "int((size(changes) + size - root_size) / 2)"
    prefix_length = f"int(size - floor(size * {threshold}D) + 1)"
    prefix = f"concat(slice(changes, 1, least({n_added}, {prefix_length})), if({n_added} < {prefix_length}, array(0L), array()))"
    probes = members.selectExpr(
        "root",
        "node",
        "core",
        "block",
        f"explode(if(outer_blocks > {FEW_BLOCKS}, {prefix}, array(0L))) AS probe",
    )
    # Core blocks are probed only by non-core sets.
    core_flags = "explode(if(core, array(false), array(false, true))) AS core"
    inverted_index = probes.selectExpr(
        "root", "probe", "block AS other", core_flags
    ).distinct()
    return (
        skew_join(probes, inverted_index, ["root", "probe", "core"], "inner")
        .select("node", "other")
        .distinct()
    )
