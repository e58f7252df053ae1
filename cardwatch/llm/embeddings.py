"""Cluster near-duplicate embeddings by cosine similarity and keep one vector per cluster.

Each vector is quantised to a short binary code and assigned to one bucket per Hamming table. Candidate search uses
only the codes. Full vectors are fetched only for candidates, which are verified by double-precision cosine similarity.
Each dimensionality has its own index, so vectors are never truncated.

Vectors are linked only if they have the same ``label`` and dimensionality. Rows with a null label or id, or a vector
that is null, empty, zero or has a null or non-finite component, are never linked and are always kept. The threshold is
inclusive. Rows sharing a ``vec_id`` count as one vector and get the same result; conflicts are resolved by hash.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from cardwatch.llm.batches import to_list_array, from_list_array
from cardwatch.llm.links import (
    LINK_SUMMARY,
    TILE,
    replicate_to_tiles,
    find_linked_members,
    merge_exact_duplicates,
    summarise_links,
    split_tile,
    assign_clusters,
)
from cardwatch.llm.quantiser import (
    CODE_BITS,
    HammingIndex,
    as_matrix,
    cosine_similarities,
)
from cardwatch.operators.joins import skew_join
from cardwatch.session import materialize, materialize_result

SAMPLE_ROWS = 4096
# Key length is chosen to give about BUCKET_ROWS rows per bucket for the largest label. Oversized buckets are tiled.
BUCKET_ROWS = 64
BLOCK_ROWS = 512
_CODE_WORDS = CODE_BITS // 64
_TILE_ROWS = "bucket long, low_block int, high_block int, block int, table int, node long, code array<long>"

IndexByWidth = Callable[[int], HammingIndex]


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` (number of similar vectors), ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ``vec_id`` in the connected component, and that vector is kept. Every linked pair
    has a cosine similarity of at least ``threshold``. Each index is fitted on at most ``sample_rows`` vectors and
    targets ``recall`` for pairs exactly at the threshold, with higher recall for more similar pairs. Use
    :func:`measure_recall` to check the recall achieved.
    """

    def find_links() -> DataFrame:
        items = merge_exact_duplicates(_prepare_vectors(vectors))
        nodes = items.nodes.select("node", "copies", "content.*").withColumn(
            "width", size("vector")
        )
        indexes = _fit_indexes(nodes, threshold, recall, sample_rows)
        return find_linked_members(
            items,
            _rerank_candidates(
                _retrieve_candidates(nodes, indexes).join(nodes, "node"),
                indexes,
                threshold,
            ),
        )

    linked = materialize_result(vectors.sparkSession, find_links, "linked")
    return assign_clusters(vectors, linked, "vec_id", "component_id")


def measure_recall(
    vectors: DataFrame,
    results: DataFrame,
    threshold: float = 0.93,
    max_queries: int = 1024,
) -> float:
    """Estimate the recall of ``results`` by brute-force search of up to ``max_queries`` vectors against all rows."""
    valid_vectors = (
        _prepare_vectors(vectors).select("id", "content.*").dropDuplicates(["id"])
    )
    with_link_counts = valid_vectors.join(
        results.selectExpr("vec_id AS id", "n_links").distinct(), "id"
    )
    queries = with_link_counts.orderBy(xxhash64("id")).limit(max_queries).toArrow()

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            width = int(block["vector"].value_lengths().to_numpy().max())
            similarities = cosine_similarities(
                as_matrix(queries["vector"].combine_chunks(), width),
                as_matrix(block["vector"], width),
            )
            same = {
                name: queries[name].to_numpy()[:, None] == block[name].to_numpy()
                for name in ("id", "space")
            }
            yield pa.record_batch(
                {
                    "links": [
                        int(
                            (
                                (similarities >= threshold)
                                & same["space"]
                                & ~same["id"]
                            ).sum()
                        )
                    ]
                }
            )

    true_links = (
        valid_vectors.mapInArrow(count_links, "links long")
        .agg(F.sum("links"))
        .first()[0]
    )
    return (
        float(queries["n_links"].to_numpy().sum() / true_links) if true_links else 1.0
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Fingerprint valid vectors. ``content`` holds the ``vector`` and ``space``, a hash of label and dimensionality."""
    valid_vectors = (
        vectors.select("vec_id", "label", "embedding")
        .dropna()
        .where(
            "forall(embedding, x -> abs(x) < double('Infinity')) AND exists(embedding, x -> x <> 0)"
        )
    )
    return valid_vectors.selectExpr(
        "bigint(vec_id) AS id",
        "struct(xxhash64(label, embedding), xxhash64(embedding, label)) AS fingerprint",
        "struct(xxhash64(label, size(embedding)) AS space, embedding AS vector) AS content",
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    )


def _fit_indexes(
    nodes: DataFrame, threshold: float, recall: float, sample_rows: int
) -> IndexByWidth:
    """Fit one index per dimensionality, falling back to exhaustive search when every label fits in one tile."""

    def fit_index(group: pa.Table) -> pa.Table:
        width = group["width"][0].as_py()
        max_label_rows = group["largest"][0].as_py()
        sample = as_matrix(
            group.sort_by("lot")[:sample_rows]["vector"].combine_chunks(), width
        )
        index = HammingIndex.fit(
            sample,
            threshold,
            recall,
            max(round(math.log2(max_label_rows / BUCKET_ROWS)), 1),
        )
        return pa.table(
            {"width": group["width"][:1], "index": [pickle.dumps(vars(index))]}
        )

    space_counts = nodes.groupBy("width", "space").count()
    width_stats = space_counts.groupBy("width").agg(
        F.max("count").alias("largest"), F.sum("count").alias("total")
    )
    with_stats = skew_join(
        nodes,
        materialize(width_stats.where(col("largest") > BLOCK_ROWS), "widths"),
        "width",
        "inner",
    )
    # "lot" is a uniform hash in [0, 1]. Oversample on it to fill the sample without gathering every row of a width.
    with_sample_key = with_stats.withColumn("lot", xxhash64("node") / 2.0**64 + 0.5)
    sampled = with_sample_key.where(
        col("lot") * col("total") <= 2 * sample_rows + BUCKET_ROWS
    )
    fitted = (
        sampled.groupBy("width")
        .applyInArrow(fit_index, "width int, index binary")
        .collect()
    )
    index_params = nodes.sparkSession.sparkContext.broadcast(
        {width: pickle.loads(index) for width, index in fitted}
    )

    def get_index(width: int) -> HammingIndex:
        return (
            HammingIndex(**index_params.value[width])
            if width in index_params.value
            else HammingIndex.exhaustive(width)
        )

    return get_index


def _retrieve_candidates(nodes: DataFrame, indexes: IndexByWidth) -> DataFrame:
    """Return the nodes in each tile that have a candidate match there, using the ``_TILE_ROWS`` schema."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            widths = block["width"].to_numpy()
            yield from (
                encode_block(block.filter(widths == width), width)
                for width in np.unique(widths).tolist()
            )

    def encode_block(block: pa.RecordBatch, width: int) -> pa.RecordBatch:
        index = indexes(width)
        rows = block.select(["node", "space", "width"])
        bits = index.bits(as_matrix(block["vector"], width))
        for name, matrix in (
            ("code", np.packbits(bits, axis=1).view(np.int64)),
            ("keys", index.keys(bits)),
        ):
            rows = rows.append_column(
                name,
                to_list_array(
                    np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
                ),
            )
        return rows

    def search_tile(tile: pa.Table) -> pa.Table:
        return tile.take(
            np.union1d(*_find_candidate_pairs(tile, indexes))
        ).drop_columns("width")

    schema = "node long, space long, width int, code array<long>, keys array<long>"
    encoded = materialize(nodes.mapInArrow(encode_batches, schema), "codes")
    entries = encoded.select("*", posexplode("keys").alias("table", "key")).withColumn(
        "bucket", xxhash64("space", "table", "key")
    )
    oversized_buckets = (
        entries.groupBy("bucket")
        .agg(ceil(count("*") / BLOCK_ROWS).alias("blocks"))
        .where("blocks > 1")
    )
    n_blocks = coalesce("blocks", lit(1))
    with_block_counts = skew_join(
        entries, materialize(oversized_buckets, "crowded"), "bucket"
    )
    tiles = replicate_to_tiles(
        with_block_counts, pmod(xxhash64("node"), n_blocks), n_blocks
    )
    projected = tiles.select("bucket", *TILE, "block", "table", "node", "code", "width")
    return projected.groupBy("bucket", *TILE).applyInArrow(search_tile, _TILE_ROWS)


def _rerank_candidates(
    candidates: DataFrame, indexes: IndexByWidth, threshold: float
) -> DataFrame:
    def rerank_tile(tile: pa.Table) -> pa.Table:
        left, right = _find_candidate_pairs(tile, indexes)
        matrix = as_matrix(tile["vector"].combine_chunks(), len(tile["vector"][0]))
        is_linked = cosine_similarities(matrix, matrix)[left, right] >= threshold
        return summarise_links(tile, left[is_linked], right[is_linked])

    return candidates.groupBy("bucket", *TILE).applyInArrow(rerank_tile, LINK_SUMMARY)


def _find_candidate_pairs(
    tile: pa.Table, indexes: IndexByWidth
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs within the Hamming radius. A pair is emitted only in the first hash table where it collides."""
    index = indexes(tile["width"][0].as_py())
    codes = (
        from_list_array(tile["code"].combine_chunks())[1]
        .view(np.uint64)
        .reshape(-1, _CODE_WORDS)
    )
    left, right, pair_mask = split_tile(tile)
    distances = sum(
        np.bitwise_count(word[left, None] ^ word[right]).astype(np.int16)
        for word in codes.T
    )
    is_candidate = (distances <= index.radius) & pair_mask
    if is_candidate.any():
        keys = index.keys(np.unpackbits(codes.view(np.uint8), axis=1))
        for earlier_keys in keys.T[: tile["table"][0].as_py()]:
            is_candidate &= earlier_keys[left, None] != earlier_keys[right]
    rows, columns = np.nonzero(is_candidate)
    return left[rows], right[columns]
