"""Train a hashed maximum-entropy language model on a full corpus and score texts with it.

Tokens are ASCII-lowercased words, plus one end token per text. Spark counts and ranks all tokens by their 64-bit
hashes. The weights are sharded, and tokens that need the same shards are grouped into work units (the ``lot`` column).
In each training pass, every work unit runs gradient descent on its own tokens, and each weight row's deltas are
averaged over the units that used it. The weights therefore depend on the partitioning, while the counts do not. Only
tokens are shuffled, one part of the corpus at a time.

A null or empty text contains only the end token. Every row is trained on and scored, including duplicates and rows
with a null id. Ties in token count are broken by hash. Texts are never truncated. A model trained on an empty corpus
has only the unknown token and scores every text 0.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, lru_cache, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod, xxhash64

from cardwatch.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from cardwatch.llm.maxent import (
    WIDTH,
    HierarchicalSoftmax,
    allocate_weights,
    with_contexts,
)
from cardwatch.llm.weights import DELTA_SCHEMA, ShardDelta, WeightShards
from cardwatch.llm.word_ranks import Vocabulary
from cardwatch.operators.joins import union_all
from cardwatch.session import (
    materialize_result,
    scratch_tables,
    session_settings,
    new_scratch_path,
)
from cardwatch.sources.filesystem import exists, qualified_uri, remove_folder

# Number of token ranks sent to every task. The remaining ranks are looked up with a join; results are the same.
LEXICON_SIZE = 2**17
CONTEXTS_PER_ROW = 4
BLOCK_ROWS = 256
# Tiles with more tokens than this are split into multiple work units.
TASK_TOKENS = 2**21
# Each task pre-aggregates its work units' deltas to shared shards and writes only the sums.
LOTS_PER_TASK = 25
# For large corpora, scoring and each training pass shuffle the tokens in up to this many sequential parts.
PARTS = 3
_LOW_DISK_CONF = {
    # Without this, shuffle files stay on disk until the JVM runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Packed ranks and weights have little redundancy, so higher compression levels gain little.
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
_GAIN_DTYPE = np.dtype([("text", np.uint32), ("gain", np.float32)])


@dataclass(frozen=True)
class ShardGrid:
    """Partitioning of the weights into shards of ``shard_rows`` rows.

    Words are assigned to stripes by rank modulo ``stripes``, and the stripes of the two preceding words determine a
    token's tile. Each tile has a trigram shard, and each stripe has a bigram shard and a skip-gram shard. Processing a
    tile therefore needs only three shards, regardless of the total number.
    """

    stripes: int
    shard_rows: int

    @classmethod
    def sized(cls, n_tokens: int, n_distinct: int, shard_rows: int) -> ShardGrid:
        """Size a grid for ``CONTEXTS_PER_ROW`` in each context type, even if every two-word context is unique."""
        per_shard = CONTEXTS_PER_ROW * shard_rows
        return cls(
            math.ceil(max(math.sqrt(n_tokens / per_shard), n_distinct / per_shard, 1)),
            shard_rows,
        )

    @property
    def n_shards(self) -> int:
        return self.stripes * (self.stripes + 2)

    @property
    def first_skip(self) -> int:
        return self.stripes * (self.stripes + 1)

    @property
    def n_rows(self) -> int:
        return self.n_shards * self.shard_rows

    def tiles(self, ngrams: np.ndarray) -> np.ndarray:
        # In NumPy, division by a constant is much faster than modulo.
        prev_stripe, skip_stripe = (
            ngrams[1:] - ngrams[1:] // self.stripes * self.stripes
        ).astype(np.int64)
        return prev_stripe * self.stripes + skip_stripe

    def shards(self, tile: int) -> list[int]:
        """Return the tile's shard ids in ascending order, one for each of ``CONTEXTS``."""
        prev_stripe, skip_stripe = divmod(tile, self.stripes)
        return [prev_stripe, self.stripes + tile, self.first_skip + skip_stripe]


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary with token counts, and weight ``shards`` partitioned according to ``grid``."""

    vocabulary: Vocabulary
    grid: ShardGrid
    shards: WeightShards

    @property
    def weights(self) -> DataFrame:
        """The float16 ``data`` of each ``block`` of weight rows updated in training. Omitted blocks are all zero."""
        shards = self.shards

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_ids(batches):
                blocks = (
                    shards.read(shard)
                    .astype(np.float16)
                    .reshape(-1, BLOCK_ROWS * WIDTH)
                )
                nonzero = np.flatnonzero(blocks.any(axis=1))
                data = pa.array(
                    [block.tobytes() for block in blocks[nonzero]], pa.binary()
                )
                yield pa.record_batch(
                    {"block": shard * len(blocks) + nonzero, "data": data}
                )

        return self.vocabulary.counts.sparkSession.range(self.grid.n_shards).mapInArrow(
            read_blocks, "block long, data binary"
        )

    @property
    def n_tokens(self) -> int:
        return self.vocabulary.n_tokens

    @property
    def n_distinct(self) -> int:
        return self.vocabulary.tree.unknown


def train(
    docs: DataFrame,
    table_bits: int = 17,
    passes: int = 2,
    lexicon_size: int = LEXICON_SIZE,
) -> LanguageModel:
    """Train a model with shards of ``2 ** table_bits`` rows. Each text is used once, in one of the ``passes``."""
    if 2**table_bits < BLOCK_ROWS:
        raise ValueError(f"A shard needs at least {BLOCK_ROWS} rows.")
    spark = docs.sparkSession
    weights_dir = new_scratch_path(docs.sparkSession, "weights")
    with session_settings(spark, _LOW_DISK_CONF):
        vocabulary = Vocabulary.count(docs, lexicon_size)
        grid = ShardGrid.sized(
            vocabulary.n_tokens, vocabulary.tree.unknown, 2**table_bits
        )
        model = LanguageModel(vocabulary, grid, WeightShards(grid.shard_rows))
        with scratch_tables(spark):
            # Training does not need document ids, so reuse doc_id for each text's pass index.
            chunks = vocabulary.ranked_chunks(
                docs.select(pmod(xxhash64("text"), passes).alias("doc_id"), "text")
            )
            parts = _WorkPlan.plan(chunks, grid, vocabulary.rank_type).in_parts(
                spark.sparkContext.defaultParallelism
            )
            for pass_index in range(passes):
                deltas = [
                    _changes(model, part, part.packets(chunks, pass_index))
                    for part in parts
                ]
                model = replace(
                    model, shards=_write_weight_deltas(model, deltas, weights_dir)
                )
    return model


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary token count) and two scores for each row.

    Both are log10 probabilities of the whole text: ``score`` under the model, and ``base_score`` under a unigram
    baseline with add-one smoothing.
    """
    spark = docs.sparkSession
    n_parts = PARTS if model.grid.stripes > 1 else 1
    parts = [
        docs.where(pmod(xxhash64("doc_id", "text"), n_parts) == part_index)
        for part_index in range(n_parts)
    ]
    with session_settings(spark, _LOW_DISK_CONF):
        return union_all(
            [
                materialize_result(
                    spark, partial(_score_documents, part, model), "scores"
                )
                for part in parts
            ]
        )


def _score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    chunks = model.vocabulary.ranked_chunks(docs)
    tree = model.vocabulary.tree
    shards = model.shards
    plan = _WorkPlan.plan(chunks, model.grid, model.vocabulary.rank_type)
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, weights, chunk_ids, text_indices, ngrams in plan.receive(
            batches, shards
        ):
            softmax = HierarchicalSoftmax(tree, weights)
            text_starts = _find_run_starts(chunk_ids, text_indices)
            sums = np.rec.fromarrays(
                [
                    text_indices[text_starts],
                    np.add.reduceat(softmax.gains(ngrams), text_starts),
                ],
                dtype=_GAIN_DTYPE,
            )
            chunk_starts = _find_run_starts(chunk_ids[text_starts])
            yield pa.record_batch(
                {
                    "origin": chunk_ids[text_starts[chunk_starts]],
                    "data": _pack_runs(sums, chunk_starts),
                }
            )

    def aggregate_scores(chunk: pa.Table, partial_gains: pa.Table) -> pa.Table:
        doc_columns = {
            name: chunk[name][0].values for name in ("doc_id", "n_tokens", "n_known")
        }
        base_scores = (
            chunk["log_counts"][0].values.to_numpy()
            - doc_columns["n_tokens"].to_numpy() * log_total
        )
        sums = np.frombuffer(b"".join(partial_gains["data"].to_pylist()), _GAIN_DTYPE)
        return pa.table(
            {
                **doc_columns,
                "base_score": base_scores,
                "score": base_scores + np.bincount(sums["text"], sums["gain"]),
            }
        )

    gains = plan.packets(chunks).mapInArrow(compute_gains, "origin long, data binary")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"
    return (
        chunks.drop("ranks")
        .groupBy("chunk")
        .cogroup(gains.groupBy("origin"))
        .applyInArrow(aggregate_scores, schema)
    )


@dataclass(frozen=True)
class _WorkPlan:
    """Assignment of work units to tasks, co-locating tokens with the weight shards they need.

    Tile ``t`` is split across the work units in ``[offsets[t], offsets[t + 1])``. ``tasks[n]`` is the task that
    processes unit ``n``, or -1 if the unit belongs to another part.
    """

    grid: ShardGrid
    rank_type: np.dtype
    offsets: np.ndarray
    tasks: np.ndarray

    @classmethod
    def plan(cls, chunks: DataFrame, grid: ShardGrid, rank_type: np.dtype) -> _WorkPlan:
        def count_tile_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            token_counts = np.zeros(grid.stripes**2, np.int64)
            for _, starts, ranks in _read_chunks(batches, rank_type):
                token_counts += np.bincount(
                    grid.tiles(with_contexts(ranks, starts)),
                    minlength=len(token_counts),
                )
            yield pa.record_batch(
                {
                    "tile": np.flatnonzero(token_counts),
                    "tokens": token_counts[token_counts > 0],
                }
            )

        partial_counts = chunks.select("n_tokens", "ranks").mapInArrow(
            count_tile_tokens, "tile long, tokens long"
        )
        unit_counts = (
            partial_counts.groupBy("tile")
            .agg(ceil(F.sum("tokens") / TASK_TOKENS).alias("lots"))
            .toArrow()
        )
        units_per_tile = np.zeros(grid.stripes**2, np.int64)
        units_per_tile[unit_counts["tile"].to_numpy()] = unit_counts["lots"].to_numpy()
        offsets = lengths_to_offsets(units_per_tile)
        cores = chunks.sparkSession.sparkContext.defaultParallelism
        return cls(
            grid,
            rank_type,
            offsets,
            _assign_tiles_to_tasks(
                offsets_to_parent_indices(offsets), grid.stripes, cores
            ),
        )

    def in_parts(self, cores: int) -> list[_WorkPlan]:
        """Split the plan into parts, each sized to keep all cores busy."""
        n_parts = min(int(self.tasks.max(initial=0)) // cores + 1, PARTS)
        parts = self.tasks // cores % n_parts
        return [
            replace(self, tasks=np.where(parts == part, self.tasks, -1))
            for part in range(n_parts)
        ]

    def packets(self, chunks: DataFrame, only_id: int | None = None) -> DataFrame:
        """Return packed token ``data`` per ``lot`` and ``chunk``, sorted by those columns in one partition per task.

        If ``only_id`` is set, include only texts with that id and set all text indices to zero.
        """

        def pack_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, offsets, ranks in _read_chunks(batches, self.rank_type):
                positions = np.arange(len(ranks))
                if only_id is not None:
                    matches_id = chunk["doc_id"][0].values.to_numpy() == only_id
                    lengths = np.diff(offsets)
                    positions = np.flatnonzero(np.repeat(matches_id, lengths))
                    offsets = lengths_to_offsets(lengths[matches_id])
                ngrams = with_contexts(ranks.take(positions), offsets)
                tiles = self.grid.tiles(ngrams)
                units_per_tile = np.diff(self.offsets)
                unit_ids = self.offsets.take(tiles)
                split_indices = np.flatnonzero((units_per_tile > 1).take(tiles))
                unit_ids[split_indices] += positions.take(
                    split_indices
                ) % units_per_tile.take(tiles.take(split_indices))
                indices = np.flatnonzero((self.tasks >= 0).take(unit_ids))
                # Downcast the sort keys so NumPy can use radix sort.
                indices = indices.take(
                    np.argsort(
                        unit_ids.take(indices).astype(
                            np.min_scalar_type(self.offsets[-1])
                        ),
                        kind="stable",
                    )
                )
                text_indices = (
                    offsets_to_parent_indices(offsets).take(indices)
                    if only_id is None
                    else np.zeros_like(indices)
                )
                unit_ids = unit_ids.take(indices)
                records = np.column_stack(
                    [text_indices.astype(self.rank_type), *ngrams.take(indices, 1)]
                )
                starts = _find_run_starts(unit_ids)
                key_columns = {
                    "task": self.tasks.take(unit_ids[starts]),
                    "lot": unit_ids[starts].astype(np.int32),
                }
                chunk_ids = pa.repeat(chunk["chunk"][0], len(starts))
                yield pa.record_batch(
                    {
                        **key_columns,
                        "chunk": chunk_ids,
                        "data": _pack_runs(records, starts),
                    }
                )

        packed = chunks.drop("n_known", "log_counts").mapInArrow(
            pack_tokens, "task int, lot int, chunk long, data binary"
        )
        return packed.repartitionById(
            int(self.tasks.max(initial=0)) + 1, "task"
        ).sortWithinPartitions("lot", "chunk")

    def shards(self, lot: int) -> list[int]:
        return self.grid.shards(int(np.searchsorted(self.offsets, lot, "right")) - 1)

    def receive(
        self, batches: Iterator[pa.RecordBatch], shards: WeightShards
    ) -> Iterator[tuple]:
        """Yield the id, weights, chunk ids, text indices and n-grams of each work unit in a :meth:`packets` partition.

        The weights buffer is reused, so each iteration overwrites the previous weights.
        """
        runs = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                [*_find_run_starts(batch["lot"].to_numpy()), len(batch)]
            )
        )
        read_bigrams = lru_cache(1)(shards.read)
        read_skips = cache(shards.read)
        weights = allocate_weights(shards.shard_rows)
        for unit_id, unit_batches in groupby(runs, lambda run: run["lot"][0].as_py()):
            bigram_shard, trigram_shard, skip_shard = self.shards(unit_id)
            np.stack(
                [
                    read_bigrams(bigram_shard),
                    shards.read(trigram_shard),
                    read_skips(skip_shard),
                ],
                out=weights,
            )
            packets = pa.Table.from_batches(unit_batches)
            data = packets["data"].to_pylist()
            records = np.frombuffer(b"".join(data), self.rank_type).reshape(-1, 4)
            lengths = np.fromiter(map(len, data), np.int64) // records.strides[0]
            yield unit_id, weights, np.repeat(
                packets["chunk"].to_numpy(), lengths
            ), records[:, 0], records[:, 1:].T


def _assign_tiles_to_tasks(tiles: np.ndarray, stripes: int, cores: int) -> np.ndarray:
    """Assign work units to tasks by tile. Each task covers a roughly square region, so it touches few stripes."""
    n_units = max(len(tiles), 1)
    n_tasks = min(math.ceil(n_units / LOTS_PER_TASK / cores) * cores, n_units)
    prev_stripe, skip_stripe = np.divmod(tiles, stripes)
    order = np.lexsort(
        [prev_stripe, skip_stripe, prev_stripe // round(math.sqrt(n_units / n_tasks))]
    )
    return (np.argsort(order) * n_tasks // n_units).astype(np.int32)


def _changes(model: LanguageModel, plan: _WorkPlan, packets: DataFrame) -> DataFrame:
    """Train on ``packets`` and return the weight deltas per task and shard."""
    tree, shards = model.vocabulary.tree, model.shards

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = defaultdict(partial(ShardDelta, shards.shard_rows))
        softmax = HierarchicalSoftmax(tree, allocate_weights(shards.shard_rows))
        for unit_id, initial_weights, _, _, ngrams in plan.receive(batches, shards):
            softmax.weights[:], active_shards = initial_weights, plan.shards(unit_id)
            # Flush finished shards. Work units arrive in order, so only skip-gram shards can recur later.
            for shard in [
                shard
                for shard in pending
                if shard < plan.grid.first_skip and shard not in active_shards
            ]:
                yield pending.pop(shard).as_row(shard)
            softmax.learn(ngrams, np.random.default_rng(unit_id))
            for shard, delta in zip(
                active_shards,
                np.subtract(softmax.weights, initial_weights, out=softmax.weights),
            ):
                pending[shard].add(delta)
        yield from (shard_delta.as_row(shard) for shard, shard_delta in pending.items())

    return packets.mapInArrow(train_partition, DELTA_SCHEMA)


def _write_weight_deltas(
    model: LanguageModel, parts: list[DataFrame], weights_dir: str
) -> WeightShards:
    """Write the weight deltas of one training pass and return the updated shards.

    Shards shared between tiles are averaged once here and stored in the first table. Trigrams get one table per pass.
    """
    spark = parts[0].sparkSession
    grid = model.grid
    tables = model.shards.tables
    version = len(tables[1:])
    first_skip = grid.first_skip
    deltas_path = f"{weights_dir}/changes-{version}"
    averaged_path = f"{weights_dir}/shared-{version}"
    is_shared = ~col("shard").between(grid.stripes, first_skip - 1)
    for deltas in parts:
        deltas.withColumn("shared", is_shared).write.partitionBy(
            "shared", "shard"
        ).parquet(deltas_path, "append")
    if not exists(spark, f"{deltas_path}/shared=true"):
        return model.shards
    updated_shards = WeightShards(
        grid.shard_rows,
        (*tables[:1], qualified_uri(spark, f"{deltas_path}/shared=true")),
    )

    def average_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_ids(batches):
            yield ShardDelta(grid.shard_rows).add(updated_shards.read(shard)).as_row(
                shard
            )

    shared_ids = spark.range(2 * grid.stripes).selectExpr(
        f"id DIV {grid.stripes} * {first_skip} + id % {grid.stripes} id"
    )
    shared_ids.mapInArrow(average_shards, DELTA_SCHEMA).write.partitionBy(
        "shard"
    ).parquet(averaged_path)
    remove_folder(spark, f"{deltas_path}/shared=true")
    if version:
        remove_folder(spark, f"{weights_dir}/shared-{version - 1}")
    trigram_uri = qualified_uri(spark, f"{deltas_path}/shared=false")
    return WeightShards(
        grid.shard_rows, (qualified_uri(spark, averaged_path), *tables[1:], trigram_uri)
    )


def _iter_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
    return (row_id for batch in batches for row_id in batch["id"].to_pylist())


def _read_chunks(
    batches: Iterator[pa.RecordBatch], rank_type: np.dtype
) -> Iterator[tuple]:
    """Yield the row, text offsets and token ranks of each ranked chunk."""
    for chunk in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        offsets = lengths_to_offsets(chunk["n_tokens"][0].values.to_numpy())
        yield chunk, offsets, np.frombuffer(chunk["ranks"][0].as_buffer(), rank_type)


def _find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def _pack_runs(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialise each run of records as one binary value."""
    offsets = pa.array(np.append(starts, len(records)) * records.strides[0], pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)
