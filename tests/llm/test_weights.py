import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet

from cardwatch.llm.maxent import WIDTH
from cardwatch.llm.weights import ShardDelta, WeightShards

NUM_ROWS = 2**16


def write_weight_shard(
    base_dir, num_contributors: int
) -> tuple[WeightShards, np.ndarray]:
    """Write two passes of random deltas of widely varying magnitude to one shard; return the shards and expected weights."""
    rng = np.random.default_rng(0)
    expected = np.zeros((NUM_ROWS, WIDTH), np.float16)
    table_uris = []
    for table_dir in (base_dir / "first", base_dir / "second"):
        (table_dir / "shard=0").mkdir(parents=True)
        scales = 10.0 ** rng.integers(
            -6, 2, (num_contributors, NUM_ROWS, 1)
        ) * rng.integers(0, 2, (num_contributors, NUM_ROWS, 1))
        deltas = (
            (rng.normal(size=(num_contributors, NUM_ROWS, WIDTH)) * scales)
            .astype(np.float16)
            .astype(np.float32)
        )
        for index, delta in enumerate(deltas):
            row = ShardDelta(NUM_ROWS).add(delta).as_row(0)
            parquet.write_table(
                pa.table(row).drop_columns("shard"),
                table_dir / "shard=0" / f"{index}.parquet",
            )
        update_counts = np.maximum(
            deltas.any(axis=2, keepdims=True).sum(axis=0, dtype=np.float32), 1
        )
        expected = (expected + deltas.sum(axis=0) / update_counts).astype(np.float16)
        table_uris.append(table_dir.as_uri())
    return WeightShards(NUM_ROWS, tuple(table_uris)), expected


@pytest.mark.parametrize("users", [1, 3])
def test_each_pass_adds_mean_delta_and_rounds_to_float16(tmp_path, users):
    shards, expected = write_weight_shard(tmp_path, users)
    assert np.array_equal(shards.read(0), expected)
    assert np.array_equal(shards.read(1), np.zeros_like(expected))


def test_shard_read_does_not_allocate_dense_index(tmp_path):
    shards, expected = write_weight_shard(tmp_path, 1)
    tracemalloc.start()
    try:
        shards.read(0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * expected.astype(np.float32).nbytes
