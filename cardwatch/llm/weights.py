"""Store language model weights as Parquet tables in the shared work directory, partitioned by shard.

Spark writes the tables, and each task reads only the shards it needs. Distributing them with a join instead would
write a copy of a shard to disk for every task that uses it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import cloudpickle

from cardwatch.llm.maxent import WIDTH
from cardwatch.sources import folders
from cardwatch.sources.folders import open_folder

cloudpickle.register_pickle_by_value(folders)

DELTA_SCHEMA = "shard long, total binary, users binary"
# Block size in elements, small enough to stay in the CPU cache between operations.
_CACHED_CELLS = 2**15


class ShardDelta:
    """Accumulated weight deltas for one shard: their sum (``total``) and per-row nonzero update count (``users``)."""

    def __init__(self, shard_rows: int):
        self.total = np.zeros((shard_rows, WIDTH), np.float32)
        self.users = np.zeros((shard_rows, 1), np.float32)

    def add(self, delta: np.ndarray) -> ShardDelta:
        self.total += delta
        self.users += np.abs(delta) @ np.ones((WIDTH, 1), np.float32) > 0
        return self

    def as_row(self, shard: int) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "shard": [shard],
                "total": [_pack(self.total)],
                "users": [_pack(self.users)],
            }
        )


@dataclass(frozen=True)
class WeightShards:
    """Zero-initialized weight shards, to which each of ``tables`` (:data:`DELTA_SCHEMA`) adds its mean row deltas."""

    shard_rows: int
    tables: tuple[str, ...] = ()

    def read(self, shard: int) -> np.ndarray:
        """Return the shard's weights as float32 values that are exactly representable in float16."""
        weights = None
        for table_path in self.tables:
            delta = update_counts = None
            for row in _read_shard_rows(table_path, shard):
                delta = _accumulate(
                    delta, _unpack(row["total"], self.shard_rows, WIDTH)
                )
                update_counts = _accumulate(
                    update_counts, _unpack(row["users"], self.shard_rows, 1)
                )
            if delta is not None:
                if update_counts.max() > 1:
                    delta /= np.maximum(update_counts, 1)
                weights = _round_to_float16(_accumulate(weights, delta))
        return (
            np.zeros((self.shard_rows, WIDTH), np.float32)
            if weights is None
            else weights
        )


def _accumulate(acc: np.ndarray | None, values: np.ndarray) -> np.ndarray:
    return values if acc is None else np.add(acc, values, out=acc)


def _round_to_float16(values: np.ndarray) -> np.ndarray:
    """Round in place to the nearest float16 values, several times faster than a round-trip cast.

    Adding a number whose exponent is 13 higher discards the 13 mantissa bits that float16 lacks.
    """
    for start in range(0, values.size, _CACHED_CELLS):
        block = values.reshape(-1)[start : start + _CACHED_CELLS]
        exponents = np.maximum(
            block.view(np.int32) & 0x7F800000, np.float32(2**-14).view(np.int32)
        )
        rounding_bias = exponents.view(np.float32) * np.float32(1.5 * 2**13)
        block += rounding_bias
        block -= rounding_bias
    return values


def _read_shard_rows(table_path: str, shard: int) -> Iterator[dict]:
    filesystem, table_dir = open_folder(table_path)
    file_infos = filesystem.get_file_info(
        fs.FileSelector(f"{table_dir}/shard={shard}", allow_not_found=True)
    )
    if (
        not file_infos
        and filesystem.get_file_info(table_dir).type == fs.FileType.NotFound
    ):
        raise FileNotFoundError(table_path)
    for path in sorted(info.path for info in file_infos if info.extension == "parquet"):
        with filesystem.open_input_file(path) as stream:
            yield from parquet.ParquetFile(stream).read(use_threads=False).to_pylist()


def _pack(dense: np.ndarray) -> bytes:
    """Serialize an array as a nonzero bitmap, then the low bytes and the high bytes of its nonzero float16 values."""
    is_nonzero = dense != 0
    value_bytes = (
        dense.take(np.flatnonzero(is_nonzero)).astype(np.float16).view(np.uint8)
    )
    return np.concatenate(
        [np.packbits(is_nonzero), value_bytes[0::2], value_bytes[1::2]]
    ).tobytes()


def _unpack(packed: bytes, n_rows: int, width: int) -> np.ndarray:
    dense = np.zeros(n_rows * width, np.float32)
    bitmap, value_bytes = np.split(np.frombuffer(packed, np.uint8), [dense.size // 8])
    remaining = value_bytes.reshape(2, -1)
    for start in range(0, dense.size, _CACHED_CELLS):
        indices = np.flatnonzero(
            np.unpackbits(bitmap[start // 8 : (start + _CACHED_CELLS) // 8]).view(bool)
        )
        (low, high), remaining = (
            remaining[:, : len(indices)].astype(np.uint16),
            remaining[:, len(indices) :],
        )
        dense[start:][indices] = (high << 8 | low).view(np.float16).astype(np.float32)
    return dense.reshape(n_rows, width)
