"""List, read and move landing files inside Python tasks, using Arrow file systems.

This module is pickled by value and sent to tasks, so it imports nothing else from the package.
"""

from __future__ import annotations

import io
import itertools
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs

LISTING_SCHEMA = "file_name string, size bigint, modified_ns bigint"
CONTENTS_SCHEMA = "file_name string, content binary"
MOVE_RESULT_SCHEMA = "moved bigint"
BATCH_BYTES = 4 << 20
BATCH_FILES = 10_000

Batches = Iterator[pa.RecordBatch]
BatchProcessor = Callable[[str, Batches], Batches]


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def list_files(uri: str, _: Batches) -> Batches:
    """List files non-recursively as :data:`LISTING_SCHEMA` batches, including empty and hidden files that Spark skips."""
    filesystem, folder = open_folder(uri)
    entries = (
        {"file_name": info.base_name, "size": info.size, "modified_ns": info.mtime_ns}
        for info in filesystem.get_file_info(fs.FileSelector(folder))
        if info.is_file
    )
    while chunk := list(itertools.islice(entries, BATCH_FILES)):
        yield pa.RecordBatch.from_pylist(chunk)


def read_files(uri: str, listed: Batches) -> Iterator[dict]:
    """Yield each listed row with its file's ``content``, reading lazily, one file at a time."""
    for batch in listed:
        for row, (_, stream) in zip(
            batch.to_pylist(), _open_files(uri, [batch]), strict=True
        ):
            yield {**row, "content": stream.read()}


def read_lines(uri: str, listed: Batches) -> Batches:
    """Read the listed files into :data:`CONTENTS_SCHEMA` batches, one row per line."""
    for name, stream in _open_files(uri, listed):
        reader = io.BufferedReader(stream)
        while lines := [
            line.removesuffix(b"\n") for line in reader.readlines(BATCH_BYTES)
        ]:
            yield pa.record_batch({"file_name": [name] * len(lines), "content": lines})


def move_files(origin_uri: str, moves: Batches) -> Batches:
    """Move each ``file_name`` to ``new_name`` under ``target_uri``, yielding counts as :data:`MOVE_RESULT_SCHEMA` batches.

    Files that are missing, or were replaced since ``modified_ns``, are skipped, so task retries are idempotent.
    If the target name already exists, a numeric suffix is added; nothing is overwritten.
    """
    filesystem, source_dir = open_folder(origin_uri)
    for batch in moves:
        target_dirs = {
            uri: open_folder(uri)[1] for uri in batch["target_uri"].unique().to_pylist()
        }
        for target_dir in target_dirs.values():
            filesystem.create_dir(target_dir)
        moved_count = 0
        for move in batch.to_pylist():
            info = filesystem.get_file_info(f"{source_dir}/{move['file_name']}")
            if info.is_file and info.mtime_ns == move["modified_ns"]:
                filesystem.move(
                    info.path,
                    _find_unused_path(
                        filesystem,
                        f"{target_dirs[move['target_uri']]}/{move['new_name']}",
                    ),
                )
                moved_count += 1
        yield pa.record_batch({"moved": [moved_count]})


def _open_files(uri: str, listed: Batches) -> Iterator[tuple[str, pa.NativeFile]]:
    filesystem, folder = open_folder(uri)
    for name in itertools.chain.from_iterable(
        batch["file_name"].to_pylist() for batch in listed
    ):
        with filesystem.open_input_stream(
            f"{folder}/{name}", compression=None
        ) as stream:
            yield name, stream


def _find_unused_path(files: fs.FileSystem, base_path: str) -> str:
    candidates = itertools.chain(
        [base_path], (f"{base_path}.{suffix}" for suffix in itertools.count(1))
    )
    return next(
        path
        for path in candidates
        if files.get_file_info(path).type == fs.FileType.NotFound
    )
