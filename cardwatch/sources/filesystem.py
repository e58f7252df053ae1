"""Lightweight metadata operations through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified_path(spark: SparkSession, location: str) -> str:
    """Return the location with its scheme and authority, so that it resolves the same way in every session."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the :func:`qualified_path` as a percent-encoded URI, as other libraries expect."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    filesystem, path = _resolve(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in filesystem.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    filesystem, path = _resolve(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file, or raise ``FileExistsError``."""
    filesystem, path = _resolve(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on uniquely named folders created by the current run."""
    filesystem, path = _resolve(spark, folder)
    filesystem.delete(path, True)
