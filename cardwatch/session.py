"""Spark session configuration, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardwatch.sources.filesystem import remove_folder

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A nightly run or live batch generates more classes than the default cache holds, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each column's call site costs a dozen JVM calls per operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_STEPS = 8

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def build_session(
    app_name: str = "cardwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with adaptive skew join optimization enabled."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwatch-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/cardwatch/{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    This truncates the lineage. The result survives executor loss and has a known size, so later joins can
    use accurate statistics to decide whether to broadcast it.
    """
    folder = new_scratch_path(df.sparkSession, label)
    df.write.parquet(folder)
    _scratch_folders.get([]).append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Track the folders that :func:`materialize` creates within the block and delete them on exit."""
    folders: list[str] = []
    token = _scratch_folders.set(folders)
    try:
        yield folders
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            remove_folder(spark, folder)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    with scratch_tables(spark) as folders:
        result = materialize(build(), label)
        result_folder = folders.pop()
    _scratch_folders.get([]).append(result_folder)
    return result


def create_small_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small single-partition DataFrame, e.g. of model weights. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(1)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently, so that small jobs use the cores a large one leaves idle.

    Waits for all steps to finish before raising the first failure.
    """
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_STEPS) as pool:
        futures = [pool.submit(copy_context().run, step) for step in steps]
    return [future.result() for future in futures]
