"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and nothing is overwritten or deleted::

    <root>/<table>/write=<id>[/day=<date>]/*.parquet
    <root>/_versions/<number>.json

Each version file is a manifest of the folders in each table. Readers use the latest manifest, so a job's
writes are invisible until it publishes, and a job that fails partway needs no rollback.

Small updates use merge-on-read: new rows are appended to the table and old rows to its ``withdrawals``.
Readers subtract these deleted rows until :meth:`Draft.settle` rewrites the files without them.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod, xxhash64

from cardwatch.operators.joins import skew_join
from cardwatch.schemas import DATE, Table
from cardwatch.session import materialize, new_scratch_path
from cardwatch.sources import filesystem
from cardwatch.sources.tables import ParquetExtracts, Period, Tables, filter_by_periods

# Schema of Spark's binaryFile data source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

RowFilter = Callable[[DataFrame], DataFrame]

_VERSIONS = "_versions"
_WRITTEN, _MERGED = "write=", "write=merged-"


class ConcurrentPublishError(RuntimeError):
    """Raised when another job published first. None of this job's writes are visible, so it is safe to retry."""


def _parse_period(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _version_file(root: str, version: int) -> str:
    return f"{root}/{_VERSIONS}/{version:010d}.json"


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Find the latest version by exponential search.

    Versions are consecutive from 1, so a few probes suffice even after many streaming commits.
    """
    latest_version, step = 0, 1
    while step:
        if filesystem.exists(spark, _version_file(root, latest_version + step)):
            latest_version = latest_version + step
            step = step * 2
        else:
            step //= 2
    return latest_version


class Snapshot(Tables):
    """The warehouse tables at a specific version.

    ``progress`` holds job checkpoints, and ``pins`` holds the older versions that jobs still need.
    """

    def __init__(self, spark: SparkSession, root: str, version: int):
        super().__init__(spark)
        self.root, self.version = root, version
        manifest = (
            json.loads(filesystem.read_text(spark, _version_file(root, version)))
            if version
            else {}
        )
        self.progress: dict[str, int | str] = manifest.get("progress", {})
        self.pins: dict[str, int] = manifest.get("pins", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def read(self, table: Table) -> DataFrame:
        return self._read(table).drop("_period")

    def read_periods(self, table: Table, periods: Collection[Period]) -> DataFrame:
        return self._read(table, periods).drop("_period")

    def read_with_period(
        self, table: Table, period_col: str, periods: Collection[Period] | None = None
    ) -> DataFrame:
        """Read the table, adding each row's day or week partition value as ``period_col``."""
        return self._read(table, periods).withColumnRenamed("_period", period_col)

    def read_part(
        self,
        table: Table,
        row_filter: RowFilter,
        periods: Collection[Period] | None = None,
    ) -> DataFrame:
        """Read the rows matching ``row_filter``. Only these are shuffled if there are deletes to apply."""
        return self._read(
            table, periods, lambda df: row_filter(df).selectExpr(*df.columns)
        ).drop("_period")

    def read_keys(
        self,
        table: Table,
        keys_df: DataFrame,
        periods: Collection[Period] | None = None,
    ) -> DataFrame:
        """Semi-join the table on all columns of ``keys_df``. The table is not shuffled if the key set is small."""
        lookup_df = materialize(keys_df.distinct(), "keys")
        return self.read_part(
            table,
            lambda df: skew_join(df, lookup_df, lookup_df.columns, "left_semi"),
            periods,
        )

    def read_since(self, table: Table, base_snapshot: Snapshot) -> DataFrame:
        """Read the files written since ``base_snapshot``, including both new and rewritten rows."""
        return self._scan(
            table, sorted({*self.folders(table)} - {*base_snapshot.folders(table)})
        ).drop("_period")

    def files(self, table: Table) -> DataFrame:
        """Return the day or week and the ``length`` of each file written for a time-partitioned table."""
        base_path = f"{self.root}/{table.name}"
        if not (folders := [f"{base_path}/{folder}" for folder in self.folders(table)]):
            return self.spark.range(0).selectExpr(
                f"date(NULL) AS {table.period}", "id AS length"
            )
        reader = self.spark.read.format("binaryFile").schema(
            f"{BINARY_FILE_SCHEMA}, write string, {table.period} date"
        )
        return (
            reader.option("basePath", base_path)
            .load(folders)
            .select(table.period, "length")
        )

    def folders(
        self, table: Table, periods: Collection[Period] | None = None
    ) -> list[str]:
        """List the table's data folders relative to its base path, optionally restricted to ``periods``."""
        requested = None if periods is None else set(map(str, periods))
        return [
            folder
            for folder in self._entry(table)["folders"]
            if requested is None or _parse_period(folder) in requested
        ]

    def folders_per_period(self, table: Table) -> Counter[str]:
        return Counter(map(_parse_period, self.folders(table)))

    def scattered_periods(self, table: Table) -> list[str]:
        """Return the partitions that are not compacted into a single folder."""
        compacted = {
            _parse_period(folder)
            for folder in self.folders(table)
            if folder.startswith(_MERGED)
        }
        return [
            period
            for period, count in self.folders_per_period(table).items()
            if count > 1 or period not in compacted
        ]

    def writes(self) -> set[str]:
        """Return the ``<table>/write=<id>[/day=<date>]`` folders referenced by this version."""
        return {
            f"{name}/{folder}"
            for name, entry in self._tables.items()
            for folder in entry["folders"]
        }

    def _entry(self, table: Table) -> dict:
        if not self.has(table):
            raise LookupError(
                f"The warehouse at {self.root} has no table {table.name}."
            )
        entry = self._tables[table.name]
        if not table.can_read(entry["schema"]):
            raise ValueError(
                f"{table.name} is stored as ({entry['schema']}) but declared as ({table.ddl})."
            )
        return entry

    def _read(
        self,
        table: Table,
        periods: Collection[Period] | None = None,
        row_filter: RowFilter | None = None,
    ) -> DataFrame:
        def read_filtered(source: Table) -> DataFrame:
            return (
                row_filter(self._stored(source, periods))
                if row_filter
                else self._stored(source, periods)
            )

        if self.has(table.withdrawals) and self.folders(table.withdrawals, periods):
            return read_filtered(table).exceptAll(read_filtered(table.withdrawals))
        return read_filtered(table)

    def _stored(self, table: Table, periods: Collection[Period] | None) -> DataFrame:
        df = self._scan(table, self.folders(table, periods))
        if location := self._entry(table).get("adopted"):
            external_df = self.spark.read.schema(table.ddl).parquet(location)
            external_df = (
                external_df
                if periods is None
                else filter_by_periods(external_df, table, periods)
            )
            df = df.union(
                external_df.selectExpr(
                    "*", table.period_start() if table.time_column else "NULL"
                )
            )
        return df

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given table folders, adding the partition value as ``_period``."""
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in {**table.types, "_period": DATE}.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        base_path = f"{self.root}/{table.name}"
        is_partitioned = bool(_parse_period(folders[0]))
        schema = f"{table.ddl}, write string" + (
            f", {table.period} date" if is_partitioned else ""
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*[f"{base_path}/{f}" for f in folders])
        )
        return df.selectExpr(
            *table.columns,
            f"{table.period if is_partitioned else 'date(NULL)'} AS _period",
        )


class Draft(Snapshot):
    """The uncommitted next version. It reads its own writes and accepts writes from multiple threads."""

    def __init__(self, spark: SparkSession, root: str, version: int):
        super().__init__(spark, root, version)
        self._lock = threading.Lock()

    def pin_next(self, name: str) -> None:
        """Set the named pin to the version this draft will publish."""
        self.pins[name] = self.version + 1

    def pinned(self, name: str) -> Snapshot:
        """Return the snapshot pinned as ``name``, pinning the current version on first use. Its files are retained."""
        return Snapshot(self.spark, self.root, self.pins.setdefault(name, self.version))

    def create(self, *tables: Table) -> None:
        """Create empty tables if they don't already exist."""
        for table in tables:
            self._relist(table, [])

    def adopt(self, table: Table, location: str) -> None:
        """Register external Parquet files as the table's data without copying them. They are never modified."""
        if not filesystem.exists(self.spark, location):
            raise FileNotFoundError(location)
        location = filesystem.qualified_path(self.spark, location)
        self._tables[table.name] = {
            "schema": table.ddl,
            "folders": [],
            "adopted": location,
        }

    def append(
        self,
        table: Table,
        df: DataFrame,
        period: Period | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Append ``df`` and return the written rows. If ``period`` is given, all rows go to that partition.

        Disable ``rebalance`` to avoid a shuffle when rows are already evenly distributed and span few periods.
        """
        new_folders = self._write(table, df, period, rebalance=rebalance)
        self._relist(table, new_folders)
        return self._scan(table, new_folders).drop("_period")

    def append_new(self, table: Table, df: DataFrame) -> None:
        """Append only rows that are not already in the table, making reruns idempotent."""
        self.create(table)
        existing_df = self.read(table).selectExpr("struct(*) AS row")
        self.append(
            table,
            table.conform(df)
            .selectExpr("*", "struct(*) AS row")
            .join(existing_df, "row", "left_anti"),
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self._tables[table.name] = {
            "schema": table.ddl,
            "folders": self._write(table, df),
        }
        self._tables.pop(table.withdrawals.name, None)
        return self.read(table)

    def replace_periods(
        self, table: Table, df: DataFrame, periods: Collection[Period]
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the files of other partitions untouched."""
        old_folders = self._give_up(table, periods)
        self._relist(table, self._write(table, df), old_folders)

    def replace_period(self, table: Table, df: DataFrame, period: Period) -> None:
        """Overwrite a single partition with all rows of ``df``."""
        old_folders = self._give_up(table, [period])
        self._relist(table, self._write(table, df, period), old_folders)

    def compact(self, table: Table, max_folders: int = 1) -> None:
        """Compact partitions with more than ``max_folders`` appended folders. No row is compacted twice."""
        uncompacted = [
            folder for folder in self.folders(table) if not folder.startswith(_MERGED)
        ]
        folder_counts = Counter(map(_parse_period, uncompacted))
        if to_compact := [
            folder
            for folder in uncompacted
            if folder_counts[_parse_period(folder)] > max_folders
        ]:
            self._relist(
                table,
                self._write(table, self._scan(table, to_compact), prefix=_MERGED),
                to_compact,
            )

    def settle(self, table: Table, max_folders: int = 0) -> None:
        """Purge deleted rows by rewriting partitions with more than ``max_folders`` folders in ``withdrawals``."""
        delete_folder_counts = (
            self.folders_per_period(table.withdrawals)
            if self.has(table.withdrawals)
            else {}
        )
        periods_to_rewrite = [
            period
            for period, count in delete_folder_counts.items()
            if count > max_folders
        ]
        if periods_to_rewrite and table.time_column:
            self.replace_periods(
                table, self.read_periods(table, periods_to_rewrite), periods_to_rewrite
            )
        elif periods_to_rewrite:
            self.replace(table, self.read(table))

    def merge_files(self, table: Table, file_counts: Mapping[str, int]) -> None:
        """Compact each partition in ``file_counts`` into one folder with at most the given number of files."""
        df = self._read(table, file_counts)
        period_col = table.period
        map_entries = ", ".join(
            f"DATE '{period}', {count}" for period, count in file_counts.items()
        )
        bucket = pmod(xxhash64(*table.columns), expr(f"map({map_entries})[_period]"))
        output_df = df.repartition(
            sum(file_counts.values()), "_period", bucket
        ).withColumnRenamed("_period", period_col)
        old_folders = self._give_up(table, file_counts)
        self._relist(
            table,
            self._write_periods(table, output_df, _MERGED + uuid.uuid4().hex),
            old_folders,
        )

    def publish(self) -> None:
        """Atomically commit the draft, making all its changes visible to readers."""
        version = self.version + 1
        manifest = json.dumps(
            {"progress": self.progress, "pins": self.pins, "tables": self._tables},
            indent=1,
        )
        try:
            filesystem.create_text(
                self.spark, _version_file(self.root, version), manifest
            )
        except FileExistsError as exc:
            raise ConcurrentPublishError(
                f"Version {version} of {self.root} is already published."
            ) from exc
        self.version = version

    def _give_up(self, table: Table, periods: Collection[Period]) -> list[str]:
        """Return the folders of partitions about to be overwritten, immediately dropping their ``withdrawals``."""
        self.create(table)
        if "adopted" in self._entry(table):
            raise ValueError(
                f"{table.name} has adopted files, whose rows can only be replaced all at once."
            )
        if self.has(table.withdrawals):
            self._relist(
                table.withdrawals, [], self.folders(table.withdrawals, periods)
            )
        return self.folders(table, periods)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        period: Period | None = None,
        prefix: str = _WRITTEN,
        rebalance: bool = True,
    ) -> list[str]:
        df, period_col = table.conform(df), table.period
        folder = (
            prefix + uuid.uuid4().hex + (f"/{period_col}={period}" if period else "")
        )
        location = f"{self.root}/{table.name}/{folder}"
        if period or not table.time_column:
            df.write.parquet(location)
            return [folder]
        if rebalance:
            # Rebalancing splits skewed days across tasks and coalesces small ones into few files.
            df = (
                df.selectExpr("*", f"date({table.time_column}) AS _day")
                .hint("rebalance", "_day")
                .drop("_day")
            )
        return self._write_periods(
            table, df.selectExpr("*", f"{table.period_start()} AS {period_col}"), folder
        )

    def _write_periods(self, table: Table, df: DataFrame, folder: str) -> list[str]:
        location = f"{self.root}/{table.name}/{folder}"
        period_col = table.period
        df.write.partitionBy(period_col).parquet(location)
        return [
            f"{folder}/{name}"
            for name in filesystem.list_names(self.spark, location)
            if name.startswith(period_col)
        ]

    def _relist(
        self, table: Table, added: Sequence[str], removed: Collection[str] = ()
    ) -> None:
        with self._lock:
            entry = self._tables.setdefault(
                table.name, {"schema": table.ddl, "folders": []}
            )
            entry.update(
                folders=sorted({*self.folders(table), *added} - {*removed}),
                schema=table.ddl,
            )


class Warehouse:
    """The warehouse at ``root``, or a new one in the shared scratch directory if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")

    def current(self) -> Snapshot:
        """Return the latest published snapshot, which is unaffected by later commits."""
        return self.as_of(_find_latest_version(self.spark, self.root))

    def as_of(self, version: int) -> Snapshot:
        return Snapshot(self.spark, self.root, version)

    def read(self, table: Table) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def update(self, base_snapshot: Snapshot | None = None) -> Iterator[Draft]:
        """Yield a draft, then publish it if the block succeeds and nothing was published since ``base_snapshot``."""
        draft = Draft(
            self.spark,
            self.root,
            (
                base_snapshot.version
                if base_snapshot
                else _find_latest_version(self.spark, self.root)
            ),
        )
        yield draft
        draft.publish()

    def apart_from(self, path: str) -> Warehouse:
        """Validate that the warehouse root is neither ``path`` nor inside it, and return this warehouse."""
        root_path, other_path = (
            filesystem.qualified_path(self.spark, location) + "/"
            for location in (self.root, path)
        )
        if root_path.startswith(other_path):
            raise ValueError(f"{self.root} must lie outside {path}.")
        return self

    def missing(self, *tables: Table) -> list[Table]:
        """Return the given tables that don't yet exist in the warehouse."""
        snapshot = self.current()
        return [table for table in tables if not snapshot.has(table)]

    def create(self, *tables: Table) -> None:
        """Create and publish empty tables if they don't already exist."""
        if missing := self.missing(*tables):
            with self.update() as draft:
                draft.create(*missing)

    def start_from(self, folder: str, *tables: Table, copy: bool = False) -> Warehouse:
        """Bootstrap missing tables from another warehouse or extracts. Extracts are copied only if ``copy`` is set."""
        if missing := self.missing(*tables):
            source = open_tables(self.spark, folder)
            with self.update() as draft:
                for table in missing:
                    if isinstance(source, ParquetExtracts) and not copy:
                        draft.adopt(table, source.location(table))
                    else:
                        draft.replace(table, source.read(table))
        return self

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List folders not referenced by any retained or pinned version. This includes in-progress writes."""
        latest_version = _find_latest_version(self.spark, self.root)
        if not latest_version or keep_versions < 1:
            raise ValueError(
                f"{self.root} must be a warehouse, and at least one version must be kept."
            )
        retained_snapshots = [
            self.as_of(version)
            for version in range(latest_version, 0, -1)[:keep_versions]
        ]
        retained_snapshots += [
            self.as_of(version) for version in set(retained_snapshots[0].pins.values())
        ]
        write_folders = {
            f"{table}/{folder}"
            for table in filesystem.list_names(self.spark, self.root)
            if not table.startswith("_")
            for folder in filesystem.list_names(self.spark, f"{self.root}/{table}")
            if folder.startswith(_WRITTEN)
        }
        referenced = set().union(
            *[snapshot.writes() for snapshot in retained_snapshots]
        )
        referenced_parents = write_folders & {
            folder.rpartition("/")[0] for folder in referenced
        }
        partitions = {
            f"{folder}/{name}"
            for folder in referenced_parents
            for name in filesystem.list_names(self.spark, f"{self.root}/{folder}")
            if "=" in name
        }
        return [
            f"{self.root}/{folder}"
            for folder in sorted(
                (write_folders - referenced_parents | partitions) - referenced
            )
        ]


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open the tables at ``path``, which is either a warehouse or a folder of Parquet extracts."""
    snapshot = Warehouse(spark, path).current()
    return snapshot if snapshot.version else ParquetExtracts(spark, path)
