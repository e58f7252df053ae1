"""The landing directory for branch files. Files must arrive atomically, through a rename or an upload.

Files are read by name from a listing, never by scanning the directory. This ensures that exactly the listed files
are read and that a missing file fails the job.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, when

from cardwatch.session import materialize
from cardwatch.sources import folders
from cardwatch.sources.feeds import ARCHIVED, IGNORED, TRANSACTION_FILES
from cardwatch.sources.filesystem import qualified_uri
from cardwatch.sources.tables import ValidationResult
from cardwatch.sources.transaction_lines import parse_lines, split_parsed

cloudpickle.register_pickle_by_value(folders)

# A file redelivered under the same name counts as a new file.
FILE_IDENTITY = ["file_name", "size", "modified_ns"]

# Spark percent-encodes scanned file names but leaves plus signs unescaped.
SCANNED_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"

# Suffix that Hadoop tools add to a file while its upload is in progress.
_INCOMPLETE_UPLOAD_SUFFIX = "._COPYING_"

# Names that Spark's reader treats literally. Others may be interpreted as a glob, URI scheme or compression format.
_GLOB_SAFE_NAME = re.compile(r"[^:\\{}\[\]*?]+\.txt")


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to rows derived from :meth:`Inbox.scan_lines`, keeping large files split across tasks.

    A line number is the position within a block plus the line count of the file's preceding blocks. Positions are
    materialized first because a second scan may split the files differently.
    """
    positioned_df = materialize(
        lines_df.withColumn("position", monotonically_increasing_id()), "lines"
    )
    offsets_df = (
        positioned_df.groupBy("file_name", "block")
        .agg(expr("count(*) AS lines"), expr("max(position) AS last"))
        .selectExpr(
            "file_name",
            "block",
            "sum(lines) OVER (PARTITION BY file_name ORDER BY block) - last AS shift",
        )
    )
    # Materialize the offsets so Spark knows their size and can broadcast them before shuffling any lines.
    joined_df = positioned_df.join(
        materialize(offsets_df, "line-shifts"), ["file_name", "block"]
    )
    return joined_df.selectExpr(
        "file_name",
        "position + shift AS line_no",
        *lines_df.drop("file_name", "block").columns,
    )


class Inbox:
    """An inbox and its archive and quarantine directories, all on the same file system.

    By default, the archive and quarantine are subdirectories of the inbox, named so that Spark scans skip them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: str | None = None,
        quarantine: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.archive = archive or f"{folder}/_archive"
        self.quarantine = quarantine or f"{folder}/_quarantine"

    def listing(self) -> DataFrame:
        """Return a snapshot of the current files' :data:`FILE_IDENTITY` columns. Later arrivals are never included."""
        list_files = partial(folders.list_files, self._uri(self.folder))
        files_df = self.spark.range(1, numPartitions=1).mapInArrow(
            list_files, folders.LISTING_SCHEMA
        )
        return materialize(
            files_df.where(f"NOT endswith(file_name, '{_INCOMPLETE_UPLOAD_SUFFIX}')"),
            "listing",
        )

    def transactions(self, files_df: DataFrame) -> ValidationResult:
        """Validate the transaction files listed in ``files_df``, reading and parsing each line once."""
        parsed_df = parse_lines(
            self.scan_lines(files_df.where(TRANSACTION_FILES.owns_file))
        )
        return split_parsed(
            with_line_numbers(
                parsed_df.withColumn("line", expr("if(reason IS NULL, NULL, line)"))
            )
        )

    def scan_lines(self, files_df: DataFrame) -> DataFrame:
        """Read each ``line`` of the listed files along with ``block``, the start offset of its input split."""
        # Spark already needs every file name on the driver to plan a scan, so collecting them adds no scaling limit.
        names = [name for (name,) in files_df.select("file_name").collect()]
        paths = [
            f"{self.folder}/{name}" for name in names if _GLOB_SAFE_NAME.fullmatch(name)
        ]
        reader = self.spark.read.schema("value string").options(
            ignoreMissingFiles=False, ignoreCorruptFiles=False
        )
        lines_df = reader.text(paths, lineSep="\n").selectExpr(
            SCANNED_FILE_NAME, "_metadata.file_block_start", "value"
        )
        if unsafe_names := [
            name for name in names if not _GLOB_SAFE_NAME.fullmatch(name)
        ]:
            fallback_df = self._in_tasks(
                files_df.where(col("file_name").isin(unsafe_names)),
                folders.read_lines,
                folders.CONTENTS_SCHEMA,
            )
            lines_df = lines_df.union(
                fallback_df.selectExpr("file_name", "0L", "string(content)")
            )
        line_expr = (
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
        )
        return lines_df.selectExpr("file_name", "file_block_start AS block", line_expr)

    def file_reader(self) -> Callable[[folders.Batches], Iterator[dict]]:
        """Return a function that yields a task's listed files one at a time, each with its ``content``."""
        return partial(folders.read_files, self._uri(self.folder))

    def spread(self, files_df: DataFrame) -> DataFrame:
        """Repartition the file listing across all cores."""
        return files_df.repartition(
            self.spark.sparkContext.defaultParallelism, "file_name"
        )

    def file_away(self, files_df: DataFrame) -> int:
        """Archive or quarantine the listed files by ``status`` on the executors, and return the number moved."""
        is_archived = expr(f"status = '{ARCHIVED}'")
        moves_df = files_df.where(f"status <> '{IGNORED}'").select(
            "file_name",
            "modified_ns",
            when(is_archived, self._uri(self.archive))
            .otherwise(self._uri(self.quarantine))
            .alias("target_uri"),
            when(is_archived, col("archive_name"))
            .otherwise(col("file_name"))
            .alias("new_name"),
        )
        return (
            self._in_tasks(moves_df, folders.move_files, folders.MOVE_RESULT_SCHEMA)
            .agg(F.sum("moved"))
            .first()[0]
            or 0
        )

    def _in_tasks(
        self, files_df: DataFrame, process_batches: folders.BatchProcessor, schema: str
    ) -> DataFrame:
        return self.spread(files_df).mapInArrow(
            partial(process_batches, self._uri(self.folder)), schema
        )

    def _uri(self, folder: str) -> str:
        return qualified_uri(self.spark, folder)
