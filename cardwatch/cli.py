"""Run the warehouse's jobs from a shell or a scheduler."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardwatch import schemas
from cardwatch.analytics import (
    activity,
    arrivals,
    audits,
    hits,
    holders,
    networks,
    sequences,
    sketches,
)
from cardwatch.learning import anomalies, reject_risk, segments
from cardwatch.plans import (
    dimensions,
    export,
    facts,
    incremental,
    nightly,
    preview,
    reports,
    staging,
    terminals,
)
from cardwatch.plans.compaction import TARGET_FILE_BYTES, compact_fact_days
from cardwatch.plans.corrections import reload_corrected_lines
from cardwatch.session import build_session
from cardwatch.sources.bank import open_source
from cardwatch.sources.inbox import Inbox
from cardwatch.sources.warehouse import Warehouse, open_tables
from cardwatch.streaming import activity as live_activity
from cardwatch.streaming import alerts
from cardwatch.streaming.dimensions import start_dimension_upsert
from cardwatch.streaming.intake import (
    STREAMED_TRANSACTIONS,
    start_transaction_ingestion,
)
from cardwatch.streaming.live import start_live_alerts
from cardwatch.streaming.runner import read_feed

_JOB_MODULES = (
    *(staging, dimensions, incremental, terminals, facts, reports, preview, export),
    *(activity, arrivals, audits, hits, holders, networks, sequences, sketches),
    *(anomalies, reject_risk, segments),
)

# Register every public function in these modules whose first two parameters are ``spark`` and ``path`` as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "path"]
}

_SIMPLE_STREAMS = {
    "amount_probing_alerts": alerts.start_amount_probing_alerts,
    "card_sessions": live_activity.start_card_sessions,
    "reject_retries": live_activity.start_reject_retries,
    "terminal_reject_windows": live_activity.start_terminal_reject_windows,
}
_STREAMS_WITH_DIMENSIONS = {
    "city_hop_alerts": alerts.start_city_hop_alerts,
    "document_alerts": alerts.start_document_alerts,
}
_UPSERTS = {
    f"{dimension.entity}_upsert": dimension for dimension in schemas.SOURCE_DIMENSIONS
}
_OTHER_STREAMS = ("transaction_intake", "distinct_transactions", "live_alerts")


def setup(spark: SparkSession, options: Namespace) -> None:
    """Create missing warehouse tables and initialize the load watermarks."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.start_from:
        warehouse.start_from(
            options.start_from,
            *schemas.FACTS_AND_DIMENSIONS,
            schemas.LOAD_WATERMARKS,
            copy=options.copy,
        )
    nightly.create_warehouse(warehouse)


def load_night(spark: SparkSession, options: Namespace) -> None:
    """Load the source tables and inbox files, and append the nightly fraud report."""
    inbox = Inbox(spark, options.inbox, options.archive, options.quarantine)
    warehouse = Warehouse(spark, options.warehouse)
    flags = {
        flag.name: options.incremental or getattr(options, flag.name)
        for flag in fields(nightly.NightMode)
    }
    source = open_source(spark, options.source)
    nightly.run_nightly(
        source, inbox, warehouse, options.run_date, nightly.NightMode(**flags)
    )


def load_corrections(spark: SparkSession, options: Namespace) -> None:
    """Load corrections for quarantined transaction lines and show line counts by status."""
    corrections_df = spark.read.parquet(options.corrections)
    reload_corrected_lines(corrections_df, Warehouse(spark, options.warehouse)).groupBy(
        "status"
    ).count().show()


def compact_days(spark: SparkSession, options: Namespace) -> None:
    """Compact the transaction fact table's daily partitions before the cutoff into fewer, larger files."""
    partitions_df = compact_fact_days(
        Warehouse(spark, options.warehouse), options.cutoff, options.target_bytes
    )
    partitions_df.where("compacted").orderBy("day").show()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files created by nightly appends."""
    nightly.compact_warehouse(Warehouse(spark, options.warehouse), options.max_folders)


def list_unused(spark: SparkSession, options: Namespace) -> None:
    """List directories used only by older versions or failed runs. Run this only while no job is writing."""
    for folder in Warehouse(spark, options.warehouse).unused_folders(
        options.keep_versions
    ):
        print(folder)


def run_job(spark: SparkSession, options: Namespace) -> None:
    """Run one batch job or analysis, and show or save its result."""
    job = JOBS[options.job]
    result_df = job(
        spark,
        options.tables,
        **{
            option.name: getattr(options, option.name)
            for option in _get_job_options(job)
        },
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run one streaming job, resuming from its last checkpoint."""
    _start_stream(spark, options).awaitTermination()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cardwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if action is not run_job:
            subparser.add_argument(
                "--warehouse", required=True, help="the warehouse's folder"
            )
        return subparser

    setup_parser = add_command("setup", setup)
    setup_parser.add_argument(
        "--start-from",
        help="a folder of Parquet extracts with existing facts, dimensions and marks",
    )
    setup_parser.add_argument(
        "--copy",
        action="store_true",
        help="copy those extracts instead of reading them in place",
    )

    nightly_parser = add_command("nightly", load_night)
    nightly_parser.add_argument(
        "--source", required=True, help="a JDBC URL, or a folder of Parquet extracts"
    )
    nightly_parser.add_argument(
        "--inbox", required=True, help="the folder of dropped files"
    )
    nightly_parser.add_argument("--run-date", required=True, type=date.fromisoformat)
    nightly_parser.add_argument(
        "--archive", help="where loaded files go (default: <inbox>/_archive)"
    )
    nightly_parser.add_argument(
        "--quarantine", help="where unusable files go (default: <inbox>/_quarantine)"
    )
    mode_group = nightly_parser.add_argument_group("modes", nightly.NightMode.__doc__)
    mode_group.add_argument(
        "--incremental", action="store_true", help="all of the following"
    )
    for flag in fields(nightly.NightMode):
        mode_group.add_argument(f"--{flag.name.replace('_', '-')}", action="store_true")

    correct_parser = add_command("correct", load_corrections)
    correct_parser.add_argument(
        "--corrections", required=True, help="a Parquet table of corrected lines"
    )

    compact_days_parser = add_command("compact-days", compact_days)
    compact_days_parser.add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="the first day to leave alone",
    )
    compact_days_parser.add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )

    compact_parser = add_command("compact", compact)
    compact_parser.add_argument(
        "--max-folders",
        type=int,
        default=8,
        help="leave days with no more folders than this",
    )

    unused_parser = add_command("unused", list_unused)
    unused_parser.add_argument(
        "--keep-versions",
        type=int,
        default=30,
        help="how many versions must stay readable",
    )

    job_subparsers = add_command("run", run_job).add_subparsers(
        required=True, dest="job", metavar="job"
    )
    for name, job in JOBS.items():
        _add_job_arguments(
            job_subparsers.add_parser(
                name, help=job.__doc__.splitlines()[0], description=job.__doc__
            ),
            job,
        )

    stream_parser = add_command("stream", run_stream)
    stream_parser.add_argument(
        "job",
        choices=[
            *_OTHER_STREAMS,
            *_STREAMS_WITH_DIMENSIONS,
            *_SIMPLE_STREAMS,
            *_UPSERTS,
        ],
    )
    stream_parser.add_argument(
        "--feed",
        required=True,
        help="the watched folder; for live_alerts, one subfolder per table",
    )
    stream_parser.add_argument(
        "--tables", help="where alerts find their dimensions (default: the warehouse)"
    )
    stream_parser.add_argument(
        "--every",
        help="an interval such as '1 minute' (default: take what is there and end)",
    )
    stream_parser.add_argument(
        "--into-facts",
        action="store_true",
        help="let transaction_intake add to fact_transactions",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardwatch").setLevel(logging.INFO)
    options.action(build_session(), options)


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_arguments(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    """Add an option per extra job parameter, inferring its type from the default. Dates and secrets are required."""
    parser.add_argument(
        "--tables",
        required=True,
        help="the input: a warehouse, or a folder of Parquet extracts",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show its first rows)",
    )
    for option in _get_job_options(job):
        if option.name == "secret":
            parser.add_argument(
                "--secret-file",
                dest="secret",
                type=_first_line,
                required=True,
                metavar="FILE",
            )
            continue
        is_multi_value = isinstance(option.default, tuple)
        sample_value = option.default[0] if is_multi_value else option.default
        is_date = isinstance(sample_value, date)
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=(
                date.fromisoformat
                if is_date
                else str if sample_value is None else type(sample_value)
            ),
            nargs="*" if is_multi_value else None,
            default=option.default,
            required=is_date,
        )


def _first_line(file: str) -> str:
    return Path(file).read_text().splitlines()[0]


def _start_stream(spark: SparkSession, options: Namespace) -> StreamingQuery:
    job = options.job
    warehouse = Warehouse(spark, options.warehouse)
    trigger_interval = options.every
    if job == "transaction_intake":
        target_table = (
            schemas.FACT_TRANSACTIONS if options.into_facts else STREAMED_TRANSACTIONS
        )
        return start_transaction_ingestion(
            options.feed, warehouse, trigger_interval, target_table
        )
    if job == "live_alerts":
        tables = schemas.FACTS_AND_DIMENSIONS
        feeds = {
            table: read_feed(spark, f"{options.feed}/{table.name}", table)
            for table in tables
        }
        return start_live_alerts(feeds, warehouse, trigger_interval)
    if dimension := _UPSERTS.get(job):
        return start_dimension_upsert(
            read_feed(spark, options.feed, dimension.source),
            dimension,
            warehouse,
            trigger_interval,
        )

    stream_df = read_feed(spark, options.feed, schemas.FACT_TRANSACTIONS)
    if job == "distinct_transactions":
        return live_activity.start_distinct_transactions(
            stream_df, f"{warehouse.root}/{job}", trigger_interval
        )
    if start_query := _STREAMS_WITH_DIMENSIONS.get(job):
        return start_query(
            stream_df,
            open_tables(spark, options.tables or warehouse.root),
            warehouse,
            trigger_interval,
        )
    return _SIMPLE_STREAMS[job](stream_df, warehouse, trigger_interval)
