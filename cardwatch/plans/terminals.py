"""Jobs that process daily terminal snapshots in date order. The files for one date together form a full snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, struct

from cardwatch.operators.merge import merge_dimension
from cardwatch.schemas import DATE, DIM_TERMINALS, TERMINALS, TEXT, Table
from cardwatch.sources.drops import open_landing_source
from cardwatch.sources.warehouse import Warehouse, open_tables

TERMINAL_HISTORY = Table(
    "terminal_history",
    {
        "terminal_id": TEXT,
        "valid_from": DATE,
        "valid_until": DATE,
        **dict.fromkeys(TERMINALS.tracked, TEXT),
    },
)
_REPLAY_PROGRESS_KEY = "terminal lists replayed through"


def get_snapshot_dates(snapshots_df: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order. With at most one row per day, they are safe to collect."""
    return sorted(
        snapshot_date
        for (snapshot_date,) in snapshots_df.select("update_dt").distinct().collect()
    )


def replay_snapshots(warehouse: Warehouse, snapshots_df: DataFrame) -> None:
    """Merge each snapshot as a nightly run would, committing after each one and skipping dates already applied."""
    last_applied_date = warehouse.current().progress.get(_REPLAY_PROGRESS_KEY, "")
    for snapshot_date in get_snapshot_dates(snapshots_df):
        if snapshot_date.isoformat() > last_applied_date:
            with warehouse.update() as draft:
                daily_df = snapshots_df.where(f"update_dt = DATE '{snapshot_date}'")
                draft.replace(
                    DIM_TERMINALS,
                    merge_dimension(
                        draft.terminals, daily_df, TERMINALS, delete_missing=True
                    ),
                )
                draft.progress[_REPLAY_PROGRESS_KEY] = snapshot_date.isoformat()


def replay_terminal_snapshots(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Backfill the terminal dimension one snapshot at a time, producing the same result as nightly runs.

    Unlike a single merge of all snapshots, this deletes a terminal that is missing for a day and reinserts it as
    new when it reappears. Returns the dimension.
    """
    target = Warehouse(spark, warehouse).start_from(path, DIM_TERMINALS)
    replay_snapshots(
        target, open_landing_source(open_tables(spark, path), inbox).terminals().valid
    )
    return target.read(DIM_TERMINALS)


def build_validity_periods(snapshots_df: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots in which a terminal has the same attributes into one SCD Type 2 row.

    ``valid_until`` is the first snapshot date after the period, or null if the period includes the latest snapshot.
    """
    terminals_df = snapshots_df.where("terminal_id IS NOT NULL")
    snapshot_dates = lit(
        [day.isoformat() for day in get_snapshot_dates(terminals_df)]
    ).cast("array<date>")
    # Gaps and islands: snapshot number minus row number is constant across consecutive snapshots with equal attributes.
    island_expr = "list_no - row_number() OVER (PARTITION BY terminal_id, state ORDER BY list_no) AS run"
    return (
        terminals_df.groupBy("terminal_id", "update_dt")
        .agg(F.max(struct(*TERMINALS.tracked)).alias("state"))
        .withColumn(
            "list_no", array_position(snapshot_dates, col("update_dt")).cast("int")
        )
        .selectExpr("*", island_expr)
        .groupBy("terminal_id", "state", "run")
        .agg(
            F.min("update_dt").alias("valid_from"),
            get(snapshot_dates, F.max("list_no")).alias("valid_until"),
        )
        .select("terminal_id", "valid_from", "valid_until", "state.*")
    )


def terminal_history(
    spark: SparkSession,
    path: str,
    warehouse: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Write the terminal snapshots as an SCD Type 2 table, preserving the history the Type 1 dimension overwrites."""
    periods_df = build_validity_periods(
        open_landing_source(open_tables(spark, path), inbox).terminals().valid
    )
    with Warehouse(spark, warehouse).update() as draft:
        return draft.replace(TERMINAL_HISTORY, periods_df)
