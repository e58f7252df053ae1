"""Streaming upserts into a dimension from source rows that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.joins import repeat_rows, skew_join
from cardwatch.operators.merge import (
    merge_dimension,
    get_latest_per_key,
    with_normalized_key,
)
from cardwatch.schemas import Dimension, Table
from cardwatch.session import materialize, run_concurrently
from cardwatch.sources.bank import validate_source_rows
from cardwatch.sources.warehouse import Draft, Warehouse
from cardwatch.streaming.runner import (
    Revision,
    append_batch,
    publish_batches,
    apply_revision,
    apply_derived_revision,
)


def prepare_upserts(warehouse: Warehouse, dimension: Dimension) -> None:
    """Trim the stored keys once before the first batch, since each batch trims only its own keys."""
    if warehouse.missing(_latest_rows_table(dimension)):
        with warehouse.update() as draft:
            draft.create(dimension.table, _latest_rows_table(dimension))
            if dimension.padded_keys:
                draft.replace(
                    dimension.table,
                    with_normalized_key(draft.read(dimension.table), dimension),
                )


def upsert(dimension: Dimension, draft: Draft, rows: DataFrame) -> DataFrame:
    """Upsert a batch as if only the latest row per key had ever arrived, and return the changed keys.

    Merging batches sequentially would let a stale row overwrite a newer one, and a value that changes and then
    reverts would advance ``update_dt``. Instead, the latest rows are tracked in a separate table and merged into
    the snapshot of the dimension from before the stream started.
    """
    base_snapshot = draft.pinned(f"{dimension.table.name} before its stream")
    latest_table, (valid, rejected) = _latest_rows_table(
        dimension
    ), validate_source_rows(rows, dimension)
    batch_keys = materialize(
        with_normalized_key(valid, dimension).select(dimension.key).distinct(),
        "upserted-keys",
    )

    def filter_by_batch_keys(df: DataFrame) -> DataFrame:
        return skew_join(df, batch_keys, dimension.key, "left_semi")

    def merge_batch() -> DataFrame:
        previous = draft.read_part(latest_table, filter_by_batch_keys)
        latest = apply_derived_revision(
            draft,
            latest_table,
            previous,
            lambda df: get_latest_per_key(df.unionByName(valid), dimension),
        )
        incoming = latest.unionByName(valid.where(f"{dimension.key} IS NULL"))
        merged = merge_dimension(
            base_snapshot.read_part(dimension.table, filter_by_batch_keys),
            incoming,
            dimension,
        )
        existing = draft.read_part(dimension.table, filter_by_batch_keys)
        deltas = merged.selectExpr("*", "1 AS _gain").unionByName(
            existing.selectExpr("*", "-1 AS _gain")
        )
        net_deltas = (
            deltas.groupBy(*merged.columns)
            .agg(F.sum("_gain").alias("_gain"))
            .where("_gain <> 0")
        )
        changes = materialize(
            net_deltas.selectExpr("*", "-_gain AS _loss"), "changed-rows"
        )
        apply_revision(
            draft,
            dimension.table,
            Revision(repeat_rows(changes, "_loss"), repeat_rows(changes, "_gain")),
        )
        return changes.select(dimension.key)

    changed_keys, _ = run_concurrently(
        draft.spark,
        [merge_batch, partial(append_batch, draft, dimension.quarantine, rejected)],
    )
    return changed_keys


def start_dimension_upsert(
    feed: DataFrame,
    dimension: Dimension,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each batch of source rows and publish the dimension. This query must be its only writer."""
    prepare_upserts(warehouse, dimension)
    source_rows = feed.select(*dimension.source.columns).toDF(*dimension.table.columns)
    return publish_batches(
        source_rows, warehouse, dimension.table, partial(upsert, dimension), every
    )


def _latest_rows_table(dimension: Dimension) -> Table:
    return Table(f"{dimension.table.name}_newest", dimension.table.types)
