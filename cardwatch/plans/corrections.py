"""Load the corrections that branches send for quarantined transaction lines.

A quarantined line's ``status`` is null until a correction arrives, ``invalid`` while none of its corrections can be
loaded, and then permanently ``loaded`` or ``duplicate``. Its original text and reason are preserved.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct

from cardwatch.operators.joins import skew_join
from cardwatch.schemas import (
    CORRECTED_LINES,
    COUNT,
    FACT_TRANSACTIONS,
    QUARANTINE,
    TEXT,
    Table,
)
from cardwatch.session import materialize, run_concurrently
from cardwatch.sources.feeds import TRANSACTION_FILES
from cardwatch.sources.transaction_lines import parse_lines
from cardwatch.sources.warehouse import Draft, Warehouse

LINE_KEY = ["file_name", "line_no"]
ACCEPTED_CORRECTIONS = Table(
    "accepted_corrections",
    {
        "file_name": TEXT,
        "line_no": COUNT,
        "correction_id": COUNT,
        **FACT_TRANSACTIONS.types,
    },
)
REJECTED_CORRECTIONS = Table(
    "rejected_corrections", {**CORRECTED_LINES.types, "reason": TEXT}
)


def reload_corrected_lines(corrections: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append each quarantined line's first valid correction, unless the transaction exists, and update its status.

    Corrections that are malformed or match no quarantined line are rejected. All writes are published atomically,
    and reruns are idempotent. Returns each quarantined line with its status (``open`` if no correction arrived) and
    the correction that resolved it.
    """
    with warehouse.update() as draft:
        draft.create(QUARANTINE, ACCEPTED_CORRECTIONS)
        validated_df = materialize(
            _validate_corrections(corrections, _read_quarantined_lines(draft)),
            "corrections",
        )
        accepted_df = materialize(
            _select_first_valid_corrections(draft, validated_df), "chosen-corrections"
        )

        attempted_df = (
            validated_df.where("reason <> 'unmatched'")
            .selectExpr(*LINE_KEY, "'invalid' AS tried")
            .distinct()
        )
        updated_quarantine_df = (
            draft.read(QUARANTINE)
            .join(accepted_df.select(*LINE_KEY, "outcome"), LINE_KEY, "left")
            .join(attempted_df, LINE_KEY, "left")
            .withColumn("status", coalesce("outcome", "status", "tried"))
        )
        writes = [
            partial(
                draft.append, FACT_TRANSACTIONS, accepted_df.where("outcome = 'loaded'")
            ),
            partial(draft.append, ACCEPTED_CORRECTIONS, accepted_df),
            partial(
                draft.append_new,
                REJECTED_CORRECTIONS,
                validated_df.where("reason IS NOT NULL"),
            ),
            partial(draft.replace, QUARANTINE, updated_quarantine_df),
        ]
        run_concurrently(warehouse.spark, writes)
    return _read_quarantined_lines(draft).join(
        draft.read(ACCEPTED_CORRECTIONS), LINE_KEY, "left"
    )


def _read_quarantined_lines(draft: Draft) -> DataFrame:
    lines = draft.read(QUARANTINE).where(TRANSACTION_FILES.owns_file)
    return lines.groupBy(*LINE_KEY).agg(expr("coalesce(max(status), 'open') AS status"))


def _validate_corrections(
    corrections: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Deduplicate and parse the corrections, setting a rejection ``reason`` on invalid or unmatched ones."""
    parsed_df = parse_lines(
        CORRECTED_LINES.conform(corrections).distinct(), load_date="resent_dt"
    )
    joined_df = skew_join(parsed_df, quarantined_df, LINE_KEY)
    return joined_df.withColumn(
        "reason", expr("if(status IS NULL, 'unmatched', reason)")
    ).drop("status")


def _select_first_valid_corrections(draft: Draft, validated_df: DataFrame) -> DataFrame:
    """Return the first valid correction for each unresolved line, with its ``outcome``."""
    valid_by_line = validated_df.where("reason IS NULL").groupBy(*LINE_KEY)
    earliest_df = valid_by_line.agg(
        F.min(struct("correction_id", *FACT_TRANSACTIONS.columns)).alias("first")
    )
    new_df = earliest_df.select(*LINE_KEY, "first.*").join(
        draft.read(ACCEPTED_CORRECTIONS), LINE_KEY, "left_anti"
    )
    existing_ids = (
        draft.read_keys(FACT_TRANSACTIONS, new_df.select("trans_id"))
        .select("trans_id")
        .distinct()
    )
    ids_to_load = (
        new_df.groupBy("trans_id")
        .agg(F.min("correction_id").alias("winner"))
        .join(existing_ids, "trans_id", "left_anti")
    )
    outcome_expr = "if(correction_id = winner, 'loaded', 'duplicate') AS outcome"
    return skew_join(new_df, ids_to_load, "trans_id").selectExpr(
        *ACCEPTED_CORRECTIONS.columns, outcome_expr
    )
