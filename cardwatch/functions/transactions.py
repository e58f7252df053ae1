"""Transaction predicates and helpers shared by the rules and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Result codes are case- and whitespace-sensitive: ``success`` and ``REJECT `` do not match.
SUCCESS = "SUCCESS"
REJECT = "REJECT"

SUCCEEDED = f"(oper_result = '{SUCCESS}')"
REJECTED = f"(oper_result = '{REJECT}')"
AT_NIGHT = "(hour(trans_date) < 6)"
HAS_CARD_AND_TIME = "(card_num IS NOT NULL AND trans_date IS NOT NULL)"
TRANSACTION_DAY = "date(trans_date)"


def distinct_transactions(transactions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``trans_id`` with the given columns. Repeated IDs are duplicates from reloaded files."""
    return transactions.selectExpr("trans_id", *columns).distinct()
