"""Boundary and edge case tests for the four fraud rules."""

import re
from collections import Counter

import pytest

from cardwatch.operators.slices import SLICE_ROWS_SETTING
from cardwatch.rules.report import city_hop_rows, build_document_report, report_rows
from cardwatch.rules.sequences import card_timelines, find_city_hops, find_probing_hits
from cardwatch.rules.verdicts import extract_hits, evaluate_stored_transactions
from cardwatch.schemas import (
    DIM_CLIENTS,
    DIM_TERMINALS,
    FACT_TRANSACTIONS,
    FACTS_AND_DIMENSIONS,
)
from cardwatch.session import session_settings
from cardwatch.sources.tables import ParquetExtracts, DataFrameTables
from tests.support.compare import LARGE_DATA_CONF, to_multiset, get_final_plan
from tests.support.rows import (
    NOON,
    TERMINALS,
    TODAY,
    TOMORROW,
    YESTERDAY,
    make_table_df,
    make_cardholder_dimensions,
    make_transaction,
    write_tables,
)


def build_case_timelines(spark, cases: dict[str, list[dict]]):
    rows = [
        make_transaction(f"{card} {n}", card=card, **fields)
        for card, transactions in cases.items()
        for n, fields in enumerate(transactions)
    ]
    return card_timelines(make_table_df(spark, FACT_TRANSACTIONS, rows))


def test_city_hops(spark):
    def make_case(terminals, *offsets):
        return [
            {"terminal": terminal, "seconds": offset}
            for terminal, offset in zip(terminals, offsets)
        ]

    positive_cases = {
        "exactly an hour": make_case("AB", 0, 3600),
        "same instant": make_case("AB", 0, 0),
        None: make_case("AB", 0, 1),
    }
    negative_cases = {
        "a fraction too long": make_case("AB", 0, 3600.9),
        "same city": make_case("AA", 0, 1),
        "no city in between": make_case("ANB", 0, 1, 2),
        "unknown terminal": make_case("A?", 0, 1),
        "no time": make_case("AB", 0, None),
    }
    hits_df = find_city_hops(
        build_case_timelines(spark, positive_cases | negative_cases),
        make_table_df(spark, DIM_TERMINALS, TERMINALS),
    )
    assert to_multiset(hits_df, "trans_id") == Counter(
        f"{card} 1" for card in positive_cases
    )


def test_amount_probing(spark):
    def make_case(result_codes, *amounts, last_offset=60):
        results_by_code = {
            "R": "REJECT",
            "S": "SUCCESS",
            "s": "success",
            "T": "TIMEOUT",
        }
        offsets = [*range(len(amounts) - 1), last_offset]
        return [
            {"result": results_by_code[code], "amt": amt, "seconds": offset}
            for code, amt, offset in zip(result_codes, amounts, offsets)
        ]

    positive_cases = {
        "exactly twenty minutes": make_case("RRS", 3, 2, 1, last_offset=1200),
        "longer run": make_case("RRRS", 4, 3, 2, -1),
    }
    negative_cases = {
        "a fraction too long": make_case("RRS", 3, 2, 1, last_offset=1200.000001),
        "equal amounts": make_case("RRS", 3, 3, 1),
        "no amount": make_case("RRS", None, 2, 1),
        "something in between": make_case("RRTS", 4, 3, 2, 1),
        "other spelling": make_case("RRs", 3, 2, 1),
    }
    assert to_multiset(
        find_probing_hits(build_case_timelines(spark, positive_cases | negative_cases)),
        "card_num",
    ) == Counter(positive_cases.keys())


@pytest.mark.parametrize(("count_copies", "hits"), [(False, 1), (True, 0)])
def test_duplicate_rejection_breaks_probing_sequence_only_without_deduplication(
    spark, count_copies, hits
):
    second_rejection = make_transaction("2", 1, amt=2, result="REJECT")
    rows = [
        make_transaction("1", 0, amt=3, result="REJECT"),
        second_rejection,
        second_rejection,
        make_transaction("3", 2, amt=1),
    ]
    timelines = card_timelines(make_table_df(spark, FACT_TRANSACTIONS, rows))
    assert find_probing_hits(timelines, count_copies=count_copies).count() == hits


@pytest.mark.parametrize(
    ("passport_end", "account_end", "entries", "reported"),
    [
        (None, None, [None], ""),
        (TODAY, TODAY, [TOMORROW], ""),
        (YESTERDAY, YESTERDAY, [], "1"),
        (None, YESTERDAY, [], "2"),
        (None, YESTERDAY, [TODAY, TODAY, TOMORROW], "112"),
    ],
)
def test_document_rules(spark, tmp_path, passport_end, account_end, entries, reported):
    folder = write_tables(
        tmp_path,
        fact_transactions=[make_transaction("1")],
        fact_blacklist=[("passport", entry_date) for entry_date in entries],
        **make_cardholder_dimensions(passport_end, account_end),
    )
    tables = ParquetExtracts(spark, folder)
    expected = Counter(
        (NOON, "passport", "Ash Bo Cid", "phone", event_type, TODAY)
        for event_type in reported
    )
    assert to_multiset(build_document_report(tables, TOMORROW)) == expected
    assert to_multiset(
        extract_hits(evaluate_stored_transactions(tables)), "event_type"
    ) == Counter(reported[:1])


def test_hit_is_reported_when_full_name_or_cardholder_is_missing(spark, tmp_path):
    transactions = [
        make_transaction(card + terminal, terminal=terminal, card=card)
        for card in ("card", "unknown")
        for terminal in "AB"
    ]
    folder = write_tables(
        tmp_path,
        fact_transactions=transactions,
        dim_terminals=TERMINALS,
        **make_cardholder_dimensions(patronymic=None),
    )
    assert to_multiset(report_rows(ParquetExtracts(spark, folder), TOMORROW)) == {
        (NOON, "passport", None, "phone", "3", TOMORROW): 1,
        (NOON, None, None, None, "3", TOMORROW): 1,
    }


def test_report_scans_and_sorts_facts_once_without_broadcast_joins(
    spark, sample_folder
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(report_rows(ParquetExtracts(spark, sample_folder), TODAY))
    assert "Broadcast" not in plan
    assert "oper_type" not in plan
    assert plan.count("FileScan parquet [trans_id") == 1
    assert plan.count("Window [") == 1
    # Transactions and cardholders are each shuffled and sorted once.
    assert (
        plan.count("Exchange hashpartitioning(card_num")
        == plan.count("Sort [card_num")
        == 2
    )


@pytest.mark.parametrize("slice_rows", ["8", "10000"])
def test_duplicate_ids_give_same_results_for_skewed_and_non_skewed_cards(
    spark, slice_rows
):
    rows = []
    for hour in range(20):
        attempts = [
            ("a", 0, 30, "REJECT"),
            ("b", 1, 20, "REJECT"),
            ("c", 2, 10, "SUCCESS"),
            ("c", 2, 99, "SUCCESS"),
        ]
        # On odd hours, swap the two versions of "c" and repeat "a" with a different timestamp.
        attempts = [*attempts[::-1], ("a", -1, 30, "REJECT")] if hour % 2 else attempts
        rows += [
            make_transaction(
                f"{hour}{id_suffix}", hour * 3600 + offset, amt=amt, result=result
            )
            for id_suffix, offset, amt, result in attempts
        ]
    with session_settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        timelines = card_timelines(make_table_df(spark, FACT_TRANSACTIONS, rows))
    assert (timelines.busy is not None) == (slice_rows == "8")
    assert to_multiset(timelines.distinct("amt").rows, "amt") == {
        30: 30,
        20: 20,
        99: 20,
    }
    assert find_probing_hits(timelines).isEmpty()
    assert to_multiset(find_probing_hits(timelines, count_copies=True), "amt") == {
        10: 20
    }


def test_report_rows_for_skewed_blacklist_passport_span_multiple_partitions(
    spark, tmp_path
):
    entries = [("passport", TODAY)] * 35_000 + [("passport", TOMORROW)] * 5
    folder = write_tables(
        tmp_path,
        fact_transactions=[make_transaction("1")],
        fact_blacklist=entries,
        **make_cardholder_dimensions(),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_per_partition = to_multiset(
            report_rows(ParquetExtracts(spark, folder), TOMORROW),
            "spark_partition_id()",
        )
    assert rows_per_partition.total() == 35_000 and len(rows_per_partition) > 1


@pytest.mark.parametrize("report", [report_rows, city_hop_rows])
def test_report_uses_skew_join_for_heavily_duplicated_client_key(
    spark, tmp_path, report
):
    transactions = [make_transaction(terminal, terminal=terminal) for terminal in "AB"]
    extracts = ParquetExtracts(
        spark,
        write_tables(
            tmp_path,
            fact_transactions=transactions,
            dim_terminals=TERMINALS,
            **make_cardholder_dimensions(),
        ),
    )
    null_column_exprs = [
        f"NULL AS {name}"
        for name in DIM_CLIENTS.columns
        if name not in ("client_id", "phone")
    ]
    client_versions_df = spark.range(40_000, numPartitions=8).selectExpr(
        "'client' AS client_id", "id AS phone", *null_column_exprs
    )
    tables = {table: extracts.read(table) for table in FACTS_AND_DIMENSIONS}
    tables[DIM_CLIENTS] = DIM_CLIENTS.conform(client_versions_df)
    with session_settings(spark, LARGE_DATA_CONF):
        totals_df = report(DataFrameTables(spark, tables), TOMORROW).selectExpr(
            "count(*)", "count(DISTINCT phone)"
        )
        assert re.search(
            r"Join\(skew=true\) \[[^]]*card_num", get_final_plan(totals_df)
        )
        assert to_multiset(totals_df) == {(40_000, 40_000): 1}
