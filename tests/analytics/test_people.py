"""Check duplicate client pairs and client rings against brute-force comparison. All personal data is synthetic."""

from collections import Counter
from itertools import permutations

from cardwatch.analytics import networks, sql
from cardwatch.analytics.audits import blacklist_near_misses
from cardwatch.analytics.holders import duplicate_client_pairs
from cardwatch.analytics.networks import linked_client_rings
from cardwatch.session import session_settings
from tests.support.brute_force import edit_distance
from tests.support.compare import (
    assert_matches_sql,
    to_multiset,
    get_final_plan,
    run_duckdb_query,
)
from tests.support.rows import TODAY, YESTERDAY, write_tables


def test_duplicate_clients_match_brute_force(spark, tables_folder):
    columns = "client_id, last_name || ' ' || first_name, date_of_birth, passport_num"
    clients = [
        row
        for row in run_duckdb_query(tables_folder, f"SELECT {columns} FROM dim_clients")
        if None not in row[:3]
    ]
    matches_by_pair = {}
    for a, b in permutations(clients, 2):
        if (
            a[0] < b[0]
            and a[2] == b[2]
            and (distance := edit_distance(a[1].lower(), b[1].lower())) <= 2
        ):
            matches_by_pair.setdefault((a[0], b[0]), []).append(
                (distance, a[3] is not None and a[3] == b[3])
            )
    expected = Counter(
        (*pair, min(matches)[0], any(same_passport for _, same_passport in matches))
        for pair, matches in matches_by_pair.items()
    )
    assert to_multiset(duplicate_client_pairs(spark, tables_folder)) == expected


def test_shared_passport_counts_only_for_rows_with_matching_names(spark, tmp_path):
    def make_client(client_id, last_name, passport, birth_date=TODAY):
        return client_id, last_name, "Bo", None, birth_date, passport

    clients = [
        *[
            make_client("1", "ЁЛКИН", "a"),
            make_client("1", "Other", "b"),
            make_client("2", "ёлкин", "b"),
        ],
        *[
            make_client("3", "Ash", "c"),
            make_client("4", "Ash", None),
            make_client("4", "A😀😀", "c"),
        ],
        make_client("5", "Ash", "c", birth_date=YESTERDAY),
    ]
    pairs = duplicate_client_pairs(spark, write_tables(tmp_path, dim_clients=clients))
    assert to_multiset(pairs) == {("1", "2", 0, False): 1, ("3", "4", 0, True): 1}


def test_rings_match_brute_force_connected_components(spark, tables_folder):
    clients = run_duckdb_query(
        tables_folder,
        "SELECT client_id, passport_num, phone FROM dim_clients WHERE client_id IS NOT NULL",
    )
    blacklisted = run_duckdb_query(
        tables_folder,
        "SELECT client_id FROM dim_clients JOIN fact_blacklist USING (passport_num)",
    )
    rings = {row[0]: {row[0]} for row in clients}
    for a, b in permutations(clients, 2):
        if any(left and left == right for left, right in zip(a[1:], b[1:])):
            merged = rings[a[0]] | rings[b[0]]
            rings.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (
            client_id,
            min(ring),
            len(ring),
            sum((member,) in blacklisted for member in ring),
        )
        for client_id, ring in rings.items()
    )
    assert to_multiset(linked_client_rings(spark, tables_folder)) == expected


def test_exact_match_suppresses_near_miss_only_if_effective_no_later(spark, tmp_path):
    exact_match_dates = {
        "undated": [None],
        "later": [TODAY],
        "as early": [YESTERDAY, None],
        "absent": [],
    }
    clients = [
        (name, None, None, None, None, f"12 {name}")
        for name in [*exact_match_dates, "dashed"]
    ]
    entries = [
        (f"12 {name}", date)
        for name, dates in exact_match_dates.items()
        for date in dates
    ]
    entries += [
        *[(f"12{name}", YESTERDAY) for name in exact_match_dates],
        ("12-dashed", YESTERDAY),
    ]
    actual = blacklist_near_misses(
        spark, write_tables(tmp_path, dim_clients=clients, fact_blacklist=entries)
    )
    assert to_multiset(actual) == {
        (name, f"12 {name}", f"12{name}", YESTERDAY): 1
        for name in ("undated", "later", "absent")
    }


def test_risk_scores_are_unchanged_when_high_degree_nodes_are_split(
    spark, messy_folder, monkeypatch
):
    monkeypatch.setattr(networks, "EDGES_PER_PIECE", 2)
    assert_matches_sql(
        networks.card_risk_propagation(spark, messy_folder),
        messy_folder,
        sql.CARD_RISKS,
    )


def test_join_does_not_shuffle_prepartitioned_edges(spark):
    edges = spark.range(1000).selectExpr("id % 50 AS card_num", "id AS terminal")
    node_values = spark.range(50).selectExpr("49 - id AS card_num", "20 AS degree")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with networks._prepartition_edges(edges, "card_num") as join_edges:
            plan = get_final_plan(join_edges(node_values))
    plan_above_scan = plan.partition("InMemoryTableScan")[0]
    assert "Join" in plan_above_scan and "Exchange" not in plan_above_scan
