"""Reference DuckDB SQL for the analytics jobs. Tests use it for expected results; it is not optimized for scale.

The views ``terminal_list_rows`` and ``blacklist_entry_rows`` represent the valid workbook rows.
"""

from cardwatch.defaults import RUN_DATE
from cardwatch.plans.sql import (
    VALID_LINES,
    normalize_keys_sql,
    renamed_source_sql,
    union,
    valid_source_sql,
)
from cardwatch.rules.sql import (
    CARD_HOLDERS,
    DISTINCT_TRANSACTIONS,
    HITS,
    EVALUATED_TRANSACTIONS,
    STORED_ROWS_IN_SEQUENCE,
    TERMINAL_CITIES,
    TRANSACTIONS_IN_SEQUENCE,
    TRANSACTIONS_WITH_TYPES,
)
from cardwatch.schemas import CLIENTS, FACTS_AND_DIMENSIONS, SOURCE_DIMENSIONS, TEXT

_AMOUNT = "sum(amt)::DECIMAL(28, 2) AS amount"

CARD_HOLDER_PROFILE = CARD_HOLDERS

_LATEST_CLIENTS = f"""
FROM ({valid_source_sql(CLIENTS)}) QUALIFY row_number() OVER (
    PARTITION BY client_id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ["update_dt", *CLIENTS.table.columns])}
) = 1
"""

CLIENT_CHANGE_LOG = union(f"""
    SELECT DISTINCT client_id, '{name}' AS column_name, old.{name}::VARCHAR AS old_value,
           new.{name}::VARCHAR AS new_value, new.update_dt
    FROM dim_clients old JOIN ({_LATEST_CLIENTS}) new USING (client_id) WHERE old.{name} IS DISTINCT FROM new.{name}
    """ for name in CLIENTS.tracked)


def _build_versions_sql(dimension, query: str) -> str:
    return f"""
    SELECT {dimension.key} AS row_key, count(*) AS n, list_sort(list(DISTINCT row({", ".join(dimension.tracked)}))) AS v
    FROM ({normalize_keys_sql(dimension, query)}) WHERE row_key IS NOT NULL GROUP BY 1
    """


SOURCE_AND_WAREHOUSE_DIFFERENCES = union(f"""
    SELECT '{d.entity}' AS entity, row_key,
           CASE WHEN w.n IS NULL THEN 'source_only' WHEN s.n IS NULL THEN 'warehouse_only' ELSE 'different' END
               AS status,
           coalesce(s.n, 0) AS source_rows, coalesce(w.n, 0) AS warehouse_rows
    FROM ({_build_versions_sql(d, renamed_source_sql(d))}) s FULL JOIN ({_build_versions_sql(d, f"FROM {d.table.name}")}) w USING (row_key)
    WHERE s.v IS DISTINCT FROM w.v
    """ for d in SOURCE_DIMENSIONS)

BROKEN_LINKS = union(
    f"""
    SELECT '{relationship}' AS link, r.{foreign_key} AS missing_key, count(*) AS broken_rows,
           EXISTS (FROM {parent_table} t WHERE rtrim(t.{parent_key}, ' ') = rtrim(r.{foreign_key}, ' ')) AS padded_match
    FROM {child_table} r ANTI JOIN {parent_table} t ON r.{foreign_key} = t.{parent_key} GROUP BY r.{foreign_key}
    """
    for relationship, child_table, foreign_key, parent_table, parent_key in [
        ("transaction_card", "fact_transactions", "card_num", "dim_cards", "card_num"),
        (
            "transaction_terminal",
            "fact_transactions",
            "terminal",
            "dim_terminals",
            "terminal_id",
        ),
        ("card_account", "dim_cards", "account_num", "dim_accounts", "account_num"),
        ("account_client", "dim_accounts", "client", "dim_clients", "client_id"),
    ]
)

REPEATED_KEYS = union(f"""
    SELECT '{table.name}' AS table_name, {table.key} AS row_key, count(*) AS copies, count(DISTINCT t) AS versions
    FROM {table.name} t WHERE row_key IS NOT NULL GROUP BY ALL HAVING copies > 1
    """ for table in FACTS_AND_DIMENSIONS)

SOURCE_COLUMN_PROFILE = union(f"""
    SELECT '{d.source.name}' AS table_name, '{name}' AS column_name, count(*) AS total_rows,
           count(*) - count({name}) AS nulls, count(DISTINCT {name}) AS distinct_values,
           min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value,
           if({dtype == TEXT}, count(*) FILTER ({name}::VARCHAR = ''), NULL) AS empty_values,
           if({dtype == TEXT}, count(*) FILTER ({name}::VARCHAR LIKE '% '), NULL) AS padded_values,
           if({dtype == TEXT}, count(*) FILTER (length({name}::VARCHAR) > 100), NULL) AS too_long
    FROM {d.source.name}
    """ for d in SOURCE_DIMENSIONS for name, dtype in d.source.types.items())

LATE_ARRIVALS = f"""
SELECT update_dt, (update_dt - day)::INT AS days_late, count(*) AS transactions, {_AMOUNT},
       count(*) / sum(count(*)) OVER (PARTITION BY update_dt) AS share
FROM ({DISTINCT_TRANSACTIONS}) GROUP BY 1, 2
"""

BLACKLIST_NEAR_MISSES = r"""
SELECT client_id, c.passport_num, b.passport_num AS listed_as, min(entry_dt) AS first_entry_dt
FROM (SELECT *, regexp_replace(passport_num, '[\x09-\x0D\pZ]', '', 'g') AS bare FROM dim_clients) c
JOIN (SELECT *, regexp_replace(passport_num, '[\x09-\x0D\pZ]', '', 'g') AS bare FROM fact_blacklist) b USING (bare)
WHERE bare <> '' AND client_id IS NOT NULL AND b.passport_num <> c.passport_num AND NOT EXISTS (
    FROM fact_blacklist exact
    WHERE exact.passport_num = c.passport_num AND exact.entry_dt <= coalesce(b.entry_dt, exact.entry_dt)
)
GROUP BY ALL
"""

DAILY_FRAUD_SUMMARY = f"""
SELECT day, event_type, count(*) AS hits, count(DISTINCT card_num) AS cards, {_AMOUNT} FROM ({HITS}) GROUP BY ALL
"""

TOP_FLAGGED_CLIENTS = f"""
SELECT client_id, (row_number() OVER (ORDER BY count(*) DESC, client_id))::INT AS place, count(*) AS flagged,
       {_AMOUNT}, max(trans_date) AS last_event_dt
FROM ({TRANSACTIONS_WITH_TYPES}) JOIN (SELECT DISTINCT card_num, client_id FROM ({CARD_HOLDERS})) USING (card_num)
WHERE len(event_types) > 0 AND client_id IS NOT NULL GROUP BY client_id QUALIFY place <= 100
"""

TERMINAL_HIT_RATES = f"""
SELECT terminal, city, count(*) AS transactions, count(*) FILTER (len(event_types) > 0) AS flagged,
       flagged / transactions AS hit_rate
FROM ({TRANSACTIONS_WITH_TYPES}) WHERE terminal IS NOT NULL GROUP BY 1, 2
"""

RULE_OVERLAP = f"""
SELECT blacklisted, passport_expired, account_expired, city_hop, probing, count(*) AS transactions, {_AMOUNT}
FROM ({EVALUATED_TRANSACTIONS}) GROUP BY ALL
"""

FRAUD_CASES = f"""
WITH gaps AS (
    SELECT *, trans_date > lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date) + INTERVAL 24 HOUR AS opens
    FROM ({TRANSACTIONS_WITH_TYPES}) WHERE card_num IS NOT NULL AND len(event_types) > 0
), cases AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY trans_date) AS case_no FROM gaps
)
SELECT card_num, min(trans_date) AS opened, max(trans_date) AS closed, count(*) AS transactions,
       array_to_string(list_sort(list_distinct(flatten(list(event_types)))), ',') AS event_types, {_AMOUNT}
FROM cases GROUP BY card_num, case_no
"""

REVIEW_SAMPLE = f"""
SELECT trans_id, event_type, day, count(*) OVER (PARTITION BY day, event_type) AS population,
       population / least(population, 20) AS weight
FROM ({HITS}) QUALIFY row_number() OVER (PARTITION BY day, event_type ORDER BY sha256(trans_id)) <= 20
"""

PREVIOUS_CARD_OPERATIONS = f"""
SELECT trans_id, card_num, trans_date, city, prev.city AS prev_city, prev.amt AS prev_amt,
       prev.oper_result AS prev_result, gap_micros, prev2.amt AS prev2_amt, prev2.oper_result AS prev2_result,
       gap2_micros
FROM ({STORED_ROWS_IN_SEQUENCE})
"""

RULE_WINDOW_BACKTEST = f"""
WITH t AS ({TRANSACTIONS_IN_SEQUENCE}), spans AS (
    SELECT '3' AS kind, card_num, gap_micros AS micros FROM t WHERE moved
    UNION ALL
    SELECT '4', card_num, gap2_micros FROM t WHERE falling
), trials AS (
    SELECT event_type, unnest([300, 600, 1200, 1800, 3600, 7200, 86400]) AS window_seconds
    FROM (VALUES ('3'), ('4')) kinds(event_type)
)
SELECT event_type, window_seconds, count(kind) AS hits, count(DISTINCT card_num) AS cards
FROM trials LEFT JOIN spans ON kind = event_type AND micros <= window_seconds * 1e6 GROUP BY ALL
"""

CITY_HOP_ROUTES = f"""
SELECT prev.city AS from_city, city AS to_city, count(*) AS hops, count(DISTINCT card_num) AS cards, {_AMOUNT},
       min(gap_micros) / 1e6 AS shortest_gap_seconds, avg(gap_micros) / 1e6 AS mean_gap_seconds
FROM ({TRANSACTIONS_IN_SEQUENCE}) WHERE city_hop GROUP BY ALL
"""

CITY_HOPS_ANY_EARLIER = f"""
WITH t AS ({DISTINCT_TRANSACTIONS})
SELECT t.trans_id, t.card_num, t.trans_date, t.city,
       o.trans_id AS other_trans_id, o.city AS other_city, o.trans_date AS other_trans_date
FROM t JOIN t o ON o.card_num = t.card_num AND o.trans_date BETWEEN t.trans_date - INTERVAL 1 HOUR AND t.trans_date
WHERE o.city <> t.city AND (o.trans_date, o.trans_id) < (t.trans_date, t.trans_id)
QUALIFY row_number() OVER (PARTITION BY t.trans_id ORDER BY o.trans_date DESC, o.trans_id DESC) = 1
"""

AMOUNT_PROBING_RUNS = """
WITH RECURSIVE t AS (
    SELECT *, row_number() OVER (PARTITION BY card_num ORDER BY trans_date NULLS LAST, trans_id) AS place
    FROM (SELECT DISTINCT * FROM fact_transactions)
), runs AS (
    SELECT trans_id, card_num, trans_date, amt, 0 AS rejects,
           trans_id AS first_trans_id, trans_date AS first_trans_date, amt AS first_amt, place
    FROM t WHERE oper_result = 'SUCCESS'
    UNION ALL
    SELECT r.trans_id, r.card_num, r.trans_date, r.amt, r.rejects + 1, t.trans_id, t.trans_date, t.amt, t.place
    FROM runs r JOIN t ON t.card_num IS NOT DISTINCT FROM r.card_num AND t.place = r.place - 1
    WHERE t.oper_result = 'REJECT' AND t.amt > r.first_amt AND t.trans_date >= r.trans_date - INTERVAL 20 MINUTE
)
SELECT * EXCLUDE (place) FROM runs WHERE rejects >= 2 QUALIFY rejects = max(rejects) OVER (PARTITION BY trans_id)
"""

COMMON_POINTS_OF_COMPROMISE = f"""
SELECT terminal,
       count(DISTINCT card_num) FILTER (trans_date >= attacked - INTERVAL 168 HOUR AND trans_date < attacked)
           AS victims,
       count(DISTINCT card_num) AS cards, victims / cards AS victim_share
FROM fact_transactions
LEFT JOIN (
    SELECT card_num, min(prev2.trans_date) AS attacked FROM ({TRANSACTIONS_IN_SEQUENCE}) WHERE probing GROUP BY 1
) USING (card_num)
WHERE terminal IS NOT NULL AND trans_date IS NOT NULL GROUP BY 1 HAVING victims >= 2
"""

CARD_VELOCITY = f"""
SELECT trans_id, card_num, trans_date, count(*) OVER past_hour AS count_1h,
       (sum(amt) OVER past_hour)::DECIMAL(28, 2) AS amount_1h,
       count(*) FILTER (oper_result = 'REJECT') OVER past_minutes AS rejects_20m
FROM ({DISTINCT_TRANSACTIONS}) WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
WINDOW past_hour AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 1 HOUR PRECEDING),
       past_minutes AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 20 MINUTE PRECEDING)
"""

UNUSUAL_AMOUNTS = f"""
SELECT trans_id, card_num, trans_date, amt, quantile_disc(amt, 0.5) OVER card AS median_amt,
       count(*) OVER card AS card_transactions, amt::DOUBLE / median_amt::DOUBLE AS ratio
FROM ({DISTINCT_TRANSACTIONS}) WHERE card_num IS NOT NULL AND amt > 0
WINDOW card AS (PARTITION BY card_num) QUALIFY card_transactions >= 10 AND amt > 10 * median_amt::DECIMAL(28, 2)
"""

TURNOVER_ROLLUP = f"""
SELECT (3 - grouping(day) - grouping(city) - grouping(oper_type))::INT AS depth, day, city, oper_type,
       count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejects, count(DISTINCT card_num) AS cards,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS turnover
FROM ({DISTINCT_TRANSACTIONS}) GROUP BY ROLLUP (day, city, oper_type) HAVING transactions > 0
"""

EXPIRING_DOCUMENTS = f"""
WITH holder AS ({CARD_HOLDERS}), documents AS (
    SELECT card_num, 'account' AS document, valid_to AS expires_dt FROM holder
    UNION
    SELECT card_num, 'passport', passport_valid_to FROM holder
)
SELECT card_num, document, expires_dt, (expires_dt - DATE '{RUN_DATE}')::INT AS days_left,
       count(DISTINCT trans_id) AS transactions, max(trans_date) AS last_used
FROM documents LEFT JOIN fact_transactions USING (card_num)
WHERE card_num IS NOT NULL AND days_left BETWEEN 0 AND 30 GROUP BY ALL
"""

BACKDATED_BLACKLIST_HITS = f"""
SELECT DISTINCT trans_id, passport AS passport_num, trans_date AS event_dt, card_num, amt, new_entry_dt, old_entry_dt
FROM fact_transactions
JOIN ({CARD_HOLDERS}) USING (card_num)
JOIN (SELECT passport_num, min(entry_dt) FROM blacklist_entry_rows GROUP BY 1) n(passport, new_entry_dt)
    USING (passport)
LEFT JOIN (SELECT passport_num, min(entry_dt) FROM fact_blacklist GROUP BY 1) o(passport, old_entry_dt) USING (passport)
WHERE trans_date::DATE >= new_entry_dt AND (old_entry_dt IS NULL OR old_entry_dt > trans_date::DATE)
"""

TERMINAL_CHANGE_IMPACT = f"""
SELECT trans_id, if(new.city_hop, 'gained', 'lost') AS change, old.card_num, old.trans_date AS event_dt,
       old.city AS old_city, new.city AS new_city
FROM ({TRANSACTIONS_IN_SEQUENCE}) old
JOIN (
    WITH dim_terminals AS (FROM terminal_list_rows QUALIFY update_dt = max(update_dt) OVER ())
    {TRANSACTIONS_IN_SEQUENCE}
) new USING (trans_id)
WHERE old.city_hop <> new.city_hop
"""

CITY_AS_OF_TRANSACTION = f"""
SELECT t.file_name, t.line_no, t.trans_id, t.trans_date, t.terminal, l.update_dt AS list_dt,
       if(list_dt IS NULL, stored.city, l.terminal_city) AS city
FROM ({VALID_LINES}) t
LEFT JOIN ({TERMINAL_CITIES}) stored USING (terminal)
LEFT JOIN terminal_list_rows l ON l.terminal_id = t.terminal AND l.update_dt <= t.trans_date::DATE
QUALIFY row_number() OVER (
    PARTITION BY t.file_name, t.line_no ORDER BY l.update_dt DESC, l.terminal_city NULLS LAST
) = 1
"""

UNLISTED_TERMINALS_IN_USE = f"""
SELECT terminal, city, count(*) AS transactions, max(trans_date) AS last_used
FROM ({DISTINCT_TRANSACTIONS})
WHERE EXISTS (FROM dim_terminals WHERE terminal_id = terminal) AND EXISTS (FROM terminal_list_rows)
  AND NOT EXISTS (FROM terminal_list_rows WHERE terminal_id = terminal)
GROUP BY ALL
"""

CARD_RISKS = f"""
WITH RECURSIVE edges AS (
    SELECT DISTINCT card_num, terminal,
           EXISTS (
               FROM ({CARD_HOLDERS}) h JOIN fact_blacklist ON passport = passport_num WHERE h.card_num = t.card_num
           )::INT AS seed
    FROM fact_transactions t WHERE card_num IS NOT NULL AND terminal IS NOT NULL
), passes AS (
    SELECT 0 AS pass, card_num, seed, count(*) AS terminals, seed::DOUBLE AS risk FROM edges GROUP BY ALL
    UNION ALL
    SELECT pass + 1, card_num, seed, count(*), seed / 2 + avg(exposure) / 2
    FROM edges JOIN (
        SELECT pass, terminal, avg(risk) AS exposure FROM passes JOIN edges USING (card_num) GROUP BY ALL
    ) USING (terminal)
    WHERE pass < 10 GROUP BY pass, card_num, seed
)
SELECT * EXCLUDE (pass) FROM passes WHERE pass = 10
"""
