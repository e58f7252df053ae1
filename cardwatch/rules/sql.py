"""Reference implementation of the rules in DuckDB SQL, used by tests to verify the Spark jobs. Not built for scale.

Each constant is a complete SELECT that other statements can use as a subquery.
"""

TERMINAL_CITIES = "SELECT terminal_id AS terminal, min(terminal_city) AS city FROM dim_terminals GROUP BY 1"

STORED_ROWS = f"""
SELECT *, trans_date::DATE AS day FROM fact_transactions LEFT JOIN ({TERMINAL_CITIES}) USING (terminal)
"""

DISTINCT_TRANSACTIONS = (
    f"SELECT DISTINCT ON (trans_id) * FROM ({STORED_ROWS}) ORDER BY trans_id, update_dt"
)

CARD_HOLDERS = """
SELECT card.card_num, card.account_num, account.valid_to, person.client_id, person.passport_num AS passport,
       person.passport_valid_to, person.last_name || ' ' || person.first_name || ' ' || person.patronimic AS fio,
       person.phone
FROM dim_cards card
LEFT JOIN dim_accounts account USING (account_num)
LEFT JOIN dim_clients person ON person.client_id = account.client
"""


def _in_sequence(subquery: str) -> str:
    return f"""
SELECT *,
       epoch_us(trans_date) - epoch_us(prev.trans_date) AS gap_micros,
       epoch_us(trans_date) - epoch_us(prev2.trans_date) AS gap2_micros,
       city <> prev.city AS moved,
       [prev2.oper_result, prev.oper_result, oper_result] = ['REJECT', 'REJECT', 'SUCCESS']
           AND prev2.amt > prev.amt AND prev.amt > amt AS falling,
       coalesce(moved AND gap_micros <= 3600e6, false) AS city_hop,
       coalesce(falling AND gap2_micros <= 1200e6, false) AS probing
FROM (
    SELECT *, lag(t) OVER card AS prev, lag(t, 2) OVER card AS prev2
    FROM ({subquery}) t
    WINDOW card AS (
        PARTITION BY card_num
        ORDER BY trans_date NULLS LAST, trans_id, amt NULLS FIRST, oper_result NULLS FIRST, city NULLS FIRST
    )
)
"""


STORED_ROWS_IN_SEQUENCE = _in_sequence(STORED_ROWS)
TRANSACTIONS_IN_SEQUENCE = _in_sequence(DISTINCT_TRANSACTIONS)

EVALUATED_TRANSACTIONS = f"""
WITH holder AS ({CARD_HOLDERS})
SELECT *,
       EXISTS (
           FROM holder h JOIN fact_blacklist b ON b.passport_num = h.passport
           WHERE h.card_num = t.card_num AND b.entry_dt <= t.day
       ) AS blacklisted,
       EXISTS (FROM holder h WHERE h.card_num = t.card_num AND h.passport_valid_to < t.day) AS passport_expired,
       EXISTS (FROM holder h WHERE h.card_num = t.card_num AND h.valid_to < t.day) AS account_expired
FROM ({TRANSACTIONS_IN_SEQUENCE}) t
"""

TRANSACTIONS_WITH_TYPES = f"""
SELECT *, list_distinct([
    if(blacklisted OR passport_expired, '1', if(account_expired, '2', NULL)),
    if(city_hop, '3', NULL),
    if(probing, '4', NULL)
]) AS event_types
FROM ({EVALUATED_TRANSACTIONS})
"""

HITS = f"SELECT *, unnest(event_types) AS event_type FROM ({TRANSACTIONS_WITH_TYPES})"
