"""Reference queries in DuckDB SQL that tests compare with the output of the batch jobs.

The queries can't read workbooks directly, so they use two additional views of the valid workbook rows:
``terminal_list_rows`` and ``blacklist_entry_rows``.
"""

from datetime import date

from cardwatch.defaults import LAST_LOAD_DATE, RECENT_LOAD_DATES, RUN_DATE
from cardwatch.rules.sql import CARD_HOLDERS, HITS, STORED_ROWS, STORED_ROWS_IN_SEQUENCE
from cardwatch.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    SOURCE_DIMENSIONS,
    TERMINALS,
    Dimension,
)


def union(queries) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def renamed_source_sql(dimension: Dimension) -> str:
    return (
        f"SELECT * FROM {dimension.source.name} s({', '.join(dimension.table.columns)})"
    )


def valid_source_sql(dimension: Dimension) -> str:
    length_check = " AND ".join(
        f"coalesce(length({name}), 0) <= 100" for name in dimension.table.text_columns
    )
    return f"{renamed_source_sql(dimension)} WHERE {length_check}"


def normalize_keys_sql(dimension: Dimension, query: str) -> str:
    key = dimension.key
    return (
        f"SELECT * REPLACE (rtrim({key}, ' ') AS {key}) FROM ({query})"
        if dimension.padded_keys
        else query
    )


def merge_sql(dimension: Dimension, source_query: str) -> str:
    key = dimension.key
    latest_first_order = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["update_dt", *dimension.table.columns]
    )
    change_condition = " OR ".join(
        f"old.{name} IS DISTINCT FROM new.{name}" for name in dimension.tracked
    )
    update_exprs = ", ".join(
        f"if(new.{key} IS NOT NULL AND ({change_condition}), new.{name}, old.{name}) AS {name}"
        for name in [*dimension.tracked, "update_dt"]
    )
    retain_condition = (
        f"new.{key} IS NOT NULL OR old.{key} IS NULL OR NOT EXISTS (FROM new)"
    )
    return f"""
WITH old AS ({normalize_keys_sql(dimension, f"FROM {dimension.table.name}")}),
     new AS (
         FROM ({normalize_keys_sql(dimension, source_query)})
         QUALIFY {key} IS NULL OR row_number() OVER (PARTITION BY {key} ORDER BY {latest_first_order}) = 1
     )
SELECT old.* REPLACE ({update_exprs}) FROM old LEFT JOIN new ON old.{key} = new.{key}
WHERE {retain_condition if dimension.full_lists else "true"}
UNION ALL
SELECT * FROM new ANTI JOIN old USING ({key})
"""


def file_date(extension: str) -> str:
    return rf"try_strptime(regexp_extract(file_name, '_([0-9]{{8}})\.{extension}', 1), '%d%m%Y')::DATE"


def _filter_by_load_date(condition: str, query: str) -> str:
    """Wrap the query so that it reads only transactions whose ``update_dt`` meets the condition."""
    return f"WITH fact_transactions AS (FROM main.fact_transactions WHERE update_dt {condition}) FROM ({query})"


def _document_report_sql(run_date: date) -> str:
    return f"""
SELECT t.trans_date AS event_dt, passport, fio, phone,
       if(b.entry_dt <= day OR passport_valid_to < day, '1', '2') AS event_type, DATE '{run_date}' - 1 AS report_dt
FROM ({STORED_ROWS}) t
JOIN ({CARD_HOLDERS}) h USING (card_num)
LEFT JOIN fact_blacklist b ON b.passport_num = h.passport
WHERE b.entry_dt <= day OR least(passport_valid_to, valid_to) < day
"""


def _sequence_report_sql(run_date: date, flag_col: str, event_type: str) -> str:
    return f"""
SELECT trans_date AS event_dt, passport, fio, phone, '{event_type}' AS event_type, DATE '{run_date}' AS report_dt
FROM ({STORED_ROWS_IN_SEQUENCE}) LEFT JOIN ({CARD_HOLDERS}) USING (card_num)
WHERE {flag_col}
"""


def _full_report_sql(run_date: date) -> str:
    sequence_queries = [
        _sequence_report_sql(run_date, "city_hop", "3"),
        _sequence_report_sql(run_date, "probing", "4"),
    ]
    return union([_document_report_sql(run_date), *sequence_queries])


STAGED_SOURCE_TABLES = f"""
SELECT * EXCLUDE (create_dt, update_dt), create_dt, update_dt
FROM ({union(f"SELECT '{d.entity}' AS entity, * FROM ({valid_source_sql(d)})" for d in SOURCE_DIMENSIONS)})
"""

STAGED_TERMINAL_SNAPSHOTS = "SELECT * FROM terminal_list_rows"


def validate_lines_sql(lines_query: str) -> str:
    """Build a query that adds the parsed fields ``f`` and a rejection ``reason``, which is null for valid lines.

    ``lines_query`` must return ``line`` and ``update_dt`` columns.
    """
    return rf"""
SELECT *, CASE
    WHEN update_dt IS NULL THEN 'file_date'
    WHEN len(f) <> 7 THEN 'field_count'
    WHEN list_max([length(field) FOR field IN f]) > 100 THEN 'too_long'
    WHEN f[1] = '' THEN 'trans_id'
    WHEN f[2] <> '' AND NOT (
        regexp_full_match(f[2], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
        AND coalesce(year(try_cast(f[2] AS TIMESTAMP)) > 0, false)
    ) THEN 'trans_date'
    WHEN NOT regexp_full_match(f[3], '(-?\d{{1,16}}(,\d\d?)?)?') THEN 'amt'
END AS reason
FROM (SELECT *, string_split(coalesce(line, ''), ';') AS f FROM ({lines_query}))
"""


LINES_WITH_REJECT_REASON = validate_lines_sql(f"""
SELECT *, {file_date("txt")} AS update_dt
FROM inbox_lines WHERE starts_with(file_name, 'transac') AND line_no <> 1 AND line <> ''
""")

LINE_VALUES = """
f[1] AS trans_id, try_cast(f[2] AS TIMESTAMP) AS trans_date, nullif(f[4], '') AS card_num,
nullif(f[5], '') AS oper_type, try_cast(replace(f[3], ',', '.') AS DECIMAL(18, 2)) AS amt,
nullif(f[6], '') AS oper_result, nullif(f[7], '') AS terminal, update_dt
"""

VALID_LINES = f"SELECT file_name, line_no, {LINE_VALUES} FROM ({LINES_WITH_REJECT_REASON}) WHERE reason IS NULL"

QUARANTINED_LINES = f"SELECT file_name, line_no, line, reason FROM ({LINES_WITH_REJECT_REASON}) WHERE reason IS NOT NULL"

NEW_TRANSACTIONS = f"""
SELECT * EXCLUDE (file_name, line_no) FROM ({VALID_LINES}) ANTI JOIN fact_transactions USING (trans_id)
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY update_dt, file_name, line_no) = 1
"""

INCOMING_TERMINALS = """
SELECT terminal_id, terminal_type, terminal_city, terminal_address, NULL::DATE AS create_dt, update_dt
FROM terminal_list_rows
"""

MERGED_CLIENTS = merge_sql(CLIENTS, valid_source_sql(CLIENTS))
MERGED_ACCOUNTS = merge_sql(ACCOUNTS, valid_source_sql(ACCOUNTS))
MERGED_CARDS = merge_sql(CARDS, valid_source_sql(CARDS))
MERGED_TERMINALS = merge_sql(TERMINALS, INCOMING_TERMINALS)


def _watermark_sql(dimension: Dimension) -> str:
    watermark_source = f"load_marks WHERE table_name = '{dimension.source.name}'"
    return f"(SELECT coalesce(max(max_update_dt), TIMESTAMP '1900-01-01') FROM {watermark_source})"


CHANGED_SOURCE_ROWS = union(f"""
    SELECT '{d.source.name}' AS table_name, {d.key} AS row_key, coalesce(update_dt, create_dt) AS changed_dt,
           {_watermark_sql(d)} AS old_mark, (max(changed_dt) OVER ())::TIMESTAMP AS new_mark
    FROM ({renamed_source_sql(d)}) WHERE changed_dt::TIMESTAMP > {_watermark_sql(d)}
    """ for d in SOURCE_DIMENSIONS)


def incremental_merge_sql(dimension: Dimension) -> str:
    watermark_filter = (
        f"coalesce(update_dt, create_dt)::TIMESTAMP > {_watermark_sql(dimension)}"
    )
    return merge_sql(dimension, f"{valid_source_sql(dimension)} AND {watermark_filter}")


INCREMENTALLY_MERGED_ACCOUNTS = incremental_merge_sql(ACCOUNTS)

DELETED_KEYS = union(f"""
    SELECT '{d.table.name}' AS table_name, {d.key} AS row_key, count(*) AS deleted_rows
    FROM ({normalize_keys_sql(d, f"FROM {d.table.name}")}) ANTI JOIN ({normalize_keys_sql(d, renamed_source_sql(d))}) USING ({d.key})
    WHERE {d.key} IS NOT NULL AND (SELECT count(s.{d.source.key}) FROM {d.source.name} s) > 0
    GROUP BY ALL
    """ for d in SOURCE_DIMENSIONS)

DOCUMENT_REPORT = _document_report_sql(RUN_DATE)
CITY_HOP_REPORT = _sequence_report_sql(RUN_DATE, "city_hop", "3")
PROBING_REPORT = _sequence_report_sql(RUN_DATE, "probing", "4")
FRAUD_REPORT = _full_report_sql(RUN_DATE)

REPORT_ROWS_PER_RUN = union(f"""
    SELECT DATE '{run_date}' AS run_dt, event_type, report_dt, count(*) AS report_rows
    FROM ({_filter_by_load_date(f"<= '{run_date}'", _full_report_sql(run_date))}) GROUP BY ALL
    """ for run_date in RECENT_LOAD_DATES)

_HITS_PER_NIGHT = union(
    _filter_by_load_date(
        f"<= '{run_date}'",
        f"SELECT trans_id, event_type, trans_date, DATE '{run_date}' AS night FROM ({HITS})",
    )
    for run_date in RECENT_LOAD_DATES
)

FIRST_REPORTED_HITS = f"""
SELECT trans_id, event_type, trans_date AS event_dt, min(night) AS run_dt FROM ({_HITS_PER_NIGHT}) GROUP BY ALL
"""

_SEQUENCE_HITS = f"SELECT trans_id, event_type, trans_date, card_num FROM ({HITS}) WHERE event_type IN ('3', '4')"

CHANGED_HITS = f"""
WITH earlier AS ({_filter_by_load_date(f"< '{LAST_LOAD_DATE}'", _SEQUENCE_HITS)}),
     later AS ({_filter_by_load_date(f"<= '{LAST_LOAD_DATE}'", _SEQUENCE_HITS)})
SELECT trans_id, event_type, 'added' AS change, trans_date AS event_dt, card_num FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT trans_id, event_type, 'withdrawn', trans_date, card_num FROM (FROM earlier EXCEPT FROM later)
"""

ROWS_PER_DAY = f"""
SELECT trans_date::DATE AS day, count(*) AS stored_rows,
       count(*) FILTER (update_dt >= '{LAST_LOAD_DATE}') AS added_rows, sum(amt)::DECIMAL(28, 2) AS amount
FROM fact_transactions GROUP BY ALL
"""

ENRICHED_TRANSACTIONS = f"""
SELECT trans_id, trans_date, card_num, amt, oper_result, city, account_num, client_id, passport, fio, phone
FROM ({STORED_ROWS}) LEFT JOIN ({CARD_HOLDERS}) USING (card_num)
"""

BLACKLISTED_PASSPORTS = """
SELECT passport_num, min(entry_dt) AS first_entry_dt, max(entry_dt) AS last_entry_dt, count(*) AS entries,
       (SELECT count(DISTINCT client_id) FROM dim_clients c WHERE c.passport_num = b.passport_num) AS holders
FROM fact_blacklist b WHERE passport_num IS NOT NULL GROUP BY passport_num
"""

TERMINAL_HISTORY = """
WITH listed AS (
    SELECT *, dense_rank() OVER (ORDER BY update_dt) AS list_no FROM terminal_list_rows WHERE terminal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY terminal_id, update_dt
        ORDER BY terminal_type DESC NULLS LAST, terminal_city DESC NULLS LAST, terminal_address DESC NULLS LAST
    ) = 1
), runs AS (
    SELECT *, list_no - row_number() OVER (
        PARTITION BY terminal_id, terminal_type, terminal_city, terminal_address ORDER BY list_no
    ) AS run FROM listed
), spans AS (
    SELECT terminal_id, terminal_type, terminal_city, terminal_address, run,
           min(update_dt) AS valid_from, max(update_dt) AS last_listed
    FROM runs GROUP BY ALL
)
SELECT terminal_id, valid_from, (SELECT min(update_dt) FROM listed WHERE update_dt > last_listed) AS valid_until,
       terminal_type, terminal_city, terminal_address
FROM spans
"""
