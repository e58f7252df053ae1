"""Reference DuckDB SQL for the exactly specified parts of the corpus queries. Tests compare results against it."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"

_DOCUMENTS_WITH_WORDS = f"SELECT *, coalesce(text, '') AS whole, {_WORDS.format('whole')} AS words FROM documents"

SOURCE_TARGETS = f"""
WITH RECURSIVE sizes AS (SELECT doc_id, source, len(words) AS size FROM ({_DOCUMENTS_WITH_WORDS})),
sources AS (
    SELECT source, sum(size) AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
),
levels(step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1,
           sum(if(level * weight > 3 * source_size, -2, 1) * source_size)
               / sum(if(level * weight > 3 * source_size, 0, weight))
    FROM levels, sources WHERE step < (SELECT count(*) FROM sources) GROUP BY step
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""

QUALITY_MEASURES = rf"""
WITH worded AS (
    SELECT *, [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM ({_DOCUMENTS_WITH_WORDS})
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) s(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM worded LEFT JOIN repeats USING (doc_id)
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# DuckDB has no CRC-32 function, so compute it bit by bit. 3988292384 is the reversed polynomial.
_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
    4294967295
))"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, {_ID_CRC32} % 7 = 2 AS held_out, unnest({_WORDS.format(_LOWERCASE_TEXT)} || [' end']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen) AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""
