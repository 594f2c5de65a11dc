"""DuckDB reference queries for testing the SQL-expressible parts of the corpus query results."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

QUALITY_MEASURES = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, {_WORD_PATTERN})) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER eight AS content
    FROM placed
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), twice AS (
    FROM windows WHERE len(content) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT inside) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS inside FROM twice)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

# DuckDB has no built-in CRC-32, so compute the checksum of the id's digits bit by bit.
_ID_CRC = f"""
xor({0xFFFFFFFF}, list_reduce(
    [(ascii(digits[1 + i // 8]) >> (i % 8)) & 1 FOR i IN range(8 * len(digits))],
    lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * {0xEDB88320}), {0xFFFFFFFF}
))
"""

WORD_BASELINE = f"""
WITH tokens AS (
    SELECT doc_id, {_ID_CRC} % 7 = 2 AS held_out,
           unnest(list_append(
               regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), {_WORD_PATTERN}), ''
           )) AS token
    FROM (SELECT *, CAST(doc_id AS VARCHAR) AS digits FROM documents)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT CAST(coalesce(sum(seen), 0) AS BIGINT) FROM counts) AS train_tokens,
       sum(log10(
           (coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts)
       )) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

SOURCE_TARGETS = f"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN})) AS size
    FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
           [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
), sharing(level) AS (
    SELECT CAST(0 AS DOUBLE)
    UNION
    SELECT (1.5 * sum(source_size) - sum(if(level * weight > 2 * source_size, 2 * source_size, 0)))
           / sum(if(level * weight > 2 * source_size, 0, weight))
    FROM sharing, sources GROUP BY level
)
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(level) FROM sharing), 2 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
