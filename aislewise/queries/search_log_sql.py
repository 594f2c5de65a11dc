"""The search-log queries as plain DuckDB SQL."""

from aislewise.queries.kpis_sql import PURCHASES

CLICKS = "coalesce(len(clicked_product_ids), 0)"


def searches_between_sql(start: str, end: str) -> str:
    """Build a subquery for searches between midnight on ``start`` and on ``end``, inclusive."""
    bounds = f"TIMESTAMP '{start}' AND TIMESTAMP '{end}'"
    return f"(SELECT * FROM user_searches WHERE search_time BETWEEN {bounds})"


JUNE = searches_between_sql("2025-06-01", "2025-07-01")

_TEXT_FIELDS_FIT = " AND ".join(
    f"""(coalesce(json_type(source, '$.{field}'), 'NULL') IN ('NULL', 'VARCHAR')
         OR regexp_full_match((source -> '$.{field}')::VARCHAR, '-?[0-9]+'))"""
    for field in ("user_id", "search_query", "category")
)

_ISO_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"

SEARCH_LOG_INGEST = f"""
WITH sources AS (
    SELECT doc_seq, CASE WHEN json_valid(body) THEN body::JSON -> '$._source' END AS source
    FROM incoming_searches
),
fields AS (
    SELECT *, source ->> '$.timestamp' AS stamp,
           coalesce(json_type(source, '$.clicked_product_ids'), 'NULL') AS click_type,
           json_type(source, '$.clicked_product_ids[*]') AS entry_types
    FROM sources
),
judged AS (
    SELECT *, CASE
        WHEN json_type(source) IS DISTINCT FROM 'OBJECT' OR NOT ({_TEXT_FIELDS_FIT})
             OR click_type NOT IN ('NULL', 'VARCHAR', 'ARRAY')
             OR NOT list_has_all(['NULL', 'VARCHAR'], entry_types) THEN 'malformed'
        WHEN NOT regexp_full_match(stamp, '{_ISO_TIME}')
             OR stamp LIKE '0000%'
             OR (stamp IS NOT NULL AND try_cast(stamp AS TIMESTAMP) IS NULL) THEN 'bad_time'
        ELSE 'indexed' END AS status
    FROM fields
)
SELECT doc_seq, status, source ->> '$.user_id' AS user_id,
       source ->> '$.search_query' AS search_query,
       CASE click_type
           WHEN 'VARCHAR' THEN [source ->> '$.clicked_product_ids']
           WHEN 'ARRAY' THEN source ->> '$.clicked_product_ids[*]' END AS clicked_product_ids,
       try_cast(stamp AS TIMESTAMP) AS search_time, source ->> '$.category' AS category
FROM judged WHERE status = 'indexed'
UNION ALL BY NAME SELECT doc_seq, status FROM judged WHERE status <> 'indexed'
"""

SEARCH_LOG_APPEND = "SELECT *, 2 * count(*) AS copies FROM user_searches GROUP BY ALL"

SEARCH_LOG_COMPACTION = f"""
SELECT search_time::DATE AS search_day, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       sum({CLICKS})::BIGINT AS clicks_after
FROM (SELECT *, count(*) AS copies FROM user_searches GROUP BY ALL) GROUP BY 1
"""

RECENT_SEARCHES = f"""
SELECT user_id, search_query, category, {CLICKS}::INT AS clicked_products, search_time FROM {JUNE}
"""

EXPORT_SEARCHES_CSV = f"""
SELECT nullif(user_id, '') AS user_id, nullif(search_query, '') AS search_query,
       nullif(category, '') AS category, clicked_products, search_time
FROM ({RECENT_SEARCHES})
"""

LATEST_SEARCHES = f"""
{RECENT_SEARCHES}
ORDER BY search_time DESC, user_id NULLS FIRST, search_query NULLS FIRST, category NULLS FIRST,
         clicked_products
LIMIT 10000
"""

DISTINCT_QUERIES = f"""
SELECT search_query, count(*) AS searches, count(DISTINCT user_id) AS users,
       sum({CLICKS})::BIGINT AS clicks, count(*) FILTER ({CLICKS} = 0) AS searches_without_click
FROM {JUNE} WHERE search_query IS NOT NULL GROUP BY 1
"""

TOP_QUERIES_PER_CATEGORY = rf"""
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY searches DESC, query)::INT AS position,
       query, searches, users, click_ratio
FROM (
    SELECT coalesce(category, 'unknown') AS category,
           trim(regexp_replace(lower(search_query), '[ \t\r\n]+', ' ', 'g'), ' ') AS query,
           count(*) AS searches, count(DISTINCT user_id) AS users, avg({CLICKS}) AS click_ratio
    FROM user_searches GROUP BY 1, 2
)
WHERE query <> '' QUALIFY position <= 10
"""

SEARCH_BURSTS = f"""
WITH marked AS (
    SELECT *, coalesce(
        search_time > lag(search_time) OVER (PARTITION BY user_id ORDER BY search_time)
                      + INTERVAL 30 MINUTE, true) AS opens
    FROM user_searches WHERE user_id IS NOT NULL AND search_time IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY search_time) AS burst_number
    FROM marked
)
SELECT user_id, burst_number, min(search_time) AS start_time, max(search_time) AS end_time,
       count(*) AS searches, count(DISTINCT search_query) AS distinct_queries,
       sum({CLICKS})::BIGINT AS clicks
FROM numbered GROUP BY 1, 2
"""

SEARCH_PURCHASE_ATTRIBUTION = f"""
SELECT event_id, user_id, product_id, price, search_query, search_time
FROM {PURCHASES} JOIN user_searches USING (user_id)
WHERE search_query IS NOT NULL AND list_contains(clicked_product_ids, product_id)
  AND search_time BETWEEN event_time - INTERVAL 7 DAY AND event_time
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY search_time DESC, search_query) = 1
"""
