"""DuckDB reference SQL for the full recomputations that the incremental jobs must match."""

from aislewise.queries.cohorts_sql import COHORT_RETENTION, retention_sql
from aislewise.queries.features_sql import (
    USER_SEARCH_TOTALS,
    user_totals_sql,
    query_vectors_sql,
)
from aislewise.queries.kpis_sql import REVENUE_PER_CATEGORY, WEEK
from aislewise.queries.loading_sql import APPENDED, complete_rows_sql
from aislewise.queries.search_log_sql import searches_between_sql

_ALL_VISITS = """(
    SELECT user_id, event_time, true AS is_old FROM shop_events
    UNION ALL SELECT user_id, event_time, false FROM incoming_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)"""

PRODUCT_UPSERT = f"""
SELECT product_id, coalesce(n.category, s.category) AS category,
       coalesce(n.price, s.price) AS price,
       CASE WHEN s.price IS NULL THEN 'inserted'
            WHEN n.category <> s.category OR n.price <> s.price THEN 'updated'
            ELSE 'unchanged' END AS action
FROM shop_products s FULL JOIN (
    SELECT * FROM {complete_rows_sql("incoming_products")}
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY product_id)
) n USING (product_id)
"""

WEEKLY_ACTIVE_USERS_INCREMENTAL = f"""
SELECT {WEEK} AS week, count(DISTINCT user_id) FILTER (is_old) AS users_before,
       count(DISTINCT user_id) AS active_users
FROM {_ALL_VISITS} GROUP BY ALL
"""

REVENUE_RESTATEMENT = f"""
WITH restated AS (
    SELECT category, sum(price) AS revenue, count(*) AS units
    FROM (
        SELECT event_type, product_id FROM shop_events
        UNION ALL SELECT event_type, product_id FROM {complete_rows_sql("incoming_events")}
    )
    JOIN ({PRODUCT_UPSERT}) USING (product_id) WHERE event_type = 'purchased' GROUP BY 1
)
SELECT category, coalesce(total_revenue, 0) AS revenue_before,
       coalesce(revenue, 0) AS revenue_after, coalesce(units, 0) AS purchases
FROM ({REVENUE_PER_CATEGORY}) FULL JOIN restated USING (category)
"""

COHORT_RETENTION_INCREMENTAL = f"""
WITH {APPENDED}
SELECT cohort_month, week_number, coalesce(earlier.active_users, 0) AS active_before,
       later.active_users, later.total_users
FROM ({retention_sql("all_users", _ALL_VISITS)}) later
LEFT JOIN ({COHORT_RETENTION}) earlier USING (cohort_month, week_number)
"""

USER_TOTALS_WINDOW_ADVANCE = f"""
SELECT user_id, later.search_count, later.click_count,
       CASE WHEN earlier.search_count IS NULL THEN 'inserted'
            WHEN later.search_count IS NULL THEN 'deleted'
            WHEN earlier.search_count = later.search_count
                 AND earlier.click_count = later.click_count THEN 'unchanged'
            ELSE 'updated' END AS action
FROM ({user_totals_sql(searches_between_sql("2025-05-25", "2025-06-24"))}) earlier
FULL JOIN ({USER_SEARCH_TOTALS}) later USING (user_id)
"""

QUERY_VECTOR_CACHE_MERGE = f"""
SELECT search_query, origin, sqrt(list_dot_product(embedding, embedding)) AS vector_norm
FROM ({query_vectors_sql("user_searches")})
JOIN (
    SELECT search_query,
           if(min(search_time) < TIMESTAMP '2025-06-01', 'cached', 'added') AS origin
    FROM user_searches GROUP BY 1
) USING (search_query)
"""
