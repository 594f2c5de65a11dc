"""Batch queries in plain DuckDB SQL that define the expected results of the streaming jobs."""

from aislewise.queries.features_sql import user_categories_sql, user_totals_sql
from aislewise.queries.kpis_sql import PRICED_PURCHASES
from aislewise.queries.loading_sql import APPENDED
from aislewise.queries.search_log_sql import CLICKS, SEARCH_LOG_INGEST

EVENT_OUTCOMES_PER_DAY = f"""
WITH {APPENDED}
SELECT batch_date, outcome, count(*) AS events, count(DISTINCT user_id) AS users
FROM checked_events GROUP BY ALL
"""

DOCUMENTS_PER_DAY = f"""
SELECT status, search_time::DATE AS search_day, count(*) AS documents,
       sum({CLICKS})::BIGINT AS clicks
FROM ({SEARCH_LOG_INGEST}) GROUP BY 1, 2
"""

WEEKLY_CATEGORY_REVENUE = f"""
SELECT week, category, count(*) AS purchases, sum(price) AS total_revenue
FROM ({PRICED_PURCHASES}) GROUP BY ALL
"""

USER_SEARCH_PROFILES = f"""
SELECT * EXCLUDE (category_counts)
FROM ({user_totals_sql("user_searches")})
JOIN ({user_categories_sql("user_searches")}) USING (user_id)
JOIN (SELECT user_id, max(search_time) AS last_search_time FROM user_searches GROUP BY 1)
USING (user_id)
"""
