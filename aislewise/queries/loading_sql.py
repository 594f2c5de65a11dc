"""DuckDB reference SQL for the expected results of the load and layout jobs."""

from aislewise.queries.cohorts_sql import retention_sql
from aislewise.queries.kpis_sql import WEEK
from aislewise.sources.schemas import EVENTS, PRODUCTS, USERS

ACTION = "user_id, event_type, product_id, event_time"


def complete_rows_sql(feed: str) -> str:
    """Build a subquery that deduplicates a feed and drops rows containing any null."""
    return f"(SELECT DISTINCT * FROM {feed} WHERE COLUMNS(*) IS NOT NULL)"


def _first_per_key_sql(feed: str, key: str) -> str:
    return f"FROM {complete_rows_sql(feed)} QUALIFY load_seq = min(load_seq) OVER (PARTITION BY {key})"


APPENDED = f"""
first_users AS ({_first_per_key_sql("incoming_users", "user_id")}),
first_products AS ({_first_per_key_sql("incoming_products", "product_id")}),
new_users AS (SELECT * FROM first_users ANTI JOIN shop_users USING (user_id)),
new_products AS (SELECT * FROM first_products ANTI JOIN shop_products USING (product_id)),
all_users AS (FROM shop_users UNION ALL SELECT user_id, signup_date, country FROM new_users),
all_products AS (FROM shop_products UNION ALL SELECT product_id, category, price FROM new_products),
checked_events AS (
    SELECT DISTINCT *, CASE
        WHEN load_seq NOT IN (SELECT load_seq FROM {complete_rows_sql("incoming_events")}) THEN 'null_field'
        WHEN user_id NOT IN (SELECT user_id FROM all_users) THEN 'unknown_user'
        WHEN product_id NOT IN (SELECT product_id FROM all_products) THEN 'unknown_product'
        ELSE 'loaded' END AS outcome
    FROM incoming_events
)
"""

STORE_INITIAL_LOAD = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{dtype}' AS data_type,
               count(*) AS row_count, count(DISTINCT {column}) AS distinct_values
        FROM {table.name}"""
    for table in (USERS, PRODUCTS, EVENTS)
    for column, dtype in table.columns.items()
)

_KEYED_OUTCOMES = " UNION ALL ".join(
    f"""SELECT DISTINCT 'incoming_{entity}' AS table_name, load_seq, CASE
            WHEN load_seq IN (SELECT load_seq FROM new_{entity}) THEN 'loaded'
            WHEN load_seq IN (SELECT load_seq FROM {complete_rows_sql(f"incoming_{entity}")})
            THEN 'duplicate_key' ELSE 'null_field' END AS outcome
        FROM incoming_{entity}""" for entity in ("users", "products")
)

STORE_BULK_APPEND = f"""
WITH {APPENDED}
{_KEYED_OUTCOMES} UNION ALL SELECT 'incoming_events', load_seq, outcome FROM checked_events
"""

EVENT_ID_ASSIGNMENT = f"""
WITH {APPENDED}
SELECT (SELECT coalesce(max(event_id), 0) FROM shop_events) + row_number() OVER (ORDER BY load_seq)
       AS event_id, load_seq, {ACTION}
FROM checked_events WHERE outcome = 'loaded'
"""

QUARANTINE_RETRY = f"""
WITH {APPENDED}
SELECT CASE WHEN outcome = 'null_field' THEN outcome
            WHEN user_id NOT IN (SELECT user_id FROM shop_users) THEN 'unknown_user'
            WHEN product_id NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product'
            ELSE 'loaded' END AS first_outcome,
       outcome, count(*) AS events
FROM checked_events GROUP BY 1, 2
"""

_RELOAD_COUNTS = " UNION ALL ".join(
    f"""SELECT '{entity}' AS table_name, (SELECT count(*) FROM shop_{entity}) AS rows_before,
               count(*) AS rows_after,
               (SELECT count(DISTINCT load_seq) FROM incoming_{entity}) - count(*) AS rows_rejected,
               count(DISTINCT {key}) AS distinct_keys
        FROM first_{entity}"""
    for entity, key in (
        ("users", "user_id"),
        ("products", "product_id"),
        ("events", "user_id"),
    )
)

STORE_RELOAD = f"""
WITH {APPENDED},
first_events AS (
    FROM {complete_rows_sql("incoming_events")}
    SEMI JOIN first_users USING (user_id) SEMI JOIN first_products USING (product_id)
)
{_RELOAD_COUNTS}
"""

EVENT_LOAD_RESUME = f"""
WITH {APPENDED}
SELECT *, (sum(loaded) OVER (ORDER BY batch_date))::BIGINT AS loaded_so_far
FROM (SELECT batch_date, count(*) AS delivered FROM incoming_events GROUP BY ALL)
JOIN (
    SELECT batch_date, count(*) FILTER (outcome = 'loaded') AS loaded,
           count(*) FILTER (outcome <> 'loaded') AS rejected
    FROM checked_events GROUP BY ALL
) USING (batch_date)
"""

LAYOUT_WEEK_USER = f"""
SELECT week, count(*) AS events, count(DISTINCT user_id) AS active_users,
       min(event_time) AS first_time, max(event_time) AS last_time, max(own) AS busiest_user_events
FROM (
    SELECT *, {WEEK} AS week, count(*) OVER (PARTITION BY {WEEK}, user_id) AS own FROM shop_events
)
GROUP BY week
"""

LAYOUT_TYPE_PRODUCT = """
SELECT event_type, category, count(*) AS events, count(DISTINCT product_id) AS products,
       sum(price) AS total_price
FROM shop_events JOIN shop_products USING (product_id) GROUP BY ALL
"""

LAYOUT_REBUILD = f"""
SELECT unnest(['week_user', 'type_product']) AS layout, * FROM (
    SELECT {WEEK} AS week, count(*) AS events, count(DISTINCT user_id) AS active_users,
           count(*) FILTER (event_type = 'purchased') AS purchases
    FROM (
        SELECT {ACTION} FROM shop_events
        UNION ALL SELECT {ACTION} FROM {complete_rows_sql("incoming_events")}
    )
    GROUP BY ALL
)
"""

ANALYTICS_REFRESH = f"""
WITH {APPENDED},
all_events AS (
    SELECT {ACTION} FROM shop_events
    UNION ALL SELECT {ACTION} FROM checked_events WHERE outcome = 'loaded'
)
SELECT 'weekly_active_users' AS report, strftime({WEEK}, '%Y-%m-%d') AS label,
       count(DISTINCT user_id)::DOUBLE AS value
FROM all_events GROUP BY 2
UNION ALL
SELECT 'revenue_per_category', category, sum(price)
FROM all_events JOIN all_products USING (product_id) WHERE event_type = 'purchased' GROUP BY 2
UNION ALL
SELECT 'cohort_retention', cohort_month || '/' || week_number, active_users
FROM ({retention_sql("all_users", "all_events")})
"""
