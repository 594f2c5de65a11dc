"""DuckDB reference SQL for the data quality checks."""

from aislewise.queries.kpis_sql import WEEK
from aislewise.queries.loading_sql import ACTION, complete_rows_sql
from aislewise.sources.schemas import (
    DELIVERY,
    INCOMING_EVENTS,
    INCOMING_PRODUCTS,
    INCOMING_USERS,
)

_KEYS = {"users": "user_id", "products": "product_id"}

NULL_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS table_name, '{column}' AS column_name,
               count(DISTINCT load_seq) AS row_count,
               count(DISTINCT load_seq) FILTER ({column} IS NULL) AS null_count,
               min(load_seq) FILTER ({column} IS NULL) AS first_load_seq
        FROM {feed.name}"""
    for feed in (INCOMING_USERS, INCOMING_PRODUCTS, INCOMING_EVENTS)
    for column in feed.columns
    if column not in DELIVERY
)

_KEY_OCCURRENCES = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, {key} AS key_value, true AS is_stored FROM shop_{entity}
        UNION ALL SELECT '{entity}', {key}, false FROM (SELECT DISTINCT * FROM incoming_{entity})"""
    for entity, key in _KEYS.items()
)

PRIMARY_KEY_VIOLATIONS = f"""
SELECT entity, key_value, count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS incoming_rows
FROM ({_KEY_OCCURRENCES} UNION ALL SELECT 'events', load_seq::VARCHAR, false FROM incoming_events)
GROUP BY 1, 2 HAVING key_value IS NULL OR count(*) > 1
"""

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT load_seq, '{key}' AS column_name, {key} AS missing_key,
               count(*) OVER (PARTITION BY {key}) AS events_with_key
        FROM (SELECT DISTINCT * FROM incoming_events WHERE {key} IS NOT NULL)
        ANTI JOIN shop_{entity} USING ({key})
        ANTI JOIN {complete_rows_sql(f"incoming_{entity}")} USING ({key})"""
    for entity, key in _KEYS.items()
)

EVENT_CONVENTION_AUDIT = f"""
SELECT {WEEK} AS week, count(*) AS events,
       count(*) FILTER (event_type NOT IN ('viewed', 'add-to-cart', 'purchased')) AS odd_type,
       count(*) FILTER (event_time < signup_date) AS before_signup,
       count(*) FILTER (firing > 1) AS repeats,
       count(*) FILTER (firing > 1 AND event_type = 'purchased') AS repeated_purchases
FROM (SELECT *, row_number() OVER (PARTITION BY {ACTION}) AS firing FROM shop_events)
LEFT JOIN shop_users USING (user_id) GROUP BY ALL
"""
