"""DuckDB reference SQL for the user feature queries."""

from aislewise.queries.search_log_sql import CLICKS, JUNE


def user_totals_sql(searches: str) -> str:
    """Build SQL for per-user search and click totals over the ``searches`` relation."""
    return f"""
    SELECT user_id, count(search_query) AS search_count, sum({CLICKS})::BIGINT AS click_count,
           click_count / nullif(search_count, 0) AS search_click_ratio
    FROM {searches} WHERE user_id IS NOT NULL GROUP BY 1
    """


def user_categories_sql(searches: str) -> str:
    """Build SQL for per-user category counts and main category over the ``searches`` relation."""
    return f"""
    SELECT user_id,
           coalesce(list(struct_pack(category, searches) ORDER BY category)
                    FILTER (category IS NOT NULL), []) AS category_counts,
           coalesce(first(category ORDER BY searches DESC, category)
                    FILTER (category IS NOT NULL), 'unknown') AS main_category
    FROM (SELECT user_id, category, count(*) AS searches FROM {searches} GROUP BY ALL)
    WHERE user_id IS NOT NULL GROUP BY 1
    """


def query_vectors_sql(searches: str) -> str:
    """Build SQL for the mean word vector of each distinct query in the ``searches`` relation."""
    return rf"""
    WITH texts AS (SELECT DISTINCT search_query FROM {searches} WHERE search_query IS NOT NULL),
    words AS (
        SELECT search_query,
               unnest(regexp_extract_all(lower(search_query), '[\p{{L}}\p{{N}}]+')) AS token
        FROM texts
    ),
    elements AS (
        SELECT search_query, place, count(*) AS known, avg(element::DOUBLE) AS mean
        FROM (
            SELECT search_query, generate_subscripts(embedding, 1) AS place,
                   unnest(embedding) AS element
            FROM words JOIN token_vectors USING (token)
        )
        GROUP BY 1, 2
    ),
    means AS (
        SELECT search_query, max(known) AS known, list(mean ORDER BY place) AS mean
        FROM elements GROUP BY 1
    )
    SELECT search_query, coalesce(known, 0)::INT AS known_words,
           coalesce(mean, repeat([0::DOUBLE], 384)) AS embedding
    FROM texts LEFT JOIN means USING (search_query)
    """


USER_SEARCH_TOTALS = user_totals_sql(JUNE)
USER_CATEGORY_COUNTS = user_categories_sql(JUNE)
EMBED_QUERIES = query_vectors_sql(JUNE)

BEHAVIOUR = f"""(
    SELECT * EXCLUDE (category_counts)
    FROM ({USER_SEARCH_TOTALS}) JOIN ({USER_CATEGORY_COUNTS}) USING (user_id) WHERE search_count > 0
)"""

ATTACH_EMBEDDINGS = f"""
SELECT user_id, search_query, searches, embedding
FROM (SELECT user_id, search_query, count(*) AS searches FROM {JUNE} GROUP BY ALL)
JOIN ({EMBED_QUERIES}) USING (search_query) WHERE user_id IS NOT NULL
"""

USER_FEATURES = f"""
WITH user_elements AS (
    SELECT user_id, place, avg(element) AS mean
    FROM (
        SELECT user_id, generate_subscripts(embedding, 1) AS place, unnest(embedding) AS element
        FROM {JUNE} JOIN ({EMBED_QUERIES}) USING (search_query)
    )
    GROUP BY 1, 2
)
SELECT * FROM {BEHAVIOUR}
JOIN (SELECT user_id, list(mean ORDER BY place) AS query_embedding FROM user_elements GROUP BY 1)
USING (user_id)
"""


def z_score(feature: str) -> str:
    """Build a SQL expression for a feature's z-score over all rows of the enclosing query."""
    return f"""CASE WHEN min({feature}) OVER () = max({feature}) OVER () THEN 0
               ELSE ({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER () END"""


STANDARDIZE_FEATURES = f"""
SELECT user_id, {z_score("search_count")} AS z_searches, {z_score("click_count")} AS z_clicks,
       {z_score("search_click_ratio")} AS z_ratio
FROM {BEHAVIOUR}
"""

EXPORT_FEATURES_CSV = f"""
SELECT user_id, search_count, click_count, search_click_ratio, category_counts, main_category,
       query_embedding
FROM ({USER_FEATURES}) JOIN ({USER_CATEGORY_COUNTS}) USING (user_id, main_category)
"""
