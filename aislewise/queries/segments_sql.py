"""The reports on rule-based segments as plain DuckDB SQL."""

from aislewise.queries.features_sql import (
    BEHAVIOUR,
    STANDARDIZE_FEATURES,
    user_totals_sql,
)
from aislewise.queries.kpis_sql import PURCHASES
from aislewise.queries.search_log_sql import searches_between_sql

_CLUSTER = (
    "(least(4, 4 * click_count // search_count) + 5 * (search_count > 20)::INT)::INT"
)
SEGMENTED = f"(SELECT *, {_CLUSTER} AS cluster FROM {BEHAVIOUR})"

_HIGH = {"search_count": 20, "click_count": 10, "search_click_ratio": 0.7}
_PAIRED = " UNION ALL ".join(
    f"""SELECT '{x}_vs_{y}' AS pair, {x}::DOUBLE AS x, {y}::DOUBLE AS y, main_category,
               ({x} > {_HIGH[x]})::INT + ({y} > {_HIGH[y]})::INT AS cluster
        FROM {BEHAVIOUR}"""
    for x, y in (
        ("search_count", "click_count"),
        ("search_count", "search_click_ratio"),
        ("click_count", "search_click_ratio"),
    )
)


def _top_categories_sql(users: str, group_cols: str) -> str:
    return f"""
    SELECT {group_cols},
           row_number() OVER (PARTITION BY {group_cols} ORDER BY users DESC, category)::INT AS position,
           category, users
    FROM (SELECT {group_cols}, main_category AS category, count(*) AS users FROM {users} GROUP BY ALL)
    QUALIFY position <= 3
    """


SEGMENT_PROFILE = f"""
SELECT cluster, count(*) AS size, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(search_count) AS avg_searches, avg(click_count) AS avg_clicks,
       avg(search_click_ratio) AS avg_click_ratio
FROM {SEGMENTED} GROUP BY 1
"""

SEGMENT_TOP_CATEGORIES = _top_categories_sql(SEGMENTED, "cluster")

SEGMENT_RATIO_QUARTILES = f"""
WITH boxed AS (
    SELECT cluster, search_click_ratio AS ratio,
           quantile_cont(ratio, 0.25) OVER segment AS q1,
           quantile_cont(ratio, 0.5) OVER segment AS median,
           quantile_cont(ratio, 0.75) OVER segment AS q3
    FROM {SEGMENTED} WINDOW segment AS (PARTITION BY cluster)
)
SELECT cluster, count(*) AS size, q1, median, q3, min(ratio) FILTER (inside) AS whisker_low,
       max(ratio) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, ratio BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM boxed
)
GROUP BY ALL
"""

SEGMENT_SEARCH_HISTOGRAM = f"""
SELECT cluster, bin_high - 4 AS bin_low, bin_high, count(*) AS users
FROM (SELECT cluster, 5 * ceil(search_count / 5)::BIGINT AS bin_high FROM {SEGMENTED}) GROUP BY ALL
"""

# Computes silhouette scores directly from all pairwise distances, so it only suits small tables.
SEGMENT_SILHOUETTE = f"""
WITH points AS (SELECT * FROM ({STANDARDIZE_FEATURES}) JOIN {SEGMENTED} USING (user_id)),
distances AS (
    SELECT p.user_id, p.cluster = q.cluster AS is_own,
           avg((p.z_searches - q.z_searches) ** 2 + (p.z_clicks - q.z_clicks) ** 2
               + (p.z_ratio - q.z_ratio) ** 2) AS distance
    FROM points p JOIN points q ON p.user_id <> q.user_id GROUP BY p.user_id, p.cluster, q.cluster
),
sides AS (
    SELECT user_id, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b
    FROM distances GROUP BY 1
)
SELECT cluster, count(*) AS size,
       avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM points LEFT JOIN sides USING (user_id) GROUP BY 1
"""

SEGMENT_REVENUE = f"""
SELECT cluster, count(DISTINCT s.user_id) AS size, count(DISTINCT p.user_id) AS buyers,
       count(event_id) AS purchases, coalesce(sum(price), 0) AS revenue,
       revenue / size AS revenue_per_user
FROM {SEGMENTED} s LEFT JOIN {PURCHASES} p
ON p.user_id = s.user_id AND event_time BETWEEN TIMESTAMP '2025-06-01' AND TIMESTAMP '2025-07-01'
GROUP BY 1
"""

SEGMENT_MIGRATION = f"""
WITH may AS (
    SELECT user_id, {_CLUSTER} AS cluster
    FROM ({user_totals_sql(searches_between_sql("2025-05-02", "2025-06-01"))}) WHERE search_count > 0
)
SELECT *, 100 * users / sum(users) OVER (PARTITION BY from_cluster) AS share_pct
FROM (
    SELECT coalesce(may.cluster, -1) AS from_cluster, coalesce(june.cluster, -1) AS to_cluster,
           count(*) AS users
    FROM may FULL JOIN {SEGMENTED} june USING (user_id) GROUP BY ALL
)
"""

PAIR_CLUSTER_STATS = f"""
SELECT pair, cluster, count(*) AS size, avg(x) AS mean_x, avg(y) AS mean_y,
       stddev_pop(x) AS std_x, stddev_pop(y) AS std_y
FROM ({_PAIRED}) GROUP BY ALL
"""

PAIR_TOP_CATEGORIES = _top_categories_sql(f"({_PAIRED})", "pair, cluster")
