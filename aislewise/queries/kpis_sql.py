"""DuckDB reference SQL for the active-user and revenue queries."""

WEEK = "date_trunc('week', event_time)::TIMESTAMP"
PURCHASES = """(
    SELECT * FROM shop_events JOIN shop_products USING (product_id) WHERE event_type = 'purchased'
)"""

WEEKLY_ACTIVE_USERS = f"""
SELECT {WEEK} AS week, count(DISTINCT user_id) AS active_users
FROM shop_events GROUP BY ALL ORDER BY 1
"""

REVENUE_PER_CATEGORY = f"""
SELECT category, sum(price) AS total_revenue FROM {PURCHASES} GROUP BY ALL ORDER BY 2 DESC, 1
"""

KPI_SQL_REPORT = f"""
SELECT kpi, unnest(['plain', 'cte']) AS form, label, value FROM (
    SELECT 'weekly_active_users' AS kpi, strftime(week, '%Y-%m-%d') AS label,
           active_users::DOUBLE AS value
    FROM ({WEEKLY_ACTIVE_USERS})
    UNION ALL
    SELECT 'revenue_per_category', category, total_revenue FROM ({REVENUE_PER_CATEGORY})
)
"""

PRICED_PURCHASES = f"""
SELECT event_id, user_id, product_id, event_time, {WEEK} AS week, category, price FROM {PURCHASES}
"""

WEEKLY_KPI_DASHBOARD = f"""
WITH weekly AS (
    SELECT {WEEK} AS week,
           count(DISTINCT user_id) AS active_users,
           count(*) FILTER (event_type = 'viewed') AS views,
           count(*) FILTER (event_type = 'add-to-cart') AS carts,
           count(*) FILTER (event_type = 'purchased') AS purchases,
           count(DISTINCT user_id) FILTER (event_type = 'purchased') AS buyers,
           coalesce(sum(price) FILTER (event_type = 'purchased'), 0) AS revenue
    FROM shop_events LEFT JOIN shop_products USING (product_id) GROUP BY ALL
)
SELECT w.*, w.revenue / w.active_users AS revenue_per_user,
       100 * (w.active_users - p.active_users) / p.active_users AS active_change_pct
FROM weekly w LEFT JOIN weekly p ON p.week = w.week - INTERVAL 7 DAY
"""

ROLLING_ACTIVE_USERS = """
WITH visits AS (SELECT DISTINCT user_id, event_time::DATE AS visited FROM shop_events),
days AS (
    SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE AS activity_day
    FROM visits
)
SELECT activity_day,
       count(DISTINCT user_id) FILTER (visited = activity_day) AS users_1d,
       count(DISTINCT user_id) FILTER (visited > activity_day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       users_1d / nullif(users_30d, 0) AS stickiness
FROM days LEFT JOIN visits ON visited BETWEEN activity_day - 29 AND activity_day
GROUP BY activity_day
"""

WEEKLY_GROWTH_ACCOUNTING = f"""
WITH visits AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS first_week
    FROM (SELECT DISTINCT user_id, {WEEK} AS week FROM shop_events)
),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week FROM visits),
states AS (
    SELECT week, first_week, first_week IS NOT NULL AS active, coalesce(was, false) AS was_active
    FROM visits FULL JOIN (SELECT user_id, week + INTERVAL 7 DAY AS week, true AS was FROM visits)
    USING (user_id, week)
)
SELECT week,
       count(*) FILTER (active) AS active_users,
       count(*) FILTER (week = first_week) AS new_users,
       count(*) FILTER (active AND was_active) AS retained_users,
       count(*) FILTER (week > first_week AND NOT was_active) AS returning_users,
       count(*) FILTER (was_active AND NOT active) AS lost_users
FROM weeks LEFT JOIN states USING (week) GROUP BY week
"""

REVENUE_ROLLUP = f"""
SELECT purchase_month, country, category,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(price) AS revenue
FROM (
    SELECT *, strftime(event_time, '%Y-%m') AS purchase_month
    FROM {PURCHASES} JOIN shop_users USING (user_id)
)
GROUP BY CUBE (purchase_month, country, category) HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY purchases DESC, product_id)::INT
           AS position,
       product_id, purchases, buyers, revenue,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS share_pct
FROM (
    SELECT category, product_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
           sum(price) AS revenue
    FROM {PURCHASES} GROUP BY ALL
)
QUALIFY position <= 10
"""

CATEGORY_FUNNEL = """
WITH views AS (
    SELECT user_id, product_id, min(event_time) AS viewed_at
    FROM shop_events WHERE event_type = 'viewed' GROUP BY ALL
),
carts AS (
    SELECT user_id, product_id, min(event_time) AS carted_at
    FROM shop_events JOIN views USING (user_id, product_id)
    WHERE event_type = 'add-to-cart' AND event_time >= viewed_at GROUP BY ALL
),
buys AS (
    SELECT user_id, product_id, min(event_time) AS bought_at
    FROM shop_events JOIN carts USING (user_id, product_id)
    WHERE event_type = 'purchased' AND event_time >= carted_at GROUP BY ALL
)
SELECT category, count(*) AS viewed_pairs, count(carted_at) AS carted_pairs,
       count(bought_at) AS purchased_pairs, carted_pairs / viewed_pairs AS cart_rate,
       purchased_pairs / nullif(carted_pairs, 0) AS purchase_rate
FROM views LEFT JOIN carts USING (user_id, product_id) LEFT JOIN buys USING (user_id, product_id)
JOIN shop_products USING (product_id) GROUP BY category
"""
