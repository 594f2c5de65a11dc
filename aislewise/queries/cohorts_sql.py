"""DuckDB reference SQL for the cohort queries."""

from aislewise.queries.kpis_sql import PURCHASES, WEEK

COHORT = "strftime(signup_date, '%Y-%m')"
WEEK_MICROS = 7 * 24 * 3600 * 10**6
WEEK_NUMBER = f"floor((epoch_us({WEEK}) - epoch_us(signup_date)) / {WEEK_MICROS})::INT"


def retention_sql(users: str, events: str) -> str:
    """Build the retention query for the given user and event relations."""
    return f"""
    SELECT cohort_month, week_number, active_users, total_users
    FROM (
        SELECT {COHORT} AS cohort_month, {WEEK_NUMBER} AS week_number,
               count(DISTINCT user_id) AS active_users
        FROM {events} JOIN {users} USING (user_id) GROUP BY ALL
    )
    JOIN (SELECT {COHORT} AS cohort_month, count(*) AS total_users FROM {users} GROUP BY ALL)
    USING (cohort_month)
    WHERE week_number BETWEEN 0 AND 7 ORDER BY 1, 2
    """


USER_COHORTS = f"""
SELECT *, {COHORT} AS cohort_month,
       date_trunc('week', signup_date + INTERVAL 7 DAY - INTERVAL 1 MICROSECOND)::DATE AS first_week
FROM shop_users
"""

USER_ACTIVE_WEEKS = f"""
SELECT user_id, {WEEK} AS activity_week, {COHORT} AS cohort_month, {WEEK_NUMBER} AS week_number,
       {WEEK_NUMBER} BETWEEN 0 AND 7 AS in_horizon, count(*) AS events
FROM shop_events JOIN shop_users USING (user_id) GROUP BY ALL
"""

COHORT_SIZES = f"""
SELECT {COHORT} AS cohort_month, count(*) AS total_users,
       count(*) FILTER (user_id IN (SELECT user_id FROM shop_events)) AS ever_active
FROM shop_users GROUP BY 1
"""

COHORT_ACTIVITY = f"""
SELECT {COHORT} AS cohort_month, {WEEK} AS activity_week, count(DISTINCT user_id) AS active_users
FROM shop_events JOIN shop_users USING (user_id) GROUP BY ALL ORDER BY 1, 2
"""

COHORT_RETENTION = retention_sql("shop_users", "shop_events")

_WEEK_COLUMNS = ", ".join(
    f"coalesce(max(active_users) FILTER (week_number = {week}), 0) AS week_{week}"
    for week in range(8)
)
RETENTION_MATRIX = (
    f"SELECT cohort_month, {_WEEK_COLUMNS} FROM ({COHORT_RETENTION}) GROUP BY 1"
)

RETENTION_PERCENTAGES = f"""
WITH cells AS ({COHORT_RETENTION}),
grid AS (
    SELECT cohort_month, unnest(range(8))::INT AS week_number
    FROM (SELECT DISTINCT cohort_month FROM cells)
)
SELECT cohort_month, week_number, coalesce(active_users, 0) AS active_users,
       100 * coalesce(active_users, 0)
           / max(active_users) FILTER (week_number = 0) OVER (PARTITION BY cohort_month)
           AS retention_pct
FROM grid LEFT JOIN cells USING (cohort_month, week_number)
"""

RETENTION_TREND = f"""
SELECT week_number, count(*) AS cohorts, avg(retention_pct) AS mean_pct,
       median(retention_pct) AS median_pct, max(retention_pct) AS best_pct,
       first(cohort_month ORDER BY retention_pct DESC, cohort_month) AS best_cohort
FROM ({RETENTION_PERCENTAGES}) WHERE retention_pct IS NOT NULL GROUP BY 1
"""

COHORT_REPORT = f"""
WITH trend AS ({RETENTION_TREND})
SELECT 'trend' AS metric, week_number, NULL::VARCHAR AS cohort_month, mean_pct AS value FROM trend
UNION ALL SELECT 'mean', 7, NULL, mean_pct FROM trend WHERE week_number = 7
UNION ALL SELECT 'median', 7, NULL, median_pct FROM trend WHERE week_number = 7
UNION ALL SELECT 'best', 7, best_cohort, best_pct FROM trend WHERE week_number = 7
"""

RETENTION_BY_COUNTRY = f"""
WITH cells AS (
    SELECT country, cohort_month, week_number, count(DISTINCT user_id) AS active
    FROM ({USER_ACTIVE_WEEKS}) JOIN shop_users USING (user_id) WHERE in_horizon GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(8))::INT AS week_number
    FROM (
        SELECT country, {COHORT} AS cohort_month, count(*) AS total_users
        FROM shop_users GROUP BY ALL
    )
    SEMI JOIN cells USING (country, cohort_month)
)
SELECT country, cohort_month, week_number, total_users, coalesce(active, 0) AS active_users,
       100 * coalesce(active, 0)
           / max(active) FILTER (week_number = 0) OVER (PARTITION BY country, cohort_month)
           AS retention_pct,
       whole.retention_pct AS cohort_pct
FROM grid LEFT JOIN cells USING (country, cohort_month, week_number)
JOIN ({RETENTION_PERCENTAGES}) whole USING (cohort_month, week_number)
"""

RETENTION_FROM_SIGNUP = f"""
WITH own_weeks AS (
    SELECT *, signup_date + to_days(7 * week_number) AS begins
    FROM (SELECT *, unnest(range(8))::INT AS week_number FROM shop_users)
    WHERE begins + INTERVAL 7 DAY <= TIMESTAMP '2025-07-01'
)
SELECT {COHORT} AS cohort_month, week_number, count(DISTINCT w.user_id) AS eligible_users,
       count(DISTINCT e.user_id) AS active_users,
       100 * active_users / eligible_users AS retention_pct
FROM own_weeks w LEFT JOIN shop_events e
ON e.user_id = w.user_id AND event_time >= begins AND event_time < begins + INTERVAL 7 DAY
GROUP BY 1, 2
"""

WEEKLY_CHURN_HAZARD = f"""
WITH latest AS (
    SELECT max(event_time) AS last_seen,
           (epoch_us(max(event_time)) - epoch_us(signup_date)) // {WEEK_MICROS} AS last_week
    FROM shop_events JOIN shop_users USING (user_id)
    WHERE event_time >= signup_date AND event_time < TIMESTAMP '2025-07-01'
    GROUP BY user_id, signup_date
),
weeks AS (
    SELECT range::INT AS week_number, count(*) AS at_risk,
           count(*) FILTER (last_week = range AND last_seen < TIMESTAMP '2025-06-03') AS churned
    FROM range(8) JOIN latest ON last_week >= range GROUP BY range
)
SELECT *, churned / at_risk AS hazard,
       product(1 - churned / at_risk) OVER (ORDER BY week_number) AS survival
FROM weeks
"""

COHORT_REVENUE_CURVE = f"""
SELECT cohort_month, month_number, buyers, revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_number) AS cumulative_revenue,
       cumulative_revenue / total_users AS revenue_per_signup
FROM (
    SELECT {COHORT} AS cohort_month,
           date_diff('month', signup_date, event_time)::INT AS month_number,
           count(DISTINCT user_id) AS buyers, sum(price) AS revenue
    FROM {PURCHASES} JOIN shop_users USING (user_id) GROUP BY ALL
)
JOIN ({COHORT_SIZES}) USING (cohort_month)
"""
