"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import pytest
from pyspark.sql import functions as F

from aislewise.operators.sketches import estimate_weekly_users
from aislewise.queries import cohorts_sql, estimates, features_sql, kpis_sql
from tests.compare import rows, run_sql

EXACT_REACH = """
SELECT grain, period_start, category, count(*), count(DISTINCT user_id)
FROM (
    SELECT user_id, category, unnest(['week', 'month', 'all']) AS grain,
           unnest([date_trunc('week', event_time), date_trunc('month', event_time), NULL])::DATE
           AS period_start
    FROM shop_events JOIN shop_products USING (product_id)
)
GROUP BY grain, period_start, ROLLUP (category)
"""


def approx_count(count: int):
    return pytest.approx(count, rel=0.05)


def index_by_key(result, num_key_columns: int) -> dict[tuple, tuple]:
    result_rows = rows(result)
    by_key = {row[:num_key_columns]: row[num_key_columns:] for row in result_rows}
    assert len(by_key) == len(result_rows)
    return by_key


def test_weekly_user_and_buyer_estimates_within_tolerance(spark, any_shop):
    exact_sql = f"""
        SELECT {kpis_sql.WEEK}, count(*), count(DISTINCT user_id),
               count(DISTINCT user_id) FILTER (event_type = 'purchased')
        FROM shop_events GROUP BY 1
    """
    expected = {
        (week,): (events, approx_count(users), approx_count(buyers))
        for week, events, users, buyers in rows(run_sql(any_shop, exact_sql))
    }
    assert (
        index_by_key(estimates.approx_weekly_active_users(spark, any_shop), 1)
        == expected
    )


def test_error_bound_holds_at_high_cardinality(spark):
    events = spark.range(2_000_000).select(
        F.col("id").cast("string").alias("user_id"),
        F.lit("viewed").alias("event_type"),
        F.expr("TIMESTAMP_NTZ '2025-01-06' + id % 20 * INTERVAL 7 DAYS").alias(
            "event_time"
        ),
    )
    weekly = [row[1:] for row in rows(estimate_weekly_users(events))]
    assert weekly == [(100_000, approx_count(100_000), 0)] * 20


def test_active_users_rollup_from_stored_sketches_within_tolerance(spark, any_shop):
    exact = index_by_key(run_sql(any_shop, EXACT_REACH), 3)
    expected = {
        key: (events, approx_count(users)) for key, (events, users) in exact.items()
    }
    assert (
        index_by_key(estimates.approx_active_users_rollup(spark, any_shop), 3)
        == expected
    )


def test_cohort_retention_estimates_within_tolerance(spark, any_shop):
    actual = index_by_key(estimates.approx_cohort_retention(spark, any_shop), 2)
    exact = index_by_key(run_sql(any_shop, cohorts_sql.COHORT_RETENTION), 2)
    assert actual.keys() == exact.keys()
    for (cohort, week), (total, active, percentage) in actual.items():
        assert (active, total) == (
            approx_count(exact[cohort, week][0]),
            exact[cohort, week][1],
        )
        assert percentage == (
            100 * active / actual[cohort, 0][1] if (cohort, 0) in actual else None
        )


def test_quartiles_are_observed_values_within_rank_tolerance(spark, any_shop):
    users = run_sql(any_shop, f"FROM {features_sql.BEHAVIOUR}").to_pandas()
    quartiles = index_by_key(estimates.approx_feature_quartiles(spark, any_shop), 2)
    assert len(quartiles) == 3 * users["main_category"].nunique()
    for (category, feature), (size, *estimated) in quartiles.items():
        values = users[users["main_category"] == category][feature]
        assert size == len(values) and estimated == sorted(estimated)
        for quantile, value in zip((0.25, 0.5, 0.75), estimated):
            assert (values == value).any()
            assert (values < value).sum() <= (quantile + 0.01) * size + 1
            assert (values <= value).sum() >= (quantile - 0.01) * size - 1
