"""Tests that every query with a SQL equivalent returns the same result as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from aislewise.cli import get_builtin_queries
from aislewise.queries import (
    cohorts_sql,
    features_sql,
    incremental_sql,
    kpis_sql,
    loading_sql,
    quality_sql,
    search_log_sql,
    segments_sql,
    streams_sql,
)
from tests.compare import assert_matches_sql

QUERIES = get_builtin_queries()

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        kpis_sql,
        cohorts_sql,
        loading_sql,
        quality_sql,
        search_log_sql,
        features_sql,
        segments_sql,
        incremental_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
} | {
    "layout_extend": loading_sql.LAYOUT_REBUILD,
    "stream_event_load": streams_sql.EVENT_OUTCOMES_PER_DAY,
    "stream_search_ingest": streams_sql.DOCUMENTS_PER_DAY,
    "stream_weekly_active_users": kpis_sql.WEEKLY_ACTIVE_USERS,
    "stream_revenue_per_category": streams_sql.WEEKLY_CATEGORY_REVENUE,
    "stream_cohort_retention": cohorts_sql.COHORT_RETENTION,
    "stream_user_search_profiles": streams_sql.USER_SEARCH_PROFILES,
}

ORDERED_QUERIES = {
    "weekly_active_users",
    "revenue_per_category",
    "cohort_activity",
    "cohort_retention",
    "latest_searches",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, as each uses only one core.

    Broadcast joins are disabled for ``awkward_shop`` to exercise the large-table join path.
    """
    shop = request.getfixturevalue(f"{request.param}_shop")
    session = spark.newSession()
    if request.param == "awkward":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](session, shop),
            shop,
            STATEMENTS[name],
            name in ORDERED_QUERIES,
        )

    selected_queries = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(check_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
