"""Scalability tests covering data skew, pruning and physical plan shape."""

import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import fits_broadcast, lookup_join, prefilter_by_keys
from aislewise.operators.ranking import with_running_total
from aislewise.plans.sql_reports import KPI_STATEMENTS, run_sql
from aislewise.queries import cohorts, estimates, features, kpis, search_log, segments
from aislewise.sources.memory import create_local_df
from aislewise.sources.scratch import get_checkpoint_dir
from aislewise.sources.tables import ShopData
from tests.compare import assert_same_rows, largest_partition_share, rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed_facts(spark) -> DataFrame:
    """Return a fact table split equally among hot key 0, null keys and low-frequency keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 997)
    return spark.range(30_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, no_broadcast, skewed_facts, how):
    lookup = spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    salted = lookup_join(skewed_facts, lookup, ["key"], how)
    assert "_salt" in get_executed_plan(salted)
    assert_same_rows(salted, skewed_facts.join(lookup, "key", how))


def test_salted_lookup_reduces_hot_key_skew(
    spark, no_broadcast, configure, skewed_facts
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    lookup = spark.range(900).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert largest_partition_share(skewed_facts.join(lookup, "key", "left")) > 0.33
    assert (
        largest_partition_share(lookup_join(skewed_facts, lookup, ["key"], "left"))
        < 0.1
    )


def test_salted_lookup_reduces_duplicate_row_skew(
    spark, no_broadcast, configure, skewed_facts
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    facts = skewed_facts.repartition(32, "id").drop("id")
    lookup = spark.range(900).toDF("key")
    salted = lookup_join(facts, lookup, ["key"], "left", has_copies=True)
    assert largest_partition_share(lookup_join(facts, lookup, ["key"], "left")) > 0.33
    assert largest_partition_share(salted) < 0.1
    assert_same_rows(salted, facts)


def test_user_features_plan_has_one_scan_and_no_join(spark, sample_shop):
    plan = get_executed_plan(features.user_features(spark, sample_shop))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )


def test_plain_revenue_sql_avoids_hot_product_skew(spark, no_broadcast, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    product_id_expr = "if(id % 3 = 0, 0, id % 997) AS product_id"
    tables = {
        "shop_events": spark.range(30_000).selectExpr(
            "id AS event_id", "'purchased' AS event_type", product_id_expr
        ),
        "shop_products": spark.range(997).selectExpr(
            "id product_id", "'a' category", "2D price"
        ),
    }
    statement = KPI_STATEMENTS["revenue_per_category", "plain"]
    assert rows(run_sql(spark, tables, statement)) == [("a", 60_000.0)]
    join_sql = (
        "SELECT * " + statement[statement.index("FROM") : statement.index("GROUP BY")]
    )
    assert largest_partition_share(run_sql(spark, tables, join_sql)) < 0.12


def test_plain_revenue_sql_does_not_broadcast_salted_products(spark, sample_shop):
    shop = ShopData(spark, sample_shop)
    tables = {"shop_events": shop.events, "shop_products": shop.products}
    plain_result, cte_result = (
        run_sql(spark, tables, KPI_STATEMENTS["revenue_per_category", variant])
        for variant in ("plain", "cte")
    )
    assert fits_broadcast(shop.products)
    assert_same_rows(plain_result, cte_result)
    assert "Broadcast" not in get_executed_plan(plain_result)


def test_approx_retention_does_not_shuffle_sketches_for_large_user_tables(
    spark, sample_shop, no_broadcast
):
    assert "hll" not in get_executed_plan(
        estimates.approx_cohort_retention(spark, sample_shop)
    )


def test_fits_broadcast_depends_on_table_size(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_prefilters_large_lookup_by_small_fact_table_without_shuffle(spark):
    lookup = spark.range(10**7)
    facts = spark.range(-2, 6).select((F.col("id") % 3).alias("id"))
    filtered = prefilter_by_keys(lookup, facts, ["id"])
    assert "hashpartitioning" not in get_executed_plan(filtered)
    assert sorted(rows(filtered)) == [(0,), (1,), (2,)]
    assert prefilter_by_keys(lookup, spark.range(10**7), ["id"]) is lookup


@pytest.mark.parametrize("partitions", [1, 7])
def test_running_totals_are_exact_for_keys_beyond_double_precision(spark, partitions):
    keys = [-(2**63), *range(-20, 20), *range(2**62, 2**62 + 300), 2**63 - 1]
    values = ((key, key % 3, key % 5) for key in keys)
    df = create_local_df(spark, values, "key long, g long, n long")
    totals = with_running_total(
        df.repartition(partitions), "total", F.col("n"), ["key"], ["g"]
    )
    expected = []
    for group in range(3):
        group_keys = [key for key in keys if key % 3 == group]
        expected += zip(group_keys, accumulate(key % 5 for key in group_keys))
    assert_same_rows(totals.select("key", "total"), expected)


def test_kpi_queries_prune_columns_and_push_down_filters(spark, sample_shop, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    weekly_plan = get_executed_plan(kpis.weekly_active_users(spark, sample_shop))
    assert "ReadSchema: struct<user_id:string,event_time:timestamp_ntz>" in weekly_plan
    revenue_plan = get_executed_plan(kpis.revenue_per_category(spark, sample_shop))
    assert "ReadSchema: struct<event_type:string,product_id:string>" in revenue_plan
    assert "EqualTo(event_type,purchased)" in revenue_plan
    assert "rangepartitioning" not in weekly_plan + revenue_plan


@pytest.mark.parametrize(
    "query",
    [
        kpis.weekly_active_users,
        kpis.revenue_per_category,
        kpis.weekly_kpi_dashboard,
        kpis.rolling_active_users,
        kpis.weekly_growth_accounting,
        cohorts.cohort_retention,
        cohorts.retention_by_country,
        cohorts.retention_from_signup,
        cohorts.weekly_churn_hazard,
        search_log.distinct_queries,
        search_log.top_queries_per_category,
        segments.segment_top_categories,
        segments.segment_migration,
        features.user_features,
    ],
)
def test_events_and_searches_are_aggregated_before_any_shuffle(
    spark, sample_shop, no_broadcast, configure, query
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(query(spark, sample_shop))
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython|BroadcastExchange", plan)
    scans = list(re.finditer(r"(shop_events|user_searches)\.parquet", plan))
    assert scans
    for scan in scans:
        assert "Aggregate" in plan[: scan.start()].rpartition("Exchange")[2]


def test_user_vectors_are_built_after_final_shuffle(spark, sample_shop, no_broadcast):
    plan = get_executed_plan(features.user_features(spark, sample_shop))
    assert plan.rindex("ArrowEvalPython") < plan.index("Exchange")


def make_fake_session(master: str, conf: dict[str, str]):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_must_be_configured_on_cluster():
    yarn = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        get_checkpoint_dir(yarn)
        == yarn.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}))
    local = make_fake_session("local[2]", {})
    assert get_checkpoint_dir(local) == get_checkpoint_dir(local)
