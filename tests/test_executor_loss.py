"""Tests that multi-step jobs recover from executor loss between any two steps."""

import pytest
from pyspark.sql import SparkSession

from aislewise.queries import clustering, kpis, loading, search_log, segments
from tests.compare import assert_same_rows, rows


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all executor-local state: shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        spark_env.blockManager().master().removeRdd(cached_rdd.id(), True)


@pytest.mark.parametrize(
    "query",
    [
        loading.event_id_assignment,
        kpis.category_funnel,
        search_log.search_purchase_attribution,
        segments.segment_ratio_quartiles,
        clustering.kmeans_segments,
        clustering.query_topic_clusters,
    ],
)
def test_results_survive_executor_loss(
    spark, awkward_shop, no_broadcast, monkeypatch, query
):
    expected = rows(query(spark, awkward_shop))

    def with_executor_loss(action):
        def wrapper(*args):
            result = action(*args)
            simulate_executor_loss(spark)
            return result

        return wrapper

    dataframe_cls = type(spark.range(0))
    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_executor_loss(getattr(dataframe_cls, name))
        )
    assert_same_rows(query(spark, awkward_shop), expected)
