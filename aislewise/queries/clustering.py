"""K-means user segments and query topics. Every fit is seeded for reproducibility."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.calendar import TimeWindow
from aislewise.operators.features import user_behaviour
from aislewise.operators.pairs import PairClusters
from aislewise.operators.segment_model import (
    SegmentModel,
    refine_archetypes,
    sweep_segment_counts,
)
from aislewise.operators.topics import query_topics
from aislewise.operators.word_vectors import word_encoder
from aislewise.plans import segmentation
from aislewise.plans.search_log import SearchLog
from aislewise.plans.segment_refresh import CURRENT_SEGMENTS, refresh_segments
from aislewise.queries import AS_OF
from aislewise.queries.features import stored_behaviour, stored_features
from aislewise.queries.search_log import last_30_days
from aislewise.sources.journal import Journal
from aislewise.sources.memory import create_local_df
from aislewise.sources.schemas import SEARCHES, Table
from aislewise.sources.scratch import scratch_folder
from aislewise.sources.tables import ShopData

_USER_COLUMNS = ("user_id", "search_count", "click_count")
_SEGMENTED_USERS = Table(
    "segmented_users",
    {
        "user_id": "string",
        "search_count": "bigint",
        "click_count": "bigint",
        "main_category": "string",
        "cluster": "int",
        "segment_name": "string",
        "segment_size": "bigint",
        "avg_searches": "double",
        "avg_clicks": "double",
        "avg_click_ratio": "double",
        "top_categories": "array<string>",
        "semantic_profile": "array<double>",
    },
)


def user_segmentation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the full segmentation and return each user with their segment's name and profile."""
    shop = ShopData(spark, data_dir)
    output_dir = scratch_folder(spark, "segmentation")
    encoder = word_encoder(shop.token_vectors)
    tables = segmentation.segment_users(shop.searches, encoder, output_dir, as_of)
    if not tables:
        return create_local_df(spark, [], _SEGMENTED_USERS.ddl)
    report = tables["segment_report"].withColumnRenamed("size", "segment_size")
    # The report has one row per cluster, so it is small enough to broadcast.
    labelled = tables["user_segments"].join(F.broadcast(report), "cluster")
    return labelled.select(*_SEGMENTED_USERS.columns)


def kmeans_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's cluster (k=5) and squared distance to its centroid."""
    _, assignments = SegmentModel.fit(
        *stored_features(ShopData(spark, data_dir), as_of)
    )
    return assignments.select(*_USER_COLUMNS, "cluster", "distance_sq")


def segment_count_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the clusters and inertia for k=2 to 8, to help choose the number of segments."""
    return sweep_segment_counts(*stored_features(ShopData(spark, data_dir), as_of))


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refine five predefined behaviour centroids on the current users, preserving cluster IDs."""
    return refine_archetypes(stored_behaviour(ShopData(spark, data_dir), as_of))


def segment_model_scoring(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit and save a model on the previous 30-day window, then reload it to score the latest."""
    shop = ShopData(spark, data_dir)
    model_dir = scratch_folder(spark, "segment-model")
    encoder = word_encoder(shop.token_vectors)
    window = TimeWindow(as_of)
    training_users = segmentation.train_model(
        shop.searches, encoder, model_dir, window.earlier(30)
    )
    scored_users = segmentation.score_users(shop.searches, encoder, model_dir, window)
    return training_users.select(
        F.lit("fit").alias("period"), *_USER_COLUMNS, "cluster"
    ).union(scored_users.select(F.lit("score"), *_USER_COLUMNS, "cluster"))


def segmentation_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit segments, refresh them with two weekly batches, and compare initial and final clusters.

    The second refresh stops after its append stage and is then resumed.
    """
    shop = ShopData(spark, data_dir)
    log_dir = scratch_folder(spark, "search-log")
    model_dir = scratch_folder(spark, "segment-model")
    encoder = word_encoder(shop.token_vectors)
    with SearchLog(spark, log_dir).journal.step("initial load") as step:
        searches = step.append(SEARCHES, shop.searches.select(*SEARCHES.columns))
    training_users = segmentation.train_model(
        searches, encoder, model_dir, TimeWindow(as_of)
    )

    first, second = (TimeWindow(as_of + timedelta(weeks=weeks)) for weeks in (1, 2))
    in_first = F.col("batch_date") < first.end.date()
    runs = (
        (in_first, first, "segments"),
        (~in_first, second, "append"),
        (~in_first, second, "segments"),
    )
    for batch_filter, window, until in runs:
        batch = shop.incoming_searches.filter(batch_filter)
        search_log = SearchLog(spark, log_dir)
        refresh_segments(
            batch, search_log, model_dir, encoder, window, str(window.end), until
        )

    initial_clusters = training_users.select(
        "user_id", F.col("cluster").alias("cluster_before")
    )
    joined = search_log.journal.table(CURRENT_SEGMENTS).join(
        initial_clusters, "user_id", "full"
    )
    return joined.select(*_USER_COLUMNS, "main_category", "cluster_before", "cluster")


def _load_user_behaviour(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return user_behaviour(last_30_days(ShopData(spark, data_dir), as_of))


def pairwise_kmeans(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's cluster (k=3) for each pair of behaviour features."""
    return PairClusters.fit(_load_user_behaviour(spark, data_dir, as_of)).assignments()


def pairwise_cluster_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the statistics, centroid, inertia and top categories of each pairwise cluster."""
    users = _load_user_behaviour(spark, data_dir, as_of)
    with Journal(spark, scratch_folder(spark, "pair-report")).step(
        "pair-wise analysis"
    ) as step:
        return segmentation.publish_pair_clusters(step, users)["pair_report"]


def query_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all distinct queries in the search log into twelve topics by embedding."""
    shop = ShopData(spark, data_dir)
    return query_topics(shop.searches, word_encoder(shop.token_vectors))
