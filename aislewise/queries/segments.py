"""Reports on the rule-based segments of the last 30 days, which need no fitted model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.calendar import TimeWindow
from aislewise.operators import pairs, segments
from aislewise.operators.features import user_behaviour
from aislewise.operators.segments import with_rule_segments
from aislewise.queries import AS_OF
from aislewise.queries.features import projected_features, stored_behaviour
from aislewise.queries.search_log import last_30_days
from aislewise.sources.tables import ShopData


def _users(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return with_rule_segments(
        user_behaviour(last_30_days(ShopData(spark, data_dir), as_of))
    )


def _users_and_components(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> tuple[DataFrame, list[str]]:
    users, projection = projected_features(ShopData(spark, data_dir), as_of)
    return with_rule_segments(users), projection.names


def segment_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each segment's size, share of all users, and mean searches, clicks and click ratio."""
    return segments.profile_segments(_users(spark, data_dir, as_of)).select(
        "cluster", "size", "share_pct", "avg_searches", "avg_clicks", "avg_click_ratio"
    )


def segment_names(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each segment's semantic profile and a name derived from its metrics."""
    profiles = segments.profile_segments(*_users_and_components(spark, data_dir, as_of))
    return segments.with_segment_names(profiles).drop("size", "share_pct", "avg_clicks")


def segment_top_categories(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the three most common main categories in each segment."""
    return segments.top_categories(_users(spark, data_dir, as_of))


def segment_name_categories(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the user count per top category, averaged over segments with the same name."""
    report = segments.build_segment_report(
        *_users_and_components(spark, data_dir, as_of)
    )
    return segments.top_categories_by_segment_name(report)


def segment_ratio_quartiles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute exact box-plot statistics of the click ratio for each segment."""
    return segments.box_plot_stats(_users(spark, data_dir, as_of))


def segment_search_histogram(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count users per segment and search-count bin of width five, for a stacked histogram."""
    return segments.search_histogram(_users(spark, data_dir, as_of))


def segment_points(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return user coordinates for three behaviour scatter plots and one component scatter plot."""
    return pairs.scatter_points(*_users_and_components(spark, data_dir, as_of))


def segment_silhouette(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the mean silhouette score over all users in each segment."""
    users = stored_behaviour(ShopData(spark, data_dir), as_of)
    return segments.silhouette(with_rule_segments(users))


def segment_revenue(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate purchases and revenue per segment over the 30 days used for segmentation."""
    shop = ShopData(spark, data_dir)
    users = _users(spark, data_dir, as_of)
    return segments.spending_by_segment(
        users, shop.events, shop.products, TimeWindow(as_of)
    )


def segment_migration(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count user transitions between segments from the previous 30 days to the last 30."""
    window = TimeWindow(as_of)
    return segments.segment_transitions(
        ShopData(spark, data_dir).searches, window.earlier(30), window
    )


def pair_cluster_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the size, means and standard deviations per feature pair and rule-based cluster."""
    return pairs.cluster_statistics(
        pairs.assign_rule_based_clusters(_users(spark, data_dir, as_of))
    )


def pair_top_categories(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the three most common main categories per feature pair and rule-based cluster."""
    assignments = pairs.assign_rule_based_clusters(_users(spark, data_dir, as_of))
    return segments.top_categories(assignments, ["pair", "cluster"])
