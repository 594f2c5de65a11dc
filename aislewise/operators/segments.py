"""Profiles, names and chart data for user segments.

Input users must already have a ``cluster``, from either the fitted model or ``rule_segment``.
The cluster key has low cardinality, so each cluster holds a large share of all users. Every
metric therefore uses partial aggregation, and no cluster is shuffled into a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.calendar import TimeWindow
from aislewise.functions.ratios import percent
from aislewise.functions.text import click_count
from aislewise.operators.features import BEHAVIOUR_FEATURES
from aislewise.operators.ranking import top_per_group, with_running_total
from aislewise.operators.revenue import priced_purchases
from aislewise.operators.scaling import Scaler
from aislewise.sources.scratch import materialize

# Thresholds on segment means for assigning behaviour-based names. All comparisons are strict.
HIGH_CLICK_RATIO = 0.7
HIGH_SEARCH_COUNT = 20
LOW_CLICK_RATIO = 0.3


def rule_segment(searches: Column, clicks: Column) -> Column:
    """Return a rule-based segment id, which needs no fitting and so is comparable across periods.

    Segments 0 to 4 bucket the click ratio in steps of 0.25, with the last bucket open-ended. Heavy
    searchers get 5 to 9 instead. The result is null if there are no searches.
    """
    bucket = F.least(F.call_function("div", 4 * clicks, searches), F.lit(4))
    return F.when(
        searches > 0, bucket + F.when(searches > HIGH_SEARCH_COUNT, 5).otherwise(0)
    ).cast("int")


def with_rule_segments(users: DataFrame) -> DataFrame:
    """Add each user's ``rule_segment`` as their ``cluster``."""
    return users.withColumn(
        "cluster", rule_segment(F.col("search_count"), F.col("click_count"))
    )


def profile_segments(users: DataFrame, components: Sequence[str] = ()) -> DataFrame:
    """Compute each segment's size, share of all users and feature means.

    ``avg_click_ratio`` is the mean of the per-user ratios, and ``semantic_profile`` holds the
    mean of each of the given component columns.
    """

    def component_mean(name: str) -> Column:
        """Round near-zero means to zero so floating-point error cannot affect segment names."""
        return F.when(F.abs(F.avg(name)) < 1e-12, 0.0).otherwise(F.avg(name))

    size = F.col("size")
    semantic_profile = F.array(*map(component_mean, components))
    return (
        users.groupBy("cluster")
        .agg(
            F.count("*").alias("size"),
            F.avg("search_count").alias("avg_searches"),
            F.avg("click_count").alias("avg_clicks"),
            F.avg("search_click_ratio").alias("avg_click_ratio"),
            semantic_profile.cast("array<double>").alias("semantic_profile"),
        )
        .withColumn("share_pct", percent(size, F.sum(size).over(Window.partitionBy())))
    )


def with_segment_names(profiles: DataFrame) -> DataFrame:
    """Add ``segment_name`` using the first matching rule; segments may share a name.

    Behaviour rules take precedence, followed by the largest signed element of the semantic profile.
    ``fallback_name`` is the name the segment would get without any components.
    """
    click_ratio = F.col("avg_click_ratio")
    semantic_profile = F.col("semantic_profile")
    behaviour_name = (
        F.when(click_ratio > HIGH_CLICK_RATIO, "High-Intent Shoppers")
        .when(F.col("avg_searches") > HIGH_SEARCH_COUNT, "Research-Oriented Users")
        .when(click_ratio < LOW_CLICK_RATIO, "Window Shoppers")
    )
    top_component = F.array_position(semantic_profile, F.array_max(semantic_profile))
    topic_name = (
        F.when(top_component == 1, "Tech-Focused Users")
        .when(top_component == 2, "Fashion-Focused Users")
        .when(top_component > 2, F.format_string("Semantic Group %d", "cluster"))
    )
    default_name = F.lit("Balanced Users")
    return profiles.withColumns(
        {
            "segment_name": F.coalesce(behaviour_name, topic_name, default_name),
            "fallback_name": F.coalesce(behaviour_name, default_name),
        }
    )


def user_weight(users: DataFrame) -> Column:
    """Return each row's weight: the ``users`` column for a histogram, otherwise 1."""
    return F.col("users") if "users" in users.columns else F.lit(1)


def top_categories(
    users: DataFrame, group_cols: Sequence[str] = ("cluster",), top_n: int = 3
) -> DataFrame:
    """Return each group's top main categories by user count, breaking ties by category."""
    counts = users.groupBy(*group_cols, F.col("main_category").alias("category")).agg(
        F.sum(user_weight(users)).alias("users")
    )
    ranked = top_per_group(counts, group_cols, [F.desc("users"), "category"], top_n)
    return ranked.select(*group_cols, "position", "category", "users")


def top_category_lists(
    users: DataFrame, group_cols: Sequence[str] = ("cluster",)
) -> DataFrame:
    """Collect ``top_categories`` into ranked arrays of categories and user counts per group."""
    ranked = F.sort_array(F.collect_list(F.struct("position", "category", "users")))
    return (
        top_categories(users, group_cols)
        .groupBy(*group_cols)
        .agg(
            ranked["category"].alias("top_categories"),
            ranked["users"].alias("top_category_users"),
        )
    )


def build_segment_report(
    users: DataFrame, components: Sequence[str], histogram: DataFrame | None = None
) -> DataFrame:
    """Build a report of each segment's profile, name and top categories.

    Pass a ``histogram`` of users by cluster and main category to avoid another scan of ``users``.
    """
    profiles = with_segment_names(profile_segments(users, components)).drop(
        "fallback_name"
    )
    return profiles.join(
        top_category_lists(users if histogram is None else histogram), "cluster"
    )


def top_categories_by_segment_name(report: DataFrame) -> DataFrame:
    """Average each top category's user count in ``build_segment_report`` by segment name."""
    exploded = F.inline(F.arrays_zip("top_categories", "top_category_users"))
    return (
        report.select("segment_name", exploded.alias("category", "users"))
        .groupBy("segment_name", "category")
        .agg(F.count("*").alias("clusters"), F.avg("users").alias("avg_users"))
    )


def search_histogram(users: DataFrame, width: int = 5) -> DataFrame:
    """Count users per segment and search-count bin. Bins start at 1 and have inclusive bounds."""
    low = F.col("search_count") - (F.col("search_count") - 1) % width
    return users.groupBy(
        "cluster", low.alias("bin_low"), (low + width - 1).alias("bin_high")
    ).agg(F.sum(user_weight(users)).alias("users"))


def box_plot_stats(users: DataFrame, feature: str = "search_click_ratio") -> DataFrame:
    """Compute each segment's exact quartiles, 1.5 * IQR whiskers and outlier count.

    Spark's exact ``percentile`` holds a group's values in one buffer. To avoid that, equal values
    are grouped and ranked by a distributed running total, and a regular aggregate derives each
    quartile by linear interpolation between adjacent ranks. Only one row per cluster is broadcast.
    """
    grouped = users.groupBy("cluster", F.col(feature).cast("double").alias("value"))
    value_counts = materialize(grouped.agg(F.sum(user_weight(users)).alias("count")))
    ranked = with_running_total(
        value_counts, "reached", F.col("count"), ["value"], ["cluster"]
    )
    cluster_sizes = value_counts.groupBy("cluster").agg(F.sum("count").alias("size"))

    def quantile(probability: float) -> Column:
        position = probability * (F.col("size") - 1)
        lower, upper = (
            F.min(F.when(F.col("reached") > rank, F.col("value")))
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * (position - F.floor(position))

    quartiles = (
        ranked.join(F.broadcast(cluster_sizes), "cluster")
        .groupBy("cluster", "size")
        .agg(
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
        )
    )
    iqr_margin = 1.5 * (F.col("q3") - F.col("q1")) + 1e-9
    is_inlier = F.col("value").between(
        F.col("q1") - iqr_margin, F.col("q3") + iqr_margin
    )
    return (
        value_counts.join(F.broadcast(quartiles), "cluster")
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias("outliers"),
        )
    )


def silhouette(
    users: DataFrame, features: Sequence[str] = BEHAVIOUR_FEATURES
) -> DataFrame:
    """Compute each segment's mean silhouette score using squared distances between z-scores.

    The mean squared distance from a point to a cluster's users equals its squared distance to the
    centroid plus the cluster's variance, so one summary row per cluster replaces all pairwise
    distances. ``users`` should already be materialized.
    """
    scaler = Scaler.fit(users, features)
    points = users.select(
        "cluster", *(scaler.z_score(name).alias(name) for name in features)
    )
    variance_expr = sum(F.var_pop(name) for name in features)
    agg_exprs = [F.count("*"), variance_expr, *map(F.avg, features)]
    cluster_stats = points.groupBy("cluster").agg(*agg_exprs).collect()

    null_distance = F.lit(None).cast("double")
    intra_dists = [null_distance]
    inter_dists = [null_distance]
    for cluster, size, variance, *means in cluster_stats:
        distance = (
            sum((F.col(name) - mean) ** 2 for name, mean in zip(features, means))
            + variance
        )
        inter_dists.append(F.when(F.col("cluster") != cluster, distance))
        if size > 1:
            intra_dists.append(
                F.when(F.col("cluster") == cluster, distance * (size / (size - 1)))
            )
    distances = points.select(
        "cluster",
        F.coalesce(*intra_dists).alias("a"),
        F.array_min(F.array(*inter_dists)).alias("b"),
    )
    score = F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b"))
    return distances.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.avg(F.coalesce(score, F.lit(0.0))).alias("silhouette"),
    )


def spending_by_segment(
    users: DataFrame, events: DataFrame, products: DataFrame, window: TimeWindow
) -> DataFrame:
    """Aggregate spending per segment within a time window; segments with no purchases get zeros."""
    user_spending = (
        priced_purchases(events.filter(window.contains("event_time")), products)
        .groupBy("user_id")
        .agg(F.count("*").alias("purchases"), F.sum("price").alias("revenue"))
    )
    return (
        users.join(user_spending, "user_id", "left")
        .groupBy("cluster")
        .agg(
            F.count("*").alias("size"),
            F.count("purchases").alias("buyers"),
            F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
        .withColumn("revenue_per_user", F.col("revenue") / F.col("size"))
    )


def segment_transitions(
    searches: DataFrame, earlier: TimeWindow, later: TimeWindow
) -> DataFrame:
    """Count rule segment transitions between two time windows in one scan; -1 means no searches."""

    def segment_for_window(window: TimeWindow) -> Column:
        in_window = window.contains("search_time")
        search_count = F.count(F.when(in_window, F.col("search_query")))
        return F.coalesce(
            rule_segment(search_count, F.sum(F.when(in_window, click_count()))),
            F.lit(-1),
        )

    from_cluster_size = F.sum("users").over(Window.partitionBy("from_cluster"))
    return (
        searches.dropna(subset="user_id")
        .filter(earlier.contains("search_time") | later.contains("search_time"))
        .groupBy("user_id")
        .agg(
            segment_for_window(earlier).alias("from_cluster"),
            segment_for_window(later).alias("to_cluster"),
        )
        .filter(F.greatest("from_cluster", "to_cluster") >= 0)
        .groupBy("from_cluster", "to_cluster")
        .agg(F.count("*").alias("users"))
        .withColumn("share_pct", percent(F.col("users"), from_cluster_size))
    )
