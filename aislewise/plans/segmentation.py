"""Segmentation jobs: build named segments from the search log and score with a saved model."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.calendar import TimeWindow
from aislewise.operators import segments
from aislewise.operators.embedding import QueryEncoder
from aislewise.operators.pairs import PairClusters, scatter_points
from aislewise.operators.pca import NUM_COMPONENTS
from aislewise.operators.searches import flatten, filter_recent_searches
from aislewise.operators.segment_model import (
    NUM_SEGMENTS,
    SegmentModel,
    behaviour_histogram,
)
from aislewise.operators.vector_format import VectorFormat
from aislewise.session import run_concurrently
from aislewise.sources.csv_exports import export_features, export_searches
from aislewise.sources.journal import Journal, Step
from aislewise.sources.scratch import materialize, staged

_MODEL = "segment_model"

_log = logging.getLogger(__name__)


def segment_users(
    searches: DataFrame,
    encoder: QueryEncoder,
    output_dir: str,
    as_of: datetime,
    days: int = 30,
    components: int = NUM_COMPONENTS,
    clusters: int = NUM_SEGMENTS,
) -> dict[str, DataFrame]:
    """Segment the users who searched in the ``days`` up to ``as_of``, and publish all results.

    Writes CSV exports of the searches and features, the model and the result tables to
    ``output_dir``. Returns the tables keyed by name: assignments, the segment report, explained
    variance, chart data and the pairwise analysis. If the window has no searches, returns an empty
    dict and leaves the previous results in place.
    """
    spark = searches.sparkSession
    searches = staged(
        flatten(filter_recent_searches(searches, TimeWindow(as_of, days)))
    )
    features = materialize(encoder.pack_users(searches, category_counts=True))
    if features.isEmpty():
        _log.warning("nobody searched in the %d days up to %s", days, as_of)
        return {}

    expanded_features = encoder.format.expand(features, "query_embedding")
    with Journal(spark, output_dir).step(f"segmentation as of {as_of}") as step:
        segment_tables, pair_tables, *_ = run_concurrently(
            spark,
            lambda: _publish_segments(
                step, features, encoder.format, components, clusters
            ),
            lambda: publish_pair_clusters(step, features),
            lambda: export_searches(step, searches),
            lambda: export_features(step, expanded_features),
        )
    return {**segment_tables, **pair_tables}


def _publish_segments(
    step: Step,
    features: DataFrame,
    vector_format: VectorFormat,
    components: int,
    clusters: int,
) -> dict[str, DataFrame]:
    spark = features.sparkSession
    features = features.drop("category_counts")
    model, assignments = SegmentModel.fit(features, vector_format, components, clusters)
    projection = model.space.projection
    _save_model(step, model)
    step.notes["variance kept"] = float(projection.variance_ratios.sum())

    histogram = behaviour_histogram(assignments, "cluster", "main_category")
    report, quartiles = run_concurrently(
        spark,
        lambda: materialize(
            segments.build_segment_report(assignments, projection.names, histogram)
        ),
        lambda: segments.box_plot_stats(histogram),
    )
    return step.publish(
        {
            "chart_ratio_quartiles": quartiles,
            "user_segments": assignments,
            "segment_report": report,
            "explained_variance": projection.explained_variance(spark),
            "chart_shares": report.select(
                "cluster", "segment_name", "size", "share_pct"
            ),
            "chart_points": scatter_points(assignments, projection.names),
            "chart_categories": segments.top_categories_by_segment_name(report),
            "chart_search_histogram": segments.search_histogram(histogram),
        }
    )


def publish_pair_clusters(step: Step, users: DataFrame) -> dict[str, DataFrame]:
    """Cluster users on each pair of behaviour features; write the assignments and the report."""
    clusters = PairClusters.fit(users)
    return step.publish(
        {"pair_clusters": clusters.assignments(), "pair_report": clusters.report()}
    )


def train_model(
    searches: DataFrame,
    encoder: QueryEncoder,
    output_dir: str,
    window: TimeWindow,
    components: int = NUM_COMPONENTS,
    clusters: int = NUM_SEGMENTS,
) -> DataFrame:
    """Fit and save a model, then publish and return the training users' cluster assignments."""
    features = materialize(encoder.pack_users(filter_recent_searches(searches, window)))
    model, assignments = SegmentModel.fit(
        features, encoder.format, components, clusters
    )
    with Journal(searches.sparkSession, output_dir).step(
        f"training as of {window.end}"
    ) as step:
        _save_model(step, model)
        return step.publish({"user_segments": assignments})["user_segments"]


def score_users(
    searches: DataFrame, encoder: QueryEncoder, output_dir: str, window: TimeWindow
) -> DataFrame:
    """Score the window's users with the model in ``output_dir``; publish and return the labels."""
    spark = searches.sparkSession
    features = encoder.pack_users(filter_recent_searches(searches, window))
    scored = load_model(spark, output_dir).score(features, encoder.format)
    with Journal(spark, output_dir).step(f"scoring as of {window.end}") as step:
        return step.publish({"scored_users": scored})["scored_users"]


def load_model(spark: SparkSession, output_dir: str) -> SegmentModel:
    """Load the model saved in ``output_dir`` by the latest segmentation or training run."""
    paths = Journal(spark, output_dir).paths(_MODEL)
    if not paths:
        raise FileNotFoundError(f"no segment model has been saved in {output_dir}")
    return SegmentModel.load(spark, paths[0])


def _save_model(step: Step, model: SegmentModel) -> None:
    step.clear(_MODEL)
    model.save(step.spark, step.new_path(_MODEL))
