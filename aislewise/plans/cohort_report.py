"""End-to-end cohort analysis job that scans the events once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators import cohorts
from aislewise.sources.journal import Journal
from aislewise.sources.scratch import materialize


def publish_cohort_report(
    users: DataFrame,
    events: DataFrame,
    output_dir: str,
    weeks: int = cohorts.HORIZON_WEEKS,
) -> dict[str, DataFrame]:
    """Publish weekly activity, both retention matrices and the summary, and return them by name."""
    counts = materialize(cohorts.activity_counts(users, events))
    weekly_activity = counts.groupBy("cohort_month", "activity_week").agg(
        F.sum("active_users").alias("active_users")
    )
    matrix = cohorts.pivot_weeks(counts, weeks)
    trend = cohorts.retention_trend(cohorts.retention_percentages(matrix))
    with Journal(users.sparkSession, output_dir).step("cohort report") as step:
        return step.publish(
            {
                "cohort_activity": weekly_activity,
                "retention_counts": matrix,
                "retention_percentages": cohorts.percentage_matrix(matrix),
                "retention_summary": cohorts.retention_summary(trend, weeks),
            }
        )
