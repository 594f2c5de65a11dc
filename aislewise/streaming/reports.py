"""Streaming jobs that incrementally update the activity, revenue and search reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.calendar import week_start
from aislewise.operators import cohorts
from aislewise.operators.activity import count_weekly_users
from aislewise.operators.features import main_category, user_totals
from aislewise.operators.revenue import purchases, weekly_category_revenue
from aislewise.plans import stored_activity
from aislewise.plans.merging import upsert_totals
from aislewise.sources.journal import Journal, Step
from aislewise.sources.schemas import EVENTS, SEARCHES, Table
from aislewise.streaming.job import StreamJob, deduplicate_stream

WEEKLY_USERS = Table("streamed_weekly_users", stored_activity.WEEKLY_USERS.columns)
RETENTION = Table("streamed_retention", stored_activity.RETENTION.columns)
WEEKLY_REVENUE = Table(
    "streamed_weekly_revenue",
    {
        "week": "timestamp_ntz",
        "category": "string",
        "purchases": "bigint",
        "total_revenue": "double",
    },
)

_PROFILE_COLUMNS = {
    "search_count": "bigint",
    "click_count": "bigint",
    "search_click_ratio": "double",
    "main_category": "string",
    "last_search_time": "timestamp_ntz",
}
PROFILES = Table(
    "streamed_search_profiles",
    {"user_id": "string", **_PROFILE_COLUMNS, "version": "int"},
)


def _new_user_weeks(events: DataFrame) -> DataFrame:
    return deduplicate_stream(
        events.select("user_id", week_start("event_time").alias("week"))
    )


class WeeklyUsersStream(StreamJob):
    """Maintains exact weekly active user counts. State tracks the user-weeks already counted."""

    name = "weekly-users"
    source = EVENTS
    stateful = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _new_user_weeks(stream)

    def apply(self, step: Step, batch_df: DataFrame) -> None:
        upsert_totals(step, WEEKLY_USERS, ["week"], count_weekly_users(batch_df))

    def read(self) -> DataFrame:
        return self.journal.read(WEEKLY_USERS)


class RetentionStream(StreamJob):
    """Maintains eight-week retention. Only new user-weeks are joined to the static users table."""

    name = "retention"
    source = EVENTS
    stateful = True

    def __init__(self, journal: Journal, users: DataFrame):
        super().__init__(journal)
        self._users = users

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _new_user_weeks(stream)

    def apply(self, step: Step, batch_df: DataFrame) -> None:
        counts = cohorts.count_retention_cells(
            cohorts.assign_week_numbers(self._users, batch_df)
        )
        upsert_totals(step, RETENTION, ["cohort_month", "week_number"], counts)

    def read(self) -> DataFrame:
        return self.journal.read(RETENTION).join(
            cohorts.cohort_sizes(self._users), "cohort_month"
        )


class RevenueStream(StreamJob):
    """Maintains weekly revenue per category. Sums are additive, so the table is the only state."""

    name = "revenue"
    source = EVENTS

    def __init__(self, journal: Journal, products: DataFrame):
        super().__init__(journal)
        self._products = products

    def prepare(self, stream: DataFrame) -> DataFrame:
        return purchases(stream).select("event_type", "product_id", "event_time")

    def apply(self, step: Step, batch_df: DataFrame) -> None:
        revenue = weekly_category_revenue(batch_df, self._products)
        upsert_totals(step, WEEKLY_REVENUE, ["week", "category"], revenue)

    def read(self) -> DataFrame:
        return self.journal.read(WEEKLY_REVENUE)


class SearchProfileStream(StreamJob):
    """Maintains each user's all-time search totals, main category and latest search time.

    Upserts are merge-on-read: a batch appends a new version for each changed user, and readers
    select each user's latest. Compaction drops old versions every ``compact_every`` batches.
    """

    name = "search-profiles"
    source = SEARCHES
    stateful = True

    def __init__(self, journal: Journal, compact_every: int = 20):
        super().__init__(journal)
        self._compact_every = compact_every

    def prepare(self, stream: DataFrame) -> DataFrame:
        return user_totals(
            stream, main_category(), F.max("search_time").alias("last_search_time")
        )

    def apply(self, step: Step, batch_df: DataFrame) -> None:
        updates = batch_df.withColumn("version", F.lit(step.number))
        if len(step.paths(PROFILES.name)) < self._compact_every:
            step.append(PROFILES, updates)
        else:
            step.replace(
                PROFILES, _latest_versions(step.read(PROFILES).unionByName(updates))
            )

    def read(self) -> DataFrame:
        return _latest_versions(self.journal.read(PROFILES)).drop("version")


def _latest_versions(profiles: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*_PROFILE_COLUMNS, "version"), "version").alias("latest")
    return profiles.groupBy("user_id").agg(latest).select("user_id", "latest.*")
