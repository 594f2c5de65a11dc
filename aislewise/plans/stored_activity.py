"""Incremental activity reports that merge new and late-arriving events without rescanning old ones.

Distinct counts are not additive, so each report also stores the user-weeks it has already counted
and a merge adds only the new ones. This makes merges idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators import cohorts
from aislewise.operators.activity import count_weekly_users, user_weeks
from aislewise.operators.constraints import LOADED, validate_keyed_rows
from aislewise.operators.joins import prefilter_by_keys
from aislewise.plans.merging import StoredTable, upsert_totals, append_new_rows
from aislewise.session import run_concurrently
from aislewise.sources.journal import Step
from aislewise.sources.schemas import USERS, Table
from aislewise.sources.scratch import staged

WEEKLY_USERS = Table(
    "merged_weekly_users", {"week": "timestamp_ntz", "active_users": "bigint"}
)
RETENTION = Table(
    "merged_retention",
    {"cohort_month": "string", "week_number": "int", "active_users": "bigint"},
)
COHORT_SIZES = Table(
    "cohort_sizes", {"cohort_month": "string", "total_users": "bigint"}
)

_USER_WEEK = {"user_id": "string", "week": "date"}
_COUNTED_WEEKS = Table("counted_user_weeks", _USER_WEEK, ("week",))
_UNMATCHED_WEEKS = Table("unmatched_user_weeks", _USER_WEEK)
_MEMBERS = Table("cohort_members", USERS.columns)
_RETAINED = Table(
    "retained_users",
    {"user_id": "string", "week_number": "int", "cohort_month": "string"},
    ("cohort_month",),
)


def _valid_user_weeks(events: DataFrame) -> DataFrame:
    return user_weeks(events.dropna(subset=["user_id", "event_time"]))


class StoredWeeklyUsers(StoredTable):
    """Exact weekly active user counts, persisted in an output folder."""

    table = WEEKLY_USERS

    def start(self, events: DataFrame) -> None:
        """Backfill the table from historical events if it does not exist yet."""
        if self.is_new:
            self.merge(events)

    def merge(self, events: DataFrame) -> None:
        """Merge events into the weekly counts, skipping those with a null user or event time."""
        with self.journal.step("merge events") as step:
            new_user_weeks = append_new_rows(
                step, _COUNTED_WEEKS, _valid_user_weeks(events)
            )
            upsert_totals(
                step, WEEKLY_USERS, ["week"], count_weekly_users(new_user_weeks)
            )


class StoredRetention(StoredTable):
    """The eight-week retention table, persisted in an output folder."""

    table = RETENTION

    def read(self) -> DataFrame:
        return super().read().join(self.journal.read(COHORT_SIZES), "cohort_month")

    def start(self, users: DataFrame, events: DataFrame) -> None:
        """Backfill the table from historical users and events if it does not exist yet."""
        if self.is_new:
            self.merge(users, events)

    def merge_feeds(
        self, incoming_users: DataFrame, incoming_events: DataFrame
    ) -> None:
        """Merge raw feeds, keeping the first complete row for each new user."""
        validated = validate_keyed_rows(
            incoming_users, self.journal.read(_MEMBERS), "user_id"
        )
        self.merge(
            staged(validated.filter(F.col("outcome") == LOADED)), incoming_events
        )

    def merge(self, users: DataFrame, events: DataFrame) -> None:
        """Insert new users, then merge the events. Existing users are never updated.

        ``users`` must be deduplicated. Activity for an unknown user is stored as unmatched and
        counted once the user record arrives.
        """
        with self.journal.step("merge users and events") as step:
            unmatched_weeks = step.read(_UNMATCHED_WEEKS)
            members, weeks = run_concurrently(
                step.spark,
                lambda: _add_members(step, users),
                lambda: staged(
                    _valid_user_weeks(events).union(unmatched_weeks).distinct()
                ),
            )
            members = prefilter_by_keys(members, weeks, ["user_id"])
            run_concurrently(
                step.spark,
                lambda: step.replace(
                    _UNMATCHED_WEEKS, weeks.join(members, "user_id", "left_anti")
                ),
                lambda: _update_retention_counts(
                    step, cohorts.assign_week_numbers(members, weeks)
                ),
            )


def _add_members(step: Step, users: DataFrame) -> DataFrame:
    """Append new users, update the cohort sizes, and return all cohort members."""
    existing_users = prefilter_by_keys(step.read(_MEMBERS), users, ["user_id"])
    new_users = users.join(existing_users, "user_id", "left_anti").select(
        *USERS.columns
    )
    size_increments = cohorts.cohort_sizes(step.append(_MEMBERS, new_users))
    upsert_totals(step, COHORT_SIZES, ["cohort_month"], size_increments)
    return step.read(_MEMBERS)


def _update_retention_counts(step: Step, numbered_weeks: DataFrame) -> None:
    retained = numbered_weeks.filter(cohorts.in_horizon()).select(*_RETAINED.columns)
    increments = cohorts.count_retention_cells(
        append_new_rows(step, _RETAINED, retained)
    )
    upsert_totals(step, RETENTION, ["cohort_month", "week_number"], increments)
