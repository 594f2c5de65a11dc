"""Per-user search totals over a trailing window, with change tracking between windows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.calendar import TimeWindow
from aislewise.operators.features import user_totals
from aislewise.operators.searches import filter_recent_searches
from aislewise.plans.merging import StoredTable
from aislewise.sources.schemas import Table

_METRIC_COLUMNS = ("search_count", "click_count")
_TOTALS = Table(
    "user_search_totals",
    {
        "user_id": "string",
        **dict.fromkeys(_METRIC_COLUMNS, "bigint"),
        "action": "string",
    },
)
_DELETED = "deleted"


class StoredSearchTotals(StoredTable):
    """Totals for every user who searched in the window, persisted in an output folder.

    Late-arriving data and compaction change the log within the stored window, and searches have no
    ingestion timestamp. Advancing therefore recomputes the totals and diffs them with the old ones.
    """

    table = _TOTALS

    @property
    def window(self) -> TimeWindow | None:
        """The window that the stored totals cover."""
        metadata = self.journal.notes.get("window")
        return metadata and TimeWindow(
            datetime.fromisoformat(metadata["as_of"]), metadata["days"]
        )

    def read(self) -> DataFrame:
        return self.changes().filter(F.col("action") != _DELETED).drop("action")

    def changes(self) -> DataFrame:
        """Return the totals with the latest update's ``action``; deleted users have null totals."""
        return self.journal.read(_TOTALS)

    def advance(self, searches: DataFrame, window: TimeWindow) -> None:
        """Recompute totals for ``window`` and record the changes, unless it is already current."""
        if window == self.window:
            return
        metrics = F.struct(*_METRIC_COLUMNS)
        old = F.col("old")
        new = F.col("new")
        previous = self.read().select("user_id", metrics.alias("old"))
        current = user_totals(filter_recent_searches(searches, window)).select(
            "user_id", metrics.alias("new")
        )
        action = (
            F.when(new.isNull(), _DELETED)
            .when(old.isNull(), "inserted")
            .when(old != new, "updated")
            .otherwise("unchanged")
        )
        joined = previous.join(current, "user_id", "full")
        with self.journal.step(f"advance to {window.end}") as step:
            step.replace(
                _TOTALS, joined.select("user_id", "new.*", action.alias("action"))
            )
            step.notes["window"] = {
                "as_of": window.end.isoformat(),
                "days": window.days,
            }
