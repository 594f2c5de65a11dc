"""Daily or weekly user activity, packed into bitmasks for shuffles and joins.

One mask covers 64 consecutive periods, so a year of weekly activity takes one or two rows per user
regardless of event count. Masks are merged with bitwise OR, which Spark applies map-side. They are
exploded to one row per period only after the last shuffle by user, so each period's row count is
its distinct user count.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.calendar import day_of

_MASK_BITS = 64
_REFERENCE_MONDAY = date(2001, 1, 1)


@dataclass(frozen=True)
class Grain:
    """A time grain of ``days`` days. ``name`` is the column holding each period's start date."""

    name: str
    days: int

    def pack(self, events: DataFrame) -> DataFrame:
        """Aggregate events into one activity ``mask`` per ``user_id`` and ``mask_start``.

        Bit n is set if the user was active n periods after ``mask_start``.
        """
        event_date = day_of("event_time")
        day_offset = F.pmod(
            F.datediff(event_date, F.lit(_REFERENCE_MONDAY)), _MASK_BITS * self.days
        )
        period_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.col("_bit")
        )
        return (
            events.select(
                "user_id",
                F.date_sub(event_date, day_offset).alias("mask_start"),
                (day_offset / self.days).cast("int").alias("_bit"),
            )
            .groupBy("user_id", "mask_start")
            .agg(F.bit_or(period_mask).alias("mask"))
        )

    def is_active(self, period_start: Column) -> Column:
        """Return whether a row's mask covers ``period_start`` and has that period's bit set."""
        bit_index = (F.datediff(period_start, "mask_start") / self.days).cast("int")
        return F.when(
            bit_index.between(0, _MASK_BITS - 1), F.bit_get("mask", bit_index) == 1
        ).otherwise(False)

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Explode each mask into one row per active period, keeping all other columns."""
        return (
            packed.withColumn(
                "_bit", F.explode(F.sequence(F.lit(0), F.lit(_MASK_BITS - 1)))
            )
            .filter(F.bit_get("mask", "_bit") == 1)
            .withColumn(self.name, F.date_add("mask_start", F.col("_bit") * self.days))
            .drop("mask_start", "mask", "_bit")
        )


DAYS = Grain("activity_day", 1)
WEEKS = Grain("week", 7)
