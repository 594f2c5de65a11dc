"""The shop's event types. Matching is exact and case-sensitive: ``Purchased`` is not a purchase."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEWED = "viewed"
CARTED = "add-to-cart"
PURCHASED = "purchased"
EVENT_TYPES = (VIEWED, CARTED, PURCHASED)


def is_type(event_type: str) -> Column:
    """Return a predicate that matches events of the given type."""
    return F.col("event_type") == event_type
