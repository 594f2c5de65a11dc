"""Column expressions for search log fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase words, defined as maximal runs of Unicode letters or digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def normalize_query(text: Column | str) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim both ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def click_count(clicked_product_ids: Column | str = "clicked_product_ids") -> Column:
    """Return the size of a click array, including duplicates and nulls, or 0 for a null array."""
    return F.coalesce(F.array_size(clicked_product_ids), F.lit(0))
