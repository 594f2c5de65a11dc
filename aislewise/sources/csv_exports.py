"""Round-trip CSV export and import of searches and user features.

The files follow RFC 4180 and are UTF-8 with a header. They are stored in the ``searches_csv`` and
``user_features_csv`` subfolders. A new export replaces the previous one when its step commits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.sources.journal import Journal, Step
from aislewise.sources.schemas import Table

SEARCHES_CSV = Table(
    "searches_csv",
    {
        "user_id": "string",
        "search_query": "string",
        "category": "string",
        "clicked_products": "int",
        "search_time": "timestamp_ntz",
    },
)
FEATURES_CSV = Table(
    "user_features_csv",
    {
        "user_id": "string",
        "search_count": "bigint",
        "click_count": "bigint",
        "search_click_ratio": "double",
        "category_counts": "array<struct<category:string,searches:bigint>>",
        "main_category": "string",
        "query_embedding": "array<double>",
    },
)

# Spark's defaults trim whitespace and escape with backslashes. Setting lineSep stops the reader
# from normalizing line breaks inside values, and setting charToEscapeQuoteEscaping to the escape
# character stops it from dropping NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark writes millisecond precision by default. Reads omit this pattern because Spark parses ISO
# timestamps fastest without one.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable, so keep them small.
_SEARCHES_PER_FILE = 2_000_000
_USERS_PER_FILE = 30_000


def export_searches(step: Step, flattened_searches: DataFrame) -> None:
    """Export flattened searches to CSV."""
    _write_csv(step, SEARCHES_CSV, flattened_searches, _SEARCHES_PER_FILE)


def read_exported_searches(journal: Journal) -> DataFrame:
    """Read the current search export. Empty strings are read as null."""
    return _read_csv(journal, SEARCHES_CSV)


def export_features(step: Step, features: DataFrame) -> None:
    """Export detailed user features to CSV, serializing category counts and embeddings as JSON."""
    _write_csv(step, FEATURES_CSV, features, _USERS_PER_FILE)


def read_exported_features(journal: Journal) -> DataFrame:
    """Read the current feature export. Features are never null, so empty fields are read as ''."""
    return _read_csv(journal, FEATURES_CSV).fillna("")


def _array_columns(table: Table) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in table.columns.items()
        if dtype.startswith("array")
    }


def _write_csv(step: Step, table: Table, df: DataFrame, rows_per_file: int) -> None:
    json_columns = {name: F.to_json(name) for name in _array_columns(table)}
    csv_df = df.select(*table.columns).withColumns(json_columns)
    writer = csv_df.write.options(
        **_CSV_OPTIONS, quoteAll=True, timestampNTZFormat=_TIME_FORMAT
    )
    writer.option("maxRecordsPerFile", rows_per_file).csv(step.export_path(table.name))


def _read_csv(journal: Journal, table: Table) -> DataFrame:
    array_types = _array_columns(table)
    csv_table = Table(
        table.name, {**table.columns, **dict.fromkeys(array_types, "string")}
    )
    reader = journal.spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    df = reader.schema(csv_table.ddl).csv(journal.paths(table.name))
    return df.withColumns(
        {name: F.from_json(name, dtype) for name, dtype in array_types.items()}
    )
