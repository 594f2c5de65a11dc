"""Read and write searches as JSON Lines files, for exchange with document stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.schemas import SEARCHES

# Spark writes millisecond precision by default. Reads omit the pattern to accept any precision.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def append_documents(searches: DataFrame, folder: str) -> None:
    """Append one document per search in new files. They have no IDs, so reruns add duplicates."""
    searches.select(*SEARCHES.columns).write.mode("append").options(
        **_JSON_OPTIONS
    ).json(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``append_documents``, failing on any malformed document."""
    return spark.read.schema(SEARCHES.ddl).option("mode", "FAILFAST").json(folder)


def read_raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read text files, returning each non-blank line as the ``body`` of a raw document.

    Lines are not parsed here, so a malformed line cannot affect others. They carry no feed
    metadata, so ``doc_seq`` and ``batch_date`` are null.
    """
    lines = spark.read.text(folder, recursiveFileLookup=True)
    return lines.filter(F.col("value").rlike(r"[^ \t]")).select(
        F.lit(None).cast("bigint").alias("doc_seq"),
        F.lit(None).cast("date").alias("batch_date"),
        F.col("value").alias("body"),
    )
