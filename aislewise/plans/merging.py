"""Shared helpers for incremental jobs: a stored table base class, deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.joins import prefilter_by_keys
from aislewise.sources.journal import Journal, Step
from aislewise.sources.schemas import Table
from aislewise.sources.scratch import staged


class StoredTable:
    """A table persisted in an output folder with the state needed for incremental updates."""

    #: The output table exposed to readers.
    table: Table

    def __init__(self, spark: SparkSession, folder: str):
        self.journal = Journal(spark, folder)

    @property
    def is_new(self) -> bool:
        """Whether the table has yet to be created."""
        return not self.journal.has(self.table)

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self.journal.read(self.table)


def append_new_rows(step: Step, table: Table, df: DataFrame) -> DataFrame:
    """Append and return the rows of ``df`` that are not already in the table.

    ``df`` must be deduplicated and the table partitioned by a single calendar column. Only the
    partitions present in ``df`` are read, so the cost scales with the batch, not the full history.
    """
    [partition_col] = table.partition_by
    if step.has(table):
        df, columns = staged(df), list(table.columns)
        partition_values = [
            value for (value,) in df.select(partition_col).distinct().collect()
        ]
        existing = step.read(table).filter(F.col(partition_col).isin(partition_values))
        df = df.join(prefilter_by_keys(existing, df, columns), columns, "left_anti")
    return step.append(table, df.hint("rebalance", partition_col))


def upsert_totals(
    step: Step, table: Table, keys: Sequence[str], increments: DataFrame
) -> DataFrame:
    """Add ``increments`` to a table of totals, updating existing keys and inserting new ones."""
    metric_cols = [name for name in table.columns if name not in keys]
    grouped = step.read(table).unionByName(increments).groupBy(*keys)
    return step.replace(
        table, grouped.agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
