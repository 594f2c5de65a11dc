"""Readers for the shop's tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources import schemas
from aislewise.sources.journal import Journal
from aislewise.sources.schemas import Table


@dataclass(frozen=True)
class ShopData:
    """A directory of tables, each a Parquet file or directory named ``<table>.parquet``.

    Also supports a load's output directory: tables tracked by its journal are read through it.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def _journal(self) -> Journal:
        return Journal(self.spark, self.folder)

    def paths(self, table: Table) -> list[str]:
        """Return the file or directory paths of a table."""
        if self._journal.has(table):
            return self._journal.paths(table.name)
        return [f"{self.folder}/{table.name}.parquet"]

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job.

        Undeclared columns, such as discovered partition columns, are dropped.
        """
        if self._journal.has(table):
            return self._journal.read(table)
        return (
            self.spark.read.schema(table.ddl)
            .parquet(*self.paths(table))
            .select(*table.columns)
        )

    def read_strictly(self, table: Table) -> DataFrame:
        """Read a table after validating that its files match the declared schema exactly."""
        if self._journal.has(table):
            return self._journal.read(table)
        return table.require(self.spark.read.parquet(*self.paths(table)))

    def present_tables(self) -> dict[str, DataFrame]:
        """Return the directory's existing input tables and job output tables, keyed by name."""
        file_names = self._journal.root.names()
        inputs = (
            table
            for table in schemas.ALL_TABLES
            if f"{table.name}.parquet" in file_names
        )
        return {
            table.name: self.read(table)
            for table in (*inputs, *self._journal.declared.values())
        }

    @property
    def users(self) -> DataFrame:
        return self.read(schemas.USERS)

    @property
    def products(self) -> DataFrame:
        return self.read(schemas.PRODUCTS)

    @property
    def events(self) -> DataFrame:
        return self.read(schemas.EVENTS)

    @property
    def searches(self) -> DataFrame:
        """The search log, including the partition column when read from compaction output."""
        is_compacted = self._journal.has(schemas.SEARCHES_BY_DAY)
        if is_compacted and not self._journal.has(schemas.SEARCHES):
            return self.read(schemas.SEARCHES_BY_DAY)
        return self.read(schemas.SEARCHES)

    @property
    def token_vectors(self) -> DataFrame:
        return self.read(schemas.TOKEN_VECTORS)

    @property
    def encoder_vocab(self) -> DataFrame:
        return self.read(schemas.ENCODER_VOCAB)

    @property
    def encoder_weights(self) -> DataFrame:
        return self.read(schemas.ENCODER_WEIGHTS)

    @property
    def incoming_users(self) -> DataFrame:
        return self.read(schemas.INCOMING_USERS)

    @property
    def incoming_products(self) -> DataFrame:
        return self.read(schemas.INCOMING_PRODUCTS)

    @property
    def incoming_events(self) -> DataFrame:
        return self.read(schemas.INCOMING_EVENTS)

    @property
    def incoming_searches(self) -> DataFrame:
        return self.read(schemas.INCOMING_SEARCHES)
