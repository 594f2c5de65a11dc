"""File stream sources: read a landing directory or replay a stored table as a stream."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.joins import estimate_size_bytes
from aislewise.sources.schemas import Table
from aislewise.sources.scratch import scratch_folder
from aislewise.sources.tables import ShopData
from aislewise.streaming.job import StreamJob


def read_landing(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using the table's declared schema."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(table.ddl).parquet(folder)


def replay(
    shop: ShopData,
    job_factory: Callable[[], StreamJob],
    batches: int = 3,
    batch_bytes: int = 8 << 30,
) -> DataFrame:
    """Replay a full table through a streaming job and return its result.

    Uses about ``batches`` micro-batches, or more if needed to keep each within ``batch_bytes``. The
    job is stopped after its first batch, recreated and resumed from its checkpoint. Use this
    to validate a job against its batch counterpart, or to test checkpoint recovery.
    """
    initial_job = job_factory()
    stream = _table_as_stream(shop, initial_job.source, batches, batch_bytes)
    initial_job.run_one_batch(stream)

    resumed_job = job_factory()
    resumed_job.start(stream).awaitTermination()
    return resumed_job.read()


def _table_as_stream(
    shop: ShopData, table: Table, batches: int, batch_bytes: int
) -> DataFrame:
    """Stream a table's files, in place where possible.

    A file source monitors one directory and never splits a file across batches, so a table that
    spans several directories or has too few files is copied first.
    """
    spark, df = shop.spark, shop.read(table)
    paths = shop.paths(table)
    min_batches = math.ceil(estimate_size_bytes(df) / batch_bytes)
    batches = max(batches, min_batches)
    if len(paths) == 1 and len(df.inputFiles()) >= batches:
        [folder] = paths
    else:
        folder = scratch_folder(spark, f"replay-{table.name}")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            folder
        )
        df = spark.read.schema(table.ddl).parquet(folder)

    reader = spark.readStream.schema(table.ddl)
    if batches == min_batches:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    else:
        files_per_batch = max(1, round(len(df.inputFiles()) / batches))
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(*table.columns)
