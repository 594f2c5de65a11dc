"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources.files import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aislewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` so that repeated reads do not recompute it."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def staged(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``frame`` to a temporary Parquet table and read it back.

    Prefer this to ``materialize`` for large results that benefit from column or partition pruning,
    and for join inputs, because Spark then knows their actual size. The table is deleted when the
    application exits.
    """
    shared = Folder(frame.sparkSession, get_checkpoint_dir(frame.sparkSession))
    staged_df = _stage(shared, frame, *partition_by)
    shared.remove_own_at_exit()
    return staged_df


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like ``staged`` whose tables are deleted when the ``with`` block exits."""
    shared = Folder(spark, get_checkpoint_dir(spark))
    try:
        yield partial(_stage, shared)
    finally:
        shared.remove_own()


def _stage(shared: Folder, frame: DataFrame, *partition_by: str) -> DataFrame:
    path = f"{shared.path}/{shared.fresh('staged')}"
    frame.write.partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )
