"""Small-file access on any file system Spark supports: local, HDFS or an object store."""

import os
import uuid
from collections.abc import Collection
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API.

    Never overwrites files, and only deletes paths that this instance allocated with ``fresh``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, subfolder: str = "") -> list[str]:
        """Return a subfolder's sorted non-hidden entries, or an empty list if it does not exist."""
        folder = self._at(subfolder)
        if not self._system.exists(folder):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(folder)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read(self, name: str) -> bytes:
        """Read an entire file as bytes."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._system.exists(self._at(name))

    def fresh(self, prefix: str) -> str:
        """Allocate a unique name for the caller to write to, and track it for cleanup."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def remove_own(self, keep: Collection[str] = ()) -> list[str]:
        """Delete paths allocated by ``fresh``, except ``keep``, and return the deleted names."""
        return [
            name for name in sorted(self._made.difference(keep)) if self._remove(name)
        ]

    def _remove(self, name: str) -> bool:
        removed = self._system.delete(self._at(name), True)
        self._made.remove(name)
        return removed

    def remove_own_at_exit(self) -> None:
        """Mark paths allocated by ``fresh`` for deletion when the application exits."""
        for name in self._made:
            self._system.deleteOnExit(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination exists."""
        self._system.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            error_type = FileExistsError if self.exists(new_name) else OSError
            raise error_type(f"could not create {new_name} in {self.path}")

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists.

        Exactly one concurrent writer succeeds on local file systems and HDFS. Object stores without
        atomic rename only detect a conflict if the file existed before the attempt began.
        """
        temp_name = self.fresh(".draft")
        try:
            with closing(self._system.create(self._at(temp_name), False)) as stream:
                stream.write(content)
            if self._system.getScheme() == "file":
                # A local rename would overwrite the destination; a hard link fails if it exists.
                self._system.mkdirs(self._at(name).getParent())
                os.link(self._local_path(temp_name), self._local_path(name))
            else:
                self.rename(temp_name, name)
        finally:
            self._remove(temp_name)

    def _local_path(self, name: str) -> str:
        return self._system.makeQualified(self._at(name)).toUri().getPath()
