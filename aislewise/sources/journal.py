"""A commit log that makes a job's writes atomic and safe to retry.

A job writes plain Parquet to new folders, then commits a small JSON record listing each table's
current folders. Readers use the latest record, so partial writes from a failed job are never
visible, and a restarted job can see what has been committed. Replacing a table points it at a new
folder without deleting the old data. Each output folder supports a single writer at a time.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.session import run_concurrently
from aislewise.sources.files import Folder
from aislewise.sources.memory import create_local_df
from aislewise.sources.schemas import SchemaMismatch, Table

_JOURNAL_DIR = "_journal"

# Holds staged exports until they are committed, and archived exports after they are replaced.
_EXPORTS_DIR = "other_exports"

# For full copies of the events table, whose string IDs compress poorly with Spark's default codec.
HIGH_COMPRESSION_CODEC = "zstd"


class Snapshot:
    """A point-in-time view of an output folder.

    ``folders`` maps each table, export and model to its data folders, ``declared`` holds the
    schemas of the Parquet tables, and ``notes`` holds small JSON values of job metadata.
    """

    def __init__(
        self,
        root: Folder,
        folders: Mapping[str, list[str]],
        declared: Mapping[str, Table],
        notes: Mapping[str, Any],
    ):
        self.spark = root.spark
        self.root = root
        self.folders = {name: list(paths) for name, paths in folders.items()}
        self.declared = dict(declared)
        self.notes = dict(notes)

    def has(self, table: Table) -> bool:
        """Return whether a table exists, even if it is empty."""
        return table.name in self.folders

    def paths(self, name: str) -> list[str]:
        """Return the full paths of a table's data folders, for reading with external tools."""
        return [f"{self.root.path}/{folder}" for folder in self.folders.get(name, [])]

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written."""
        return self.read_folders(table, self.folders.get(table.name, []))

    def table(self, name: str) -> DataFrame:
        """Read an existing table by name, using its recorded schema."""
        if name not in self.declared:
            raise LookupError(
                f"{self.root.path} has no table {name}, only {sorted(self.declared)}"
            )
        return self.read(self.declared[name])

    def routed(self, table: Table, source: str) -> DataFrame:
        """Read only the rows that ``Step.route`` wrote to a table from ``source``."""
        folders = self.folders.get(table.name, [])
        source_folders = [
            folder for folder in folders if folder.startswith(f"from_{source}/")
        ]
        return self.read_folders(table, source_folders)

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given ``folders`` of a table, such as those added since a job last ran."""
        if not folders:
            return create_local_df(self.spark, [], table.ddl)
        reader = self.spark.read.schema(table.ddl)
        if table.partition_by:
            reader = reader.option("basePath", f"{self.root.path}/{table.name}")
        paths = (f"{self.root.path}/{folder}" for folder in folders)
        return reader.parquet(*paths).select(*table.columns)


class Journal(Snapshot):
    """An output folder as of its latest commit. ``commits`` is the number of commits so far."""

    def __init__(self, spark: SparkSession, folder: str):
        root = Folder(spark, folder)
        commit_files = root.names(_JOURNAL_DIR)
        latest = (
            json.loads(root.read(f"{_JOURNAL_DIR}/{commit_files[-1]}"))
            if commit_files
            else {}
        )
        declared = {
            entry["name"]: Table(
                entry["name"], entry["columns"], tuple(entry["partition_by"])
            )
            for entry in latest.get("tables", [])
        }
        super().__init__(
            root, latest.get("folders", {}), declared, latest.get("notes", {})
        )
        self.commits = latest.get("commit", 0)

    def step(self, name: str) -> "Step":
        return Step(self, name)

    def create_if_absent(self, *tables: Table) -> None:
        """Create missing tables, raising ``SchemaMismatch`` if an existing schema differs."""
        step = self.step("create tables")
        for table in tables:
            step.declare(table)
        if step.declared != self.declared:
            step.commit()

    def unused_paths(self) -> list[str]:
        """List unreferenced data folders, which are safe to delete while no job is running."""
        used = self._used_folders()
        return [
            f"{self.root.path}/{name}"
            for name in self._data_folders()
            if name not in used
        ]

    def free_replaced(self) -> list[str]:
        """Delete unreferenced folders written by this instance's steps and return their paths.

        Call this between steps, once the replaced data is no longer being read. Folders from
        earlier runs are never deleted, only listed by ``unused_paths``.
        """
        latest = Journal(self.spark, self.root.path)
        removed = self.root.remove_own(keep=latest._used_folders())
        return [f"{self.root.path}/{folder}" for folder in removed]

    def read_all_versions(self, table: Table) -> DataFrame:
        """Read all existing data files of a table, including those not in the current snapshot."""
        data_folders = self._data_folders()
        direct = [
            folder for folder in data_folders if folder.startswith(f"{table.name}/")
        ]
        routed = filter(
            self.root.exists, (f"{folder}/to={table.name}" for folder in data_folders)
        )
        return self.read_folders(table, [*direct, *routed])

    def _used_folders(self) -> set[str]:
        return {
            "/".join(path.split("/")[:2])
            for paths in self.folders.values()
            for path in paths
        }

    def _data_folders(self) -> list[str]:
        return [
            f"{name}/{subfolder}"
            for name in self.root.names()
            for subfolder in self.root.names(name)
            if subfolder.startswith("step=")
        ]


class Step(Snapshot):
    """A transaction, committed by calling ``commit`` or exiting a ``with`` block without error.

    Uncommitted changes are visible only through the step's own ``read`` and ``notes``.
    """

    def __init__(self, journal: Journal, name: str):
        super().__init__(journal.root, journal.folders, journal.declared, journal.notes)
        self.journal = journal
        self.name = name
        self.number = journal.commits + 1
        self._exports: dict[str, str] = {}

    def __enter__(self) -> "Step":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def commit(self) -> None:
        """Write the commit record. Fails if another step has committed since this one began."""
        record = {
            "step": self.name,
            "commit": self.number,
            "tables": [asdict(table) for table in self.declared.values()],
            "folders": self.folders,
            "notes": self.notes,
        }
        record_json = json.dumps(record, indent=1)
        self.root.create(
            f"{_JOURNAL_DIR}/{self.number:010d}.json", record_json.encode()
        )

        journal = self.journal
        journal.folders, journal.declared, journal.notes = (
            self.folders,
            self.declared,
            self.notes,
        )
        journal.commits = self.number
        for name, staging_folder in self._exports.items():
            if self.root.exists(name):
                self.root.rename(
                    name, f"{_EXPORTS_DIR}/step={self.number:06d}-earlier-{name}"
                )
            self.root.rename(staging_folder, name)

    def declare(self, table: Table) -> None:
        """Create an empty table, or validate its schema if it already exists."""
        recorded = self.declared.setdefault(table.name, table)
        if recorded != table:
            raise SchemaMismatch(
                f"{table.name} has ({recorded.ddl}), not ({table.ddl})"
            )
        self.folders.setdefault(table.name, [])

    def drop(self, *names: str) -> None:
        """Drop tables without deleting their data files. Unknown tables are ignored."""
        for name in names:
            self.folders.pop(name, None)
            self.declared.pop(name, None)

    def clear(self, *names: str) -> None:
        """Truncate the given tables."""
        self.folders.update({name: [] for name in names})

    def new_path(self, name: str) -> str:
        """Add a new folder to a table and return its path for the caller to write in any format."""
        self.folders.setdefault(name, []).append(self._unused_folder(name))
        return self.paths(name)[-1]

    def export_path(self, name: str) -> str:
        """Return a staging path for an export that external tools read from the subfolder ``name``.

        On commit, the previous export is archived and replaced by the staged files.
        """
        self.folders[name] = [name]
        self._exports[name] = self._unused_folder(_EXPORTS_DIR)
        return f"{self.root.path}/{self._exports[name]}"

    def append(
        self, table: Table, df: DataFrame, codec: str | None = None
    ) -> DataFrame:
        """Append rows to a table and return them, read back from the written files.

        The files are compressed with ``codec``, which defaults to the session's codec.
        """
        self.declare(table)
        path = self.new_path(table.name)
        table.require(df).write.partitionBy(*table.partition_by).parquet(
            path, compression=codec
        )
        return self.read_folders(table, self.folders[table.name][-1:])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, which may itself read from that table."""
        self.drop(table.name)
        return self.append(table, df)

    def route(
        self,
        source: str,
        df: DataFrame,
        is_accepted: Column,
        table: Table,
        quarantine: Table,
    ) -> None:
        """Append rows matching ``is_accepted`` to a table and quarantine the rest, in one pass.

        Both tables' files contain all columns of ``df``; each exposes only its declared columns.
        """
        self.declare(table)
        self.declare(quarantine)
        folder = self._unused_folder(f"from_{source}")
        routed_df = df.withColumn(
            "to", F.when(is_accepted, table.name).otherwise(quarantine.name)
        )
        routed_df.write.partitionBy("to").parquet(f"{self.root.path}/{folder}")
        for partition in self.root.names(folder):
            self.folders[partition.removeprefix("to=")].append(f"{folder}/{partition}")

    def written(self, table: Table) -> DataFrame:
        """Read the rows that this step has added to a table."""
        added = set(self.folders[table.name]).difference(
            self.journal.folders.get(table.name, [])
        )
        return self.read_folders(table, sorted(added))

    def publish(self, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent report tables concurrently."""
        writes = (
            partial(self.replace, Table(name, dict(df.dtypes)), df)
            for name, df in reports.items()
        )
        return dict(zip(reports, run_concurrently(self.spark, *writes)))

    def _unused_folder(self, name: str) -> str:
        return self.root.fresh(f"{name}/step={self.number:06d}")
