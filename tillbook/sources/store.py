"""A Parquet table store with atomic multi-table commits.

Overwriting Parquet in place leaves a mix of old and new rows if a job fails partway. The store
therefore writes every change to a new folder, then adds a small commit file that lists each
table's current folders::

    daily_sales/write=3f9c/sale_month=2024-01-01/part-....parquet
    _commits/0000000007.json

A commit also records metadata (``marks``), such as the last batch applied. Data and metadata become
visible atomically, so a restarted job knows exactly where to resume. A store supports a single
writer and any number of concurrent readers. It never deletes files.
"""

import logging
from collections import Counter
from collections.abc import Collection
from contextlib import nullcontext
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillbook.sources.files import repartition_for_write
from tillbook.sources.filesystem import Folder
from tillbook.sources.task_size import small_tasks

Partitions = Collection[date | int | str | None]

_log = logging.getLogger(__name__)

_COMMITS_DIR = "_commits"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LayoutMismatch(ValueError):
    """Incoming rows do not match a stored table's schema, partitioning or source."""


class Store:
    """A snapshot of the tables under ``path`` (latest by default), plus uncommitted changes."""

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._version = self._last_version() if version is None else version
        manifest = (
            self._folder.read_json(_commit_file(self._version)) if self._version else {}
        )
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def previous(self) -> "Store":
        """Return the previous version, which is readable as long as superseded folders remain."""
        return Store(self.spark, self._folder.path, max(self._version - 1, 0))

    def read(
        self,
        name: str,
        partitions: Partitions | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect it.

        If ``like`` is given, a missing table is returned as an empty DataFrame with that schema.
        """
        if name in self:
            return self._scan(name, self._folders(name, partitions), self._schema(name))
        if like is None:
            raise FileNotFoundError(f"{self._folder.path} holds no table {name}")
        return self._scan(name, [], like.schema)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        partitions: Partitions | None = None,
    ) -> DataFrame:
        """Overwrite the table or the given partitions with ``df`` and return the written rows."""
        return self._swap(name, self._folders(name, partitions), df, partition_by)

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and return the written rows."""
        return self.replace(name, df, partition_by, partitions=())

    def forget(self, tables: Collection[str], marks: Collection[str] = ()) -> None:
        """Drop ``tables`` and the metadata keys in ``marks`` from the next commit, if they exist."""
        self._tables = {
            name: table for name, table in self._tables.items() if name not in tables
        }
        self.marks = {
            key: value for key, value in self.marks.items() if key not in marks
        }

    def partition_column(self, name: str) -> str | None:
        """Return the partition column, or None if the table is unpartitioned or does not exist."""
        return self._tables.get(name, {}).get("partition_by")

    def location(self, name: str) -> str:
        """Return the table's data folder. The last write must have been a full overwrite."""
        write_dirs = {folder.split("/")[0] for folder in self._folders(name)} or {
            "empty"
        }
        if len(write_dirs) > 1:
            raise LayoutMismatch(f"{self._folder / name} has been changed in parts")
        return self._folder / f"{name}/{write_dirs.pop()}"

    def compact(
        self, name: str, partition_by: str | None = None, max_folders: int = 32
    ) -> None:
        """Compact each partition that spans more than ``max_folders`` folders into one folder."""
        partitions = {
            folder: folder.partition("/")[2] for folder in self._folders(name)
        }
        counts = Counter(partitions.values())
        to_compact = [
            folder for folder in partitions if counts[partitions[folder]] > max_folders
        ]
        if to_compact:
            df = self._scan(name, to_compact, self._schema(name))
            self._swap(
                name, to_compact, repartition_for_write(df, partition_by), partition_by
            )

    def commit(self, **marks: Any) -> None:
        """Commit all pending changes atomically. Fails if another job has committed concurrently."""
        manifest = {"marks": self.marks | marks, "tables": self._tables}
        self._folder.write_json(_commit_file(self._version + 1), manifest)
        self._version += 1
        self.marks = manifest["marks"]
        _log.info(
            "committed version %d of %s %s",
            self._version,
            self._folder.path,
            self.marks,
        )

    def superseded_folders(self) -> list[str]:
        """List replaced or uncommitted folders, which are safe to delete while no job is running."""
        unused = []
        for name in set(self._folder.names()) - {_COMMITS_DIR}:
            in_use = {folder.split("/")[0] for folder in self._folders(name)}
            write_dirs = {
                entry
                for entry in self._folder.names(name)
                if entry.startswith("write=")
            }
            unused += [
                self._folder / f"{name}/{write_dir}"
                for write_dir in write_dirs - in_use
            ]
        return sorted(unused)

    def _swap(
        self,
        name: str,
        replaced_folders: list[str],
        df: DataFrame,
        partition_by: str | None,
    ) -> DataFrame:
        retained_folders = set(self._folders(name)) - set(replaced_folders)
        if retained_folders:
            stored_layout = self._schema(name).simpleString(), self.partition_column(
                name
            )
            if (
                new_layout := (df.schema.simpleString(), partition_by)
            ) != stored_layout:
                raise LayoutMismatch(
                    f"{self._folder / name} holds {stored_layout}, not {new_layout}"
                )
        new_folders = self._write(name, df, partition_by)
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "partition_by": partition_by,
            "folders": sorted(retained_folders) + new_folders,
        }
        return self._scan(name, new_folders, df.schema)

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _scan(self, name: str, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self._folder / name)
        paths = (self._folder / f"{name}/{folder}" for folder in folders)
        return reader.parquet(*paths).select(schema.names)

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        write_dir = f"write=w{uuid4().hex}"
        # By default, a task sorts all its rows before a partitioned write.
        with small_tasks(self.spark) if partition_by else nullcontext():
            df.write.parquet(
                self._folder / f"{name}/{write_dir}", partitionBy=partition_by
            )
        if partition_by is None:
            return [write_dir]
        return [
            f"{write_dir}/{entry}"
            for entry in self._folder.names(f"{name}/{write_dir}")
            if "=" in entry
        ]

    def _folders(self, name: str, partitions: Partitions | None = None) -> list[str]:
        folders = self._tables[name]["folders"] if name in self else []
        if partitions is None:
            return folders
        partition_values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in folders
            if folder.rpartition("=")[2] in partition_values
        ]

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Relies on consecutive commit numbers."""
        version, stride = 0, 1
        while stride:
            if self._folder.has(_commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def _commit_file(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:010d}.json"
