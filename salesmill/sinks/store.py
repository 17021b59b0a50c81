"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder, ``<table>/version=<id>``. A numbered JSON manifest in ``_commits``
then lists the folders that make up each table. Readers use the latest manifest, so a failed job
leaves the committed tables intact and a table can be overwritten with data read from itself.
Nothing is deleted, since a reader may still be on an earlier version. A store supports only one
writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmill.filesystem import Folder
from salesmill.parallel import run_concurrently

SMALL_FOLDER_BYTES = 64 * 2**20

_VERSION = "version"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclasses.dataclass(frozen=True)
class TableFiles:
    """A table's manifest entry: its schema and its data folders, relative to the store root."""

    name: str
    schema: str
    folders: list[str]
    partition_by: str | None = None

    def __add__(self, other: TableFiles) -> TableFiles:
        return self.only(self.folders + other.folders)

    def only(self, folders: Iterable[str]) -> TableFiles:
        """Return a copy that references only the given folders."""
        return dataclasses.replace(self, folders=list(folders))

    def partitions(self, predicate: Callable[[str | None], bool]) -> TableFiles:
        """Return a copy with only the partitions whose value (a string, or None for null) matches ``predicate``."""
        values = {folder: unquote(folder.rpartition("=")[2]) for folder in self.folders}
        return self.only(
            path
            for path, value in values.items()
            if predicate(None if value == _NULL_PARTITION else value)
        )


class Store:
    """A namespace of Parquet tables under one folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._commits = Folder(spark, self.folder / "_commits")
        self._newest_seen: int | None = None

    def tables(self) -> dict[str, TableFiles]:
        """Return the committed tables by name. Files from uncommitted writes are excluded."""
        return {
            entry["name"]: TableFiles(**entry)
            for entry in self._newest_commit()["tables"]
        }

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return self._newest_commit()["batch"]

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the returned DataFrame."""
        return self.read_files(self.tables()[name])

    def read_or(self, name: str, default_df: DataFrame) -> DataFrame:
        """Read the table, or return ``default_df`` if it does not exist yet."""
        files = self.tables().get(name)
        return self.read_files(files) if files else default_df

    def read_files(self, files: TableFiles) -> DataFrame:
        """Read the given table folders, whether or not they are committed."""
        schema = StructType.fromDDL(files.schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder / files.name
        )
        return reader.parquet(
            *[self.folder / folder for folder in files.folders]
        ).select(*schema.names)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> TableFiles:
        """Write a new table version, optionally partitioned, that is invisible to readers until committed.

        Rebalancing writes one file per small partition while still splitting skewed partitions across
        tasks. It is not worth the shuffle for a low-cardinality partition column.
        """
        if _VERSION in df.columns:
            raise ValueError(
                f"the column name {_VERSION!r} is reserved in stored tables"
            )
        folder = f"{name}/{_VERSION}=v{uuid.uuid4().hex}"
        if partition_by is None:
            df.write.parquet(self.folder / folder)
            return TableFiles(name, df.schema.toDDL(), [folder])
        output_df = df.hint("rebalance", partition_by) if rebalance else df
        output_df.write.partitionBy(partition_by).parquet(self.folder / folder)
        return TableFiles(
            name,
            df.schema.toDDL(),
            list(self.folder.sizes(f"{folder}/*=*")),
            partition_by,
        )

    def appended(self, files: TableFiles) -> TableFiles:
        """Return the table's committed files, if any, followed by ``files``."""
        existing = self.tables().get(files.name)
        return existing + files if existing else files

    def commit(self, *tables: TableFiles, batch: int | None = None) -> None:
        """Atomically commit the given files as their tables' current versions. Other tables are unchanged."""
        previous = self._newest_commit()
        entries = {
            entry["name"]: entry
            for entry in [*previous["tables"], *map(dataclasses.asdict, tables)]
        }
        commit = {
            "number": previous["number"] + 1,
            "batch": previous["batch"] if batch is None else batch,
            "tables": list(entries.values()),
        }
        self._commits.create_text(
            _format_commit_filename(commit["number"]), json.dumps(commit, indent=1)
        )

    def update(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        batch: int | None = None,
    ) -> None:
        """Replace some tables and append to others in one commit."""
        replace, append = replace or {}, append or {}

        def write_table(name: str) -> TableFiles:
            return (
                self.write(name, replace[name])
                if name in replace
                else self.appended(self.write(name, append[name]))
            )

        self.commit(
            *run_concurrently(self.spark, [*replace, *append], write_table).values(),
            batch=batch,
        )

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite one table and return a DataFrame that reads the committed files."""
        files = self.write(name, df, partition_by)
        self.commit(files)
        return self.read_files(files)

    def merge_small_folders(self, small_bytes: int = SMALL_FOLDER_BYTES) -> None:
        """Compact the small folders created by frequent appends. Large folders are not rewritten."""
        for files in self.tables().values():
            sizes = {
                folder: sum(self.folder.sizes(f"{folder}/part-*").values())
                for folder in files.folders
            }
            small_files = files.only(
                folder for folder, size in sizes.items() if size < small_bytes
            )
            large_files = files.only(
                folder for folder, size in sizes.items() if size >= small_bytes
            )
            if len(small_files.folders) > 1:
                compacted_df = self.read_files(small_files).hint("rebalance")
                self.commit(
                    large_files
                    + self.write(
                        files.name, compacted_df, files.partition_by, rebalance=False
                    )
                )

    def superseded(self) -> list[str]:
        """List the paths not referenced by the latest commit, for an operator to delete while no job is running."""
        active_folders = {
            folder for files in self.tables().values() for folder in files.folders
        }
        active_parents = {posixpath.dirname(folder) for folder in active_folders}
        folders = []
        for version in self.folder.sizes(f"*/{_VERSION}=*"):
            folders += (
                self.folder.sizes(f"{version}/*=*")
                if version in active_parents
                else [version]
            )
        return [
            self.folder / folder for folder in folders if folder not in active_folders
        ]

    def _newest_commit(self) -> dict:
        """Load the latest manifest. Once a commit is known, probe for the next number instead of listing again."""
        number = self._newest_seen or int(
            (self._commits.last("*.json") or "0").removesuffix(".json")
        )
        while self._commits.exists(_format_commit_filename(number + 1)):
            number += 1
        self._newest_seen = number
        if not number:
            return {"number": 0, "batch": -1, "tables": []}
        return json.loads(self._commits.read_text(_format_commit_filename(number)))


def _format_commit_filename(number: int) -> str:
    return f"{number:012d}.json"
