"""Publish output at a stable path that exposes only the latest complete version to downstream tools.

Drafts and previous versions are stored in the sibling folder ``<path>.versions`` and are never deleted.
A complete draft is swapped in with two renames. If a run crashes between them, the swap is completed the
next time the folder is opened. Concurrent writers are not supported, and on an object store a rename
takes as long as a copy.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from salesmill.filesystem import Folder
from salesmill.parallel import run_concurrently

_COMPLETE = "_COMPLETE"


class PublishedFolder:
    """A folder whose content is replaced as a whole."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        parent, self._name = posixpath.split(self.folder.path)
        self._parent = Folder(spark, parent)
        self._versions = f"{self._name}.versions"
        self._next = f"{self._versions}/next"
        if self._parent.exists(self._next):
            self._swap(self._next, self._name)

    def replace(self, write_fn: Callable[[str], object]) -> None:
        """Write a draft with ``write_fn``, then publish it. If the write fails, the published version is unchanged."""
        if self.folder.last("*") and not self._holds_earlier_version():
            raise FileExistsError(
                f"{self.folder.path} holds files that were not published there"
            )
        draft_dir = self._draft(write_fn)
        self._parent.create_text(f"{draft_dir}/{_COMPLETE}", "")
        self._parent.rename(draft_dir, self._next)
        self._swap(self._next, self._name)

    def superseded(self) -> list[str]:
        """List previous versions and abandoned drafts, which an operator can delete while no job is running."""
        versions = Folder(self.spark, self._parent / self._versions)
        return [versions / name for name in versions.sizes("*")]

    def _holds_earlier_version(self) -> bool:
        return self.folder.exists(_COMPLETE)

    def _draft(self, write_fn: Callable[[str], object]) -> str:
        draft_dir = f"{self._versions}/draft-{uuid.uuid4().hex}"
        write_fn(self._parent / draft_dir)
        return draft_dir

    def _swap(self, source_dir: str, target_dir: str) -> None:
        backup_dir = f"{self._versions}/earlier-{uuid.uuid4().hex}"
        if self._parent.exists(target_dir):
            self._parent.rename(target_dir, backup_dir)
        try:
            self._parent.rename(source_dir, target_dir)
        except BaseException:
            if self._parent.exists(backup_dir):
                self._parent.rename(backup_dir, target_dir)
            raise


class PublishedTables(PublishedFolder):
    """Parquet tables published at ``<path>/<table>`` for downstream readers."""

    def names(self) -> set[str]:
        """Return the names of the tables that have a completion marker."""
        return {
            posixpath.dirname(marker) for marker in self.folder.sizes(f"*/{_COMPLETE}")
        }

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table. The DataFrame is valid until the table is republished."""
        return self.spark.read.schema(
            self.folder.read_text(f"{name}/{_COMPLETE}")
        ).parquet(self.folder / name)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Write all tables, then publish them in one swap, or one by one if other tables must be preserved."""

        def write_tables(path: str) -> None:
            def write_table(name: str) -> None:
                tables[name].write.parquet(f"{path}/{name}")
                Folder(self.spark, f"{path}/{name}").create_text(
                    _COMPLETE, tables[name].schema.toDDL()
                )

            run_concurrently(self.spark, tables, write_table)

        if self.names() <= tables.keys():
            self.replace(write_tables)
            return
        draft_dir = self._draft(write_tables)
        for name in tables:
            self._swap(f"{draft_dir}/{name}", f"{self._name}/{name}")

    def register(self, namespace: str) -> None:
        """Register each table as the view ``<namespace>.<table>`` in the Spark catalog, for SQL clients."""
        self.spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [namespace])
        for name in self.names():
            location = (self.folder / name).replace("`", "``")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.`{name}` AS SELECT * FROM parquet.`{location}`"
            )

    def _holds_earlier_version(self) -> bool:
        """Return whether the folder is marked complete or holds only tables, including incomplete ones.

        An unmarked folder with top-level files is treated as externally owned.
        """
        return super()._holds_earlier_version() or not self.folder.last("[!._]*.*")
