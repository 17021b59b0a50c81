"""Folder layout for a job's outputs."""

from __future__ import annotations

import json
import logging
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession

from salesmill.filesystem import Folder
from salesmill.scratch import new_scratch_path
from salesmill.sinks.published import PublishedTables
from salesmill.sinks.staging import StagingArea
from salesmill.sinks.store import Store
from salesmill.streaming.inbox import Inbox

logger = logging.getLogger(__name__)


class Workspace:
    """The shared root folder for a job's outputs. A rerun with the same path resumes from the previous run.

    If no path is given, a new folder under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or new_scratch_path(spark, "workspace")

    @cached_property
    def staging(self) -> StagingArea:
        """The staging area, with one CSV file per workbook."""
        return StagingArea(self.spark, f"{self.path}/staging")

    @cached_property
    def extract(self) -> PublishedTables:
        """The three typed tables that BI tools read."""
        return PublishedTables(self.spark, f"{self.path}/extract")

    @cached_property
    def model(self) -> PublishedTables:
        """The fact and dimension tables that BI tools read."""
        return PublishedTables(self.spark, f"{self.path}/model")

    @cached_property
    def tables(self) -> Store:
        """The store for maintained tables and summaries."""
        return Store(self.spark, f"{self.path}/tables")

    @cached_property
    def quarantine(self) -> Store:
        """The store for the latest load's rejected rows (by table name) and unreadable files (in ``workbooks``)."""
        return Store(self.spark, f"{self.path}/quarantine")

    def quarantine_of(self, destination: str) -> Store:
        """Return the quarantine store for one destination of a multi-destination load."""
        return Store(self.spark, f"{self.path}/quarantine/{destination}")

    @property
    def exports(self) -> str:
        """The folder for CSV exports."""
        return f"{self.path}/exports"

    def stream(self, name: str) -> tuple[Inbox, Store]:
        """Return the inbox and output store for the named streaming job."""
        folder = f"{self.path}/streams/{name}"
        return Inbox(self.spark, f"{folder}/inbox"), Store(
            self.spark, f"{folder}/tables"
        )

    def report(self, table: str, **counts: int) -> None:
        """Log a run's metrics for a table and write them to ``reports`` as a single-line JSON file."""
        logger.info(
            "%s: %s",
            table,
            ", ".join(f"{count} {name}" for name, count in counts.items()),
        )
        now = datetime.now(UTC)
        entry = json.dumps(
            {"reported_at": now.isoformat(), "table_name": table, **counts}
        )
        Folder(self.spark, f"{self.path}/reports").create_text(
            f"{now:%Y%m%dT%H%M%S%f}-{table}.json", entry
        )
