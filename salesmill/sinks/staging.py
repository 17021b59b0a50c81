"""Stage workbooks as CSV: one file per workbook, named after the workbook's file stem.

Executors write to a hidden temporary file and rename it on completion, so an interrupted run or
a retried task never leaves a partial file that counts as staged. Each run appends its results to the
Parquet table in ``_log``, which also records the source workbook version for each file.
"""

from __future__ import annotations

import csv
import functools
import io
import posixpath
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from salesmill.filesystem import Folder
from salesmill.parallel import register_module_by_value
from salesmill.sources.files import (
    FILE_COLUMNS,
    SOURCE_EXTENSION,
    iter_file_contents,
    list_folder,
    open_filesystem,
    stem_to_relative_path,
    infer_source_name,
    repartition_files,
)
from salesmill.sources.xlsx import UnreadableWorkbookError, iter_sheet_rows

register_module_by_value(__name__)

STAGED = "staged"
UNREADABLE = "unreadable"
RESTORED = "restored"

_LOG = "_log"
_LOG_SCHEMA = """
    file_stem string, source_name string, modified_at timestamp, outcome string, error string,
    column_count int, data_rows bigint, filled_cells bigint, text_length bigint
"""

# Writes one file's content to a stream and returns the log entry for it.
FileWriter = Callable[[bytes, BinaryIO], dict]


class StagingArea:
    """A staging folder on storage that all executors share."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.folder.create()
        self.folder.require_shared()

    def files(self) -> DataFrame:
        """List the currently staged CSV files, one row per file."""
        return list_folder(self.spark, self.folder.path, "csv")

    def files_named(self, stems: DataFrame) -> DataFrame:
        """Return the staged CSV files whose ``file_stem`` is in ``stems``, without opening the others."""
        return self.files().join(stems, "file_stem", "left_semi")

    def log(self) -> DataFrame:
        """Read the staging log for all runs, with one row per file written or found unreadable."""
        log_paths = [self.folder / _LOG] if self.folder.exists(_LOG) else []
        return (
            self.spark.read.schema(_LOG_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(*log_paths)
        )

    def versions(self) -> DataFrame:
        """Return each file's ``staged_version``: the latest logged source mtime, falling back to its own mtime."""
        staged_files = self.files().withColumnRenamed("modified_at", "file_time")
        successful_writes = self.log().filter(col("outcome") != UNREADABLE)
        logged_versions = successful_writes.groupBy("file_stem").agg(
            F.max("modified_at").alias("logged_time")
        )
        return staged_files.join(logged_versions, "file_stem", "left").select(
            "file_stem", coalesce("logged_time", "file_time").alias("staged_version")
        )

    def missing(self, files: DataFrame) -> DataFrame:
        """Return the files that have no staged CSV with the same stem."""
        return files.join(self.files().select("file_stem"), "file_stem", "left_anti")

    def outdated(self, workbooks: DataFrame) -> DataFrame:
        """Return the workbooks that are not yet staged or were modified after their ``staged_version``."""
        is_current = col("staged_version") >= col("modified_at")
        return workbooks.join(self.versions(), "file_stem", "left").filter(
            ~is_current.eqNullSafe(True)
        )

    def stage(self, workbooks: DataFrame) -> DataFrame:
        """Write each workbook's first sheet as CSV, overwriting any existing file, and return this run's log entries.

        An unreadable workbook is logged with its ``error``, and any previously staged CSV is left unchanged.
        """
        return self._write(workbooks, _write_sheet)

    def restore(self, csv_files: DataFrame) -> DataFrame:
        """Restore previously staged files that are missing from the folder, and return the log entries."""
        return self._write(self.missing(csv_files), _write_raw_content)

    def _write(self, files: DataFrame, writer: FileWriter) -> DataFrame:
        write_batches = functools.partial(
            _write_batches, self.folder.path, self.folder.needs_ascii_names, writer
        )
        entries = repartition_files(files).mapInArrow(write_batches, _LOG_SCHEMA)
        run_log_path = self.folder / f"{_LOG}/{uuid.uuid4().hex}"
        entries.write.parquet(run_log_path)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(run_log_path)


def _write_sheet(content: bytes, stream: BinaryIO, width: int = 0) -> dict:
    """Write the first sheet as CSV and return its log entry.

    Rows are padded to ``width`` or the header length, whichever is greater. If any row is wider,
    the sheet is serialized again at the maximum row width.
    """
    rows = iter_sheet_rows(content, untitled=True)
    buffer = io.StringIO()
    _, header, _ = next(rows)
    width = max_width = max(width, len(header))
    entry = {
        "outcome": STAGED,
        "column_count": width,
        "data_rows": 0,
        "filled_cells": 0,
        "text_length": 0,
    }
    csv_writer = csv.writer(buffer)
    csv_writer.writerow(header + [None] * (width - len(header)))
    for _, cells, _ in rows:
        csv_writer.writerow(cells + [None] * (width - len(cells)))
        max_width = max(max_width, len(cells))
        cell_lengths = [len(cell) for cell in cells if cell]
        entry["data_rows"] += 1
        entry["filled_cells"] += len(cell_lengths)
        entry["text_length"] += sum(cell_lengths)
    if max_width > width:
        return _write_sheet(content, stream, max_width)
    stream.write(buffer.getvalue().encode())
    return entry


def _write_raw_content(content: bytes, stream: BinaryIO) -> dict:
    stream.write(content)
    return {"outcome": RESTORED}


def _write_batches(
    folder_uri: str,
    ascii_only: bool,
    writer: FileWriter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_filesystem(folder_uri)
    count_fields = dict.fromkeys(
        ["data_rows", "filled_cells", "text_length"], pa.int64()
    )
    entry_schema = pa.schema(
        {
            "outcome": pa.string(),
            "error": pa.string(),
            "column_count": pa.int32(),
            **count_fields,
        }
    )
    for batch in batches:
        entries = []
        for metadata, content in zip(
            batch.select(["file_stem", "source_name"]).to_pylist(),
            iter_file_contents(batch),
        ):
            path = f"{root}/{stem_to_relative_path(metadata['file_stem'], ascii_only)}"
            entries.append(_write_file(filesystem, path, metadata, content, writer))
        columns = [
            *batch.select(FILE_COLUMNS).columns,
            *pa.RecordBatch.from_pylist(entries, entry_schema).columns,
        ]
        yield pa.record_batch(columns, names=[*FILE_COLUMNS, *entry_schema.names])


def _write_file(
    filesystem: FileSystem,
    path: str,
    metadata: dict,
    content: bytes,
    writer: FileWriter,
) -> dict:
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            entry = writer(content, stream)
    except UnreadableWorkbookError as error:
        filesystem.delete_file(temp_path)
        return {"outcome": UNREADABLE, "error": str(error)}
    sidecar = f"{path}.{SOURCE_EXTENSION}"
    if (
        metadata["source_name"] != infer_source_name(metadata["file_stem"])
        or filesystem.get_file_info(sidecar).is_file
    ):
        with filesystem.open_output_stream(sidecar) as stream:
            stream.write(metadata["source_name"].encode())
    filesystem.move(temp_path, f"{path}.csv")
    return entry
