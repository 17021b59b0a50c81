"""List export folders as DataFrames with one row per file.

A file's ``file_stem`` is its relative path without the extension. Its source name is the lowercased
first segment of that path, so ``Orders.xlsx`` and ``orders/mall/week 1.xlsx`` both map to orders. A
``<stem>.source`` sidecar file can override the source name.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
)

from salesmill.filesystem import Folder
from salesmill.parallel import register_module_by_value
from salesmill.session import estimate_size_bytes, get_target_parallelism

logger = logging.getLogger(__name__)

register_module_by_value(__name__)

FILE_COLUMNS = ("file_stem", "source_name", "modified_at")

SOURCE_EXTENSION = "source"

MIN_BYTES_PER_TASK = 2**20

# By default a file stream ignores files that are a week older than the newest one it has seen.
NO_AGE_LIMIT = "36500d"

_READ_BUFFER_BYTES = 2**20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Characters to percent-encode when a stem is used as a path: anything that would hide the file from
# Spark, allow path traversal, be invalid in a Hadoop path or be mistaken for an escape sequence.
_UNSAFE_IN_STEM = re.compile(r"(?<![^/])[._/]|/\Z|[:\\\x00-\x1f]|%(?=[0-9A-Fa-f]{2})")
_NOT_ASCII = re.compile(r"[^\x00-\x7f]")


def list_folder(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Recursively list files by extension (case-insensitive), returning their metadata and ``file_path``.

    Spark's own listing would skip empty files and names that begin with a dot or an underscore.
    Data files are not opened here: each is read only by the task that parses it, and never shuffled.
    """
    folder = Folder(spark, path)
    filesystem, files = _walk(folder)
    names = [name for name in files if name.lower().endswith(f".{extension}")]
    stems = [name.rpartition(".")[0] for name in names]
    if duplicate_stems := [stem for stem, count in Counter(stems).items() if count > 1]:
        raise OSError(
            f"{folder / duplicate_stems[0]} exists with two spellings of its extension"
        )

    def read_source_override(stem: str) -> str | None:
        if sidecar := files.get(f"{stem}.{SOURCE_EXTENSION}"):
            with filesystem.open_input_stream(sidecar.path) as stream:
                return stream.readall().decode()
        return None

    listing = {
        "path": pa.array([folder / name for name in names], pa.string()),
        "modificationTime": pa.array(
            [files[name].mtime for name in names], pa.timestamp("us", "UTC")
        ),
        "stated_source": pa.array(list(map(read_source_override, stems)), pa.string()),
    }
    return _select_file_metadata(spark.createDataFrame(pa.table(listing)), folder)


def watch_folder(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Stream each file once, with the same columns as ``list_folder``. Warn about files that Spark will skip."""
    folder = Folder(spark, path)
    for name, file in _walk(folder)[1].items():
        if name.lower().endswith(f".{extension}") and (
            not file.size or re.search("(^|/)[._]", name)
        ):
            logger.warning(
                "%s is not ingested: streams skip empty files and names that begin with . or _",
                name,
            )
    extension_glob = "".join(f"[{letter}{letter.upper()}]" for letter in extension)
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).options(
        maxFileAge=NO_AGE_LIMIT, recursiveFileLookup=True
    )
    files_df = reader.load(
        folder.path, format="binaryFile", pathGlobFilter=f"*.{extension_glob}"
    )
    return _select_file_metadata(
        files_df.withColumn("stated_source", lit(None)), folder
    )


def infer_source_name(file_stem: str) -> str | None:
    """Return the stem's lowercased first segment, or None if non-ASCII, as engines may lowercase it differently."""
    first_segment = file_stem.partition("/")[0]
    return first_segment.lower() if first_segment.isascii() else None


def stem_to_relative_path(file_stem: str, ascii_only: bool = False) -> str:
    """Encode a stem as a relative path, without extension, that round-trips through ``list_folder``."""
    path = _escape(_UNSAFE_IN_STEM, file_stem)
    return _escape(_NOT_ASCII, path) if ascii_only else path


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition files across all cores, since parsing costs far more than Spark estimates from file size."""
    spark = files_df.sparkSession
    content_column = "file_bytes" if "file_bytes" in files_df.columns else "file_path"
    partitions_by_size = min(
        estimate_size_bytes(files_df) // MIN_BYTES_PER_TASK,
        get_target_parallelism(spark),
    )
    num_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    return files_df.select(*FILE_COLUMNS, content_column).repartition(
        num_partitions, "file_stem"
    )


def iter_file_streams(batch: pa.RecordBatch) -> Iterator[pa.NativeFile]:
    """Yield one open input stream at a time from a batch's ``file_bytes`` or ``file_path``. Runs on executors."""
    if "file_bytes" in batch.schema.names:
        yield from (
            pa.BufferReader(content.as_buffer()) for content in batch["file_bytes"]
        )
        return
    for uri in batch["file_path"].to_pylist():
        filesystem, path = open_filesystem(uri)
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=_READ_BUFFER_BYTES
        ) as stream:
            yield stream


def iter_file_contents(batch: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the full contents of each file in a batch."""
    return (stream.read() for stream in iter_file_streams(batch))


def open_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and a path within it. Safe to call on executors."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(//[^/]*)?(.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return LocalFileSystem(), path
    filesystem, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}/"
    )
    return filesystem, root.rstrip("/") + path


def _walk(folder: Folder) -> tuple[FileSystem, dict[str, FileInfo]]:
    """Return the folder's filesystem and a recursive file listing keyed by relative path."""
    filesystem, root = open_filesystem(folder.path)
    entries = filesystem.get_file_info(FileSelector(root, recursive=True))
    files = {
        entry.path.removeprefix(f"{root}/"): entry for entry in entries if entry.is_file
    }
    if folder.needs_ascii_names and not "".join(files).isascii():
        raise OSError(
            f"Spark cannot see every name in {folder.path}; start it with LC_ALL=C.UTF-8"
        )
    return filesystem, files


def _select_file_metadata(files_df: DataFrame, folder: Folder) -> DataFrame:
    stem = _unescape(
        regexp_replace(substr("path", lit(len(folder / "") + 1)), r"\.\w+\z", "")
    )
    return files_df.select(
        stem.alias("file_stem"),
        coalesce("stated_source", lower(substring_index(stem, "/", 1))).alias(
            "source_name"
        ),
        col("modificationTime").alias("modified_at"),
        col("path").alias("file_path"),
    )


def _escape(pattern: re.Pattern, text: str) -> str:
    return pattern.sub(
        lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()), text
    )


def _unescape(text: Column) -> Column:
    url_encoded = replace(
        regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"), lit("+"), lit("%2B")
    )
    return url_decode(url_encoded)
