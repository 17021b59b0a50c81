"""Export tables as CSV for downstream tools: UTF-8, uncompressed, with a header and quotes escaped by doubling.

Exports are lossless: values are not trimmed, nulls are written as empty fields and empty strings as ``""``.
"""

from __future__ import annotations

import csv
import io
import itertools
import os
import shutil
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from salesmill.filesystem import Folder
from salesmill.operators.ordering import sort_balanced
from salesmill.sinks.published import PublishedFolder
from salesmill.sources.files import open_filesystem

# Below this total size, concatenating part files directly is faster than launching tasks to do it.
PARALLEL_JOIN_BYTES = 64 * 2**20
UPLOAD_CHUNK_BYTES = 32 * 2**20

_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "compression": "none",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv_folder(
    df: DataFrame, path: str, sort_by: Sequence[str] = (), null_token: str = ""
) -> str:
    """Write CSV part files in parallel and return their folder.

    Reading the parts in file name order yields rows sorted by ``sort_by``. The output folder is
    always ``path``, and a previous export is replaced only after the new one is complete.
    """
    _validate_null_token(df, null_token)
    export = PublishedFolder(df.sparkSession, path)
    writer = _sort_deterministically(df, sort_by).write
    export.replace(
        lambda draft_path: writer.csv(
            draft_path, header=True, nullValue=null_token, **_WRITE_OPTIONS
        )
    )
    return export.folder.path


def export_csv_file(
    df: DataFrame, path: str, file_name: str, sort_by: Sequence[str] = ()
) -> str:
    """Write a single CSV file to ``path/file_name``, atomically replacing any existing file.

    Rows are still sorted and serialized in parallel; the resulting part files are then concatenated.
    Raises if the file cannot be moved to its destination.
    """
    _validate_null_token(df, null_token="")
    folder = Folder(df.sparkSession, path)
    folder.require_shared()
    with folder.temporary_subfolder() as temp_dir:
        _sort_deterministically(df, sort_by).write.csv(
            folder / temp_dir, **_WRITE_OPTIONS
        )
        folder.create_text(f"{temp_dir}/header", _format_header_line(df.columns))
        parts = sorted(
            folder.sizes(f"{temp_dir}/part-*").items(),
            key=lambda part: int(part[0].split("-")[1]),
        )
        part_sizes = folder.sizes(f"{temp_dir}/header") | {
            name: size for name, size in parts if size
        }
        if sum(part_sizes.values()) <= PARALLEL_JOIN_BYTES or folder.relinks_blocks:
            folder.concatenate(list(part_sizes), f"{temp_dir}/joined")
        elif folder.mount_point:
            _concat_parts_in_parallel(folder, part_sizes, f"{temp_dir}/joined")
        else:
            _concat_parts_by_upload(folder, part_sizes, f"{temp_dir}/joined")
        folder.replace_file(f"{temp_dir}/joined", file_name)
    return folder / file_name


def _validate_null_token(df: DataFrame, null_token: str) -> None:
    if (
        len(df.columns) == 1
        and not null_token
        and not df.filter(df[0].isNull()).isEmpty()
    ):
        raise ValueError(
            "a null in a table's only column would be a blank line, which readers skip"
        )


def _sort_deterministically(df: DataFrame, sort_by: Sequence[str]) -> DataFrame:
    """Sort by ``sort_by``, if given, using the remaining columns as tiebreakers so the export is reproducible."""
    if not sort_by:
        return df
    return sort_balanced(
        df, [*sort_by, *[column for column in df.columns if column not in sort_by]]
    )


def _format_header_line(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()


def _concat_parts_in_parallel(
    folder: Folder, part_sizes: Mapping[str, int], output_name: str
) -> None:
    """Copy each part to its output offset on a mounted filesystem, one task per part. Retries are idempotent."""
    output_path = f"{folder.mount_point}/{output_name}"
    part_paths = [f"{folder.mount_point}/{name}" for name in part_sizes]
    offsets = [0, *itertools.accumulate(part_sizes.values())]
    with open(output_path, "xb") as output_file:
        output_file.truncate(offsets[-1])

    def copy_part(part: Row) -> None:
        with open(part_paths[part.id], "rb") as source, open(
            output_path, "r+b"
        ) as target:
            target.seek(offsets[part.id])
            shutil.copyfileobj(source, target)
            target.flush()
            os.fsync(target.fileno())

    folder.spark.range(len(part_paths), numPartitions=len(part_paths)).foreach(
        copy_part
    )


def _concat_parts_by_upload(
    folder: Folder, part_sizes: Mapping[str, int], output_name: str
) -> None:
    """Stream the parts into one multipart upload on an executor, since object stores cannot write at offsets."""
    folder_uri = folder.path
    part_names = list(part_sizes)

    def upload(_: Row) -> None:
        filesystem, root = open_filesystem(folder_uri)
        with filesystem.open_output_stream(
            f"{root}/{output_name}", compression=None
        ) as target:
            for name in part_names:
                with filesystem.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as source:
                    shutil.copyfileobj(source, target, UPLOAD_CHUNK_BYTES)

    folder.spark.range(1, numPartitions=1).foreach(upload)
