"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from salesmill.session import is_local_mode


class Folder:
    """A folder on any Hadoop file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_class = self._hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def mount_point(self) -> str | None:
        """The folder's local file system path, or None if it is on HDFS or an object store."""
        return (
            self.path.removeprefix("file:") if self.path.startswith("file:") else None
        )

    @property
    def needs_ascii_names(self) -> bool:
        """Whether Spark would silently skip non-ASCII file names here because the JVM lacks a UTF-8 locale."""
        return (
            bool(self.mount_point)
            and self.spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"
        )

    def require_shared(self) -> None:
        """Fail fast if this is a ``file:`` path that resolves to executor-local disks instead of a shared mount."""
        if not self.mount_point or is_local_mode(self.spark):
            return
        with self.temporary_subfolder() as probe_dir:
            num_tasks = self.spark.sparkContext.defaultParallelism
            self.spark.range(num_tasks, numPartitions=num_tasks).write.csv(
                self / probe_dir
            )
            if len(self.sizes(f"{probe_dir}/part-*")) < num_tasks:
                raise OSError(
                    f"{self.path} is not shared with the executors; use a mount, HDFS or an object store"
                )

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def create(self) -> None:
        if not self.exists() and not self._fs.mkdirs(self._locate("")):
            raise OSError(f"cannot create {self.path}")

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each entry that matches a glob, sorted by name."""
        return {
            self._relative(status): status.getLen() for status in self._glob(pattern)
        }

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob, or None if nothing matches."""
        matches = self._glob(pattern)
        return self._relative(matches[len(matches) - 1]) if matches else None

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._locate(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise OSError(f"cannot put {self / new_name} in place")

    def replace_file(self, name: str, new_name: str) -> None:
        """Atomically rename a file, overwriting any existing destination file."""
        if self._fs.isDirectory(self._locate(new_name)):
            raise IsADirectoryError(
                f"cannot put a file in place of the folder {self / new_name}"
            )
        if self.mount_point:
            os.replace(f"{self.mount_point}/{name}", f"{self.mount_point}/{new_name}")
            return
        rename_option = self._hadoop.fs.Options.Rename
        context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(
            self._locate(name),
            self._locate(new_name),
            self._java_array(rename_option, [rename_option.OVERWRITE]),
        )

    @property
    def relinks_blocks(self) -> bool:
        """Whether the file system can concatenate files without copying data, as HDFS can."""
        return self._fs.hasPathCapability(
            self._locate(""), "fs.capability.paths.concat"
        )

    def concatenate(self, names: Sequence[str], new_name: str) -> None:
        """Concatenate files in order. Data streams through the driver unless ``relinks_blocks`` is true."""
        first_path, *other_paths = [self._locate(name) for name in names]
        if other_paths and self.relinks_blocks:
            self._fs.concat(first_path, self._java_array(self._path_class, other_paths))
            self.rename(names[0], new_name)
            return
        with closing(self._fs.create(self._locate(new_name), False)) as output_stream:
            for part in [first_path, *other_paths]:
                with closing(self._fs.open(part)) as input_stream:
                    input_stream.transferTo(output_stream)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield a unique name for a hidden subfolder and delete the subfolder on exit."""
        name = f".{uuid.uuid4().hex}.parts"
        try:
            yield name
        finally:
            self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._path_class(self / name)

    def _glob(self, pattern: str):
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return self._fs.globStatus(self._path_class(f"{escaped_path}/{pattern}")) or []

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(self / "")

    def _java_array(self, java_class, values: Sequence):
        array = self.spark.sparkContext._gateway.new_array(java_class, len(values))
        for index, value in enumerate(values):
            array[index] = value
        return array


class SessionFolder(Folder):
    """A new, empty subfolder owned by this application and deleted when it exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._locate(""))

    def discard(self, name: str) -> None:
        """Recursively delete an entry without waiting for the application to exit."""
        self._fs.delete(self._locate(name), True)
