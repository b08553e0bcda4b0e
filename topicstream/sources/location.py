"""Paths on any file system that Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

import uuid
from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop FileSystem."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, self._hadoop_path.getParent().toString() or ".")

    @property
    def is_mounted(self) -> bool:
        """Whether this path is on a locally mounted file system, not HDFS or an object store."""
        return self._file_system.getUri().getScheme() == "file"

    def fresh(self, prefix: str) -> Location:
        """Return a unique child path whose name starts with ``prefix``."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[Location]:
        """List directory entries sorted by name, skipping hidden ones that Spark ignores."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = sorted(status.getPath().getName() for status in statuses)
        return [self / name for name in names if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader.open(self._file_system.getConf(), self._hadoop_path)
        ) as file:
            return file.getRowGroups().size()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        with closing(self._file_system.create(self._hadoop_path)) as stream:
            stream.write(bytearray(text.encode()))

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file, which must not already exist."""
        temp_file = self.parent.fresh("_draft")
        temp_file.write_text(text)
        temp_file.move_to(self)

    def replace_text(self, text: str) -> None:
        """Atomically overwrite a small UTF-8 file so readers never see a partial write."""
        jvm = self.spark._jvm
        temp_file = self.parent.fresh("_draft")
        if self.is_mounted:
            # Use the raw file system: the OS rename is atomic, but a checksum sidecar would lag.
            raw_fs = self._file_system.getRawFileSystem()
            with closing(raw_fs.create(temp_file._hadoop_path)) as stream:
                stream.write(bytearray(text.encode()))
            if not raw_fs.rename(temp_file._hadoop_path, self._hadoop_path):
                raise OSError(f"could not replace {self.path}")
            return
        temp_file.write_text(text)
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        context.rename(temp_file._hadoop_path, self._hadoop_path, options)

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller has just created."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
