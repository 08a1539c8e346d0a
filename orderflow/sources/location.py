"""A path abstraction for any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A wrapper around Hadoop's FileSystem API for listings, renames and small metadata files."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(self.spark, self._path.getParent().toString())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def identity(self) -> str:
        """Return the fully qualified path, plus the size and modification time for a file."""
        status = self._fs.getFileStatus(self._path)
        version = (
            f" {status.getLen()} {status.getModificationTime()}"
            if status.isFile()
            else ""
        )
        return status.getPath().toString() + version

    def make_folder(self) -> None:
        """Create the folder and any missing parents."""
        self._fs.mkdirs(self._path)

    def numbered_children(self, partition_column: str) -> list[int]:
        """Return ``N`` for every child named ``<partition_column>=N``, in ascending order."""
        if not self.exists():
            return []
        # Fetch the listing as one "{path,path}" string, since a table may have thousands of batches.
        paths = self._hadoop("FileUtil").stat2Paths(self._fs.listStatus(self._path))
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        child_pattern = rf"/{partition_column}=(-?\d+)[,}}]"
        return sorted(map(int, re.findall(child_pattern, listing)))

    def glob(self, pattern: str) -> list[Location]:
        """Return the paths under this folder that match a Hadoop glob pattern."""
        statuses = self._fs.globStatus((self / pattern)._path) or []
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch folders created by this run."""
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create or overwrite a small UTF-8 file, so readers never see a partial write."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_file._path, self._path):
            temp_file._rename_onto(self)

    def _rename_onto(self, target: Location) -> None:
        """Overwrite ``target`` via ``FileContext``, since a plain HDFS rename fails if it exists."""
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path, target._path, options)

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _path(self):
        return self._hadoop("Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
