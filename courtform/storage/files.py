"""Manage small metadata files on any file system that Spark supports (local, HDFS, object stores)."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_of(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_of(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified path. The catalog would resolve a relative path against the warehouse."""
        return self._files.makeQualified(self._path_of(self.path)).toString()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern. Unlike ``names``, this scales to large folders."""
        return len(self._files.globStatus(self._child(pattern)) or ())

    def is_folder(self) -> bool:
        """Return True if the path is a folder, or False if it is a file."""
        return self._files.getFileStatus(self._path_of(self.path)).isDirectory()

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._files.getContentSummary(self._path_of(self.path)).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._path_of(self.path)):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path_of(self.path))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically, failing if it already exists.

        If two jobs publish the same name concurrently, one fails on HDFS. Where a rename overwrites,
        as on local disks and most object stores, both can succeed and the last write wins.
        """
        temp_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def remove(self, name: str) -> None:
        """Delete a subfolder recursively. Use only for data that the caller wrote in the current run."""
        self._files.delete(self._child(name), True)

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"


class CommitLog:
    """A folder of sequentially numbered JSON entries, where the latest entry is the current state.

    Appending is the single step that makes a change visible. It fails if another job has appended
    since this log was opened. This is a best-effort conflict check, not a lock; see ``Folder.publish_json``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.length = self._find_length()
        self.latest = self.entry(self.length) if self.length else None

    def _find_length(self) -> int:
        """Find the last entry number by exponential search. Numbers are contiguous, so no listing is needed."""
        length, stride = 0, 1
        while stride:
            if self._folder.holds(self._file_name(length + stride)):
                length, stride = length + stride, stride * 2
            else:
                stride //= 2
        return length

    def append(self, entry: dict) -> int:
        """Append an entry and return its 1-based number."""
        self._folder.publish_json(self._file_name(self.length + 1), entry)
        self.length, self.latest = self.length + 1, entry
        return self.length

    def entry(self, number: int) -> dict:
        return self._folder.read_json(self._file_name(number))

    @staticmethod
    def _file_name(number: int) -> str:
        return f"{number:010d}.json"
