"""Directory operations on any file system that Spark supports.

This is the only module that deletes files, and a run can only delete a directory that it created.
"""

import functools
import json
import uuid
from collections.abc import Iterator
from typing import Any
from urllib.parse import quote

from pyspark import SparkContext
from pyspark.sql import SparkSession

from coldshelf.errors import ConflictError

_OWNER_FILE = "_OWNER"


class Folder:
    """A path that may not exist yet and can store small JSON metadata files alongside its data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r})"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self.resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        fs, path = self.resolve()
        return fs.isDirectory(path)

    def qualified(self) -> "Folder":
        """Return this location as a normalized, fully qualified URI."""
        fs, path = self.resolve()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_note(self, name: str) -> Any:
        """Parse a JSON metadata file, or return None if it does not exist."""
        fs, path = (self / name).resolve()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, value: Any) -> None:
        """Atomically write a new JSON metadata file. An existing file is never overwritten."""
        fs, path = (self / name).resolve()
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}").resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(
                (
                    json.dumps(value, ensure_ascii=False, separators=(",", ":")) + "\n"
                ).encode()
            )
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise ConflictError(f"{self.path}/{name} was written by another job")

    def resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


class MetadataLog:
    """An append-only log of JSON entries numbered consecutively from 1. Entries are immutable, so reads are cached."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._newest_seen = 0
        self._read = functools.cache(
            lambda number: folder.read_note(self._name(number))
        )

    def newest_first(self) -> Iterator[Any]:
        """Iterate lazily over the entries, newest first."""
        return map(self._read, range(self.newest_number(), 0, -1))

    def newest_number(self) -> int:
        """Return the latest entry number, using exponential search to avoid a directory listing."""
        stride = 1
        while stride:
            if (self._folder / self._name(self._newest_seen + stride)).exists():
                self._newest_seen, stride = self._newest_seen + stride, stride * 2
            else:
                stride //= 2
        return self._newest_seen

    def write(self, number: int, value: Any) -> None:
        """Write an entry, raising ``ConflictError`` if another job has already used its number."""
        self._folder.write_note(self._name(number), value)

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:08d}.json"


class RunFolder(Folder):
    """An output directory that only the run that created it may clear or delete.

    The run ID is written to an owner marker on creation, so a restarted run recognises the directory. Any other
    content at the same path raises ``ConflictError`` and is left untouched, regardless of how the name was derived.
    """

    def __init__(self, parent: Folder, name: str, run_id: str):
        super().__init__(parent.spark, f"{parent.path}/{quote(name, safe='=')}")
        self.run_id = run_id
        self._parent = parent
        self._removal_note = f"_removing-{quote(name, safe='')}"

    def claim(self) -> None:
        """Create the directory and its owner marker, unless this run already owns it."""
        if self._is_being_removed():
            self.remove()
        if not self._is_own():
            self.write_note(_OWNER_FILE, self.run_id)

    def reset(self) -> None:
        """Recreate the directory empty and owned by this run, discarding the run's previous attempt."""
        self.remove()
        self.claim()

    def remove(self) -> None:
        """Delete the directory if this run owns it."""
        if not self._is_being_removed():
            if not self._is_own():
                return
            # An interrupted delete may already have removed the owner marker, so record ownership in the parent too.
            self._parent.write_note(self._removal_note, self.run_id)
        fs, path = self.resolve()
        fs.delete(path, True)
        fs.delete((self._parent / self._removal_note).resolve()[1], False)

    def remove_entry(self, name: str) -> None:
        """Delete one entry of the directory if this run owns the directory."""
        if self._is_own():
            fs, path = (self / name).resolve()
            fs.delete(path, True)

    def _is_being_removed(self) -> bool:
        return self._parent.read_note(self._removal_note) == self.run_id

    def _is_own(self) -> bool:
        if not self.exists():
            return False
        if self.read_note(_OWNER_FILE) == self.run_id:
            return True
        if any(not name.startswith("_draft-") for name in self.names()):
            raise ConflictError(
                f"{self.path} exists and was not created by run {self.run_id}"
            )
        return False


@functools.lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[Any, Any]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
