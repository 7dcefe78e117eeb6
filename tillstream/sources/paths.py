"""Path utilities for any Spark-supported file system: ``file://``, ``hdfs://``, ``s3a://``, etc."""

from __future__ import annotations

import time
from functools import cached_property
from types import SimpleNamespace
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Run ID embedded in the names of directories this process creates and of files moved out of them.
_THIS_RUN = uuid4().hex[:20]
# URIs of the non-empty metadata files, such as commit records, written by this process.
_own_notes: set[str] = set()


class StorePath:
    """A file or directory in shared storage, for file operations outside the DataFrame API."""

    def __init__(
        self, spark: SparkSession, uri: str, ancestor: StorePath | None = None
    ):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._ancestor = ancestor

    def __truediv__(self, name: str) -> StorePath:
        return StorePath(self.spark, f"{self.uri}/{name}", self)

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.uri!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    def beside(self, name: str) -> StorePath:
        """Return the sibling path with the given name."""
        return StorePath(
            self.spark, self.uri.removesuffix(self.name) + name, self._ancestor
        )

    def qualified(self) -> StorePath:
        """Return the absolute path, including its scheme."""
        return StorePath(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        statuses = self._fs.globStatus((self / pattern)._path)
        if not statuses:
            return []
        # Joining the paths in the JVM takes one Py4J call instead of three per match.
        paths = self._java.stat_to_paths(statuses)
        listing = self._java.wrap_array(paths).mkString("\0")
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\0")
        )

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Atomically create a small text file, which must not already exist."""
        if self.exists():
            raise FileExistsError(self.uri)
        staging_path = self.beside(f"{self.name}.{uuid4().hex}.draft") if text else self
        stream = self._fs.create(staging_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if staging_path is not self:
            staging_path.move_to(self)
            _own_notes.add(self.uri)

    def touch(self) -> None:
        """Set a modification time later than that of any previously touched file."""
        time.sleep(0.002)
        self._fs.setTimes(self._path, time.time_ns() // 1_000_000, -1)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self.uri}")

    def move_to(self, target: StorePath) -> None:
        """Rename a file within its file system; a no-op if another process already renamed it."""
        try:
            is_moved = self._fs.rename(self._path, target._path)
        except Py4JJavaError:
            if self.exists():
                raise
            is_moved = False
        if not is_moved and (self.exists() or not target.exists()):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def discard_if_own(self) -> bool:
        """Delete this path only if the current run created it, and return whether it did."""
        is_owned = _THIS_RUN in self.name or self.uri in _own_notes
        if is_owned:
            self._fs.delete(self._path, True)
            _own_notes.discard(self.uri)
        return is_owned

    def retire(self, archive_path: StorePath) -> None:
        """Delete this path if the current run created it, otherwise move it to ``archive_path``."""
        if not self.discard_if_own() and self.exists():
            archive_path.beside("").make_folder()
            self.move_to(archive_path)

    def new_folder(self, prefix: str = "") -> OwnedFolder:
        """Return a unique subdirectory path."""
        return OwnedFolder(self, prefix)

    @cached_property
    def _java(self) -> SimpleNamespace:
        """JVM handles, shared with the ancestor path because each lookup costs a Py4J call."""
        if self._ancestor:
            return self._ancestor._java
        jvm = self.spark._jvm
        path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
        return SimpleNamespace(
            path=path_class,
            file_system=path_class(self.uri).getFileSystem(
                self.spark._jsc.hadoopConfiguration()
            ),
            stat_to_paths=getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths,
            wrap_array=getattr(jvm, "scala.Predef").genericWrapArray,
        )

    @cached_property
    def _path(self):
        return self._java.path(self.uri)

    @property
    def _fs(self):
        return self._java.file_system


class OwnedFolder(StorePath):
    """A uniquely named directory owned by the current run."""

    def __init__(self, parent: StorePath, prefix: str):
        name = f"{prefix}{_THIS_RUN}{uuid4().hex[-16:]}"
        super().__init__(parent.spark, f"{parent.uri}/{name}", parent)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self.discard_if_own()
