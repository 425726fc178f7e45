"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Keyed tables are mostly hex digests, which zstd halves in size and Snappy does not compress.
KEYED_CODEC = "zstd"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark reads paths such as ``users[2].csv`` literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


@dataclass(frozen=True)
class Location:
    """A file or folder, identified by a path or by a URI such as ``s3a://bucket/key``."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, name))

    @property
    def name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    def absolute(self) -> Location:
        """Return the fully qualified location. The catalog resolves relative paths differently."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        return self.exists() and self._status().isDirectory()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def modified_at(self) -> int:
        """Return the modification time in milliseconds since the Unix epoch."""
        return self._status().getModificationTime()

    def children(self) -> list[Location]:
        """Return the direct children sorted by name, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        fs, path = self._resolve()
        names = sorted(status.getPath().getName() for status in fs.listStatus(path))
        return [self / name for name in names]

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of every file under the folder."""
        fs, path = self._resolve()
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory():
                yield from (
                    (f"{name}/{subpath}", size)
                    for subpath, size in (self / name).walk()
                )
            else:
                yield name, status.getLen()

    def read_bytes(self) -> bytes:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_note(self) -> str:
        """Read the line written by :meth:`write_note`, or an empty string if there is none."""
        if not self.exists():
            return ""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return stream.readLine() or ""
        finally:
            stream.close()

    def write_note(self, line: str) -> None:
        """Write one short line of ASCII metadata, overwriting any existing file."""
        self.write_bytes(line.encode("ascii"))

    def write_bytes(self, content: bytes) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        (fs, path), (_, target_path) = self._resolve(), target._resolve()
        fs.mkdirs(target_path.getParent())
        if target.exists() or not fs.rename(path, target_path):
            raise OSError(f"Cannot move {self.path} to {target.path}.")

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder location without creating it."""
        return OwnedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    def _status(self):
        fs, path = self._resolve()
        return fs.getFileStatus(path)

    def _resolve(self):
        # Use a single getattr, because each dotted Py4J lookup triggers a classpath search.
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Location):
    """A folder allocated by the current run with :meth:`Location.new_folder`.

    Only these folders support deletion, so a bad argument or setting cannot delete real data.
    """

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)
