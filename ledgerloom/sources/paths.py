"""Basic file operations through the Hadoop FileSystem that Spark uses for a path."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def is_mounted(self) -> bool:
        """Whether the path is on a locally mounted file system (the ``file:`` scheme)."""
        return self._location.startswith("file:")

    @property
    def bare(self) -> str:
        """The absolute path without scheme and host."""
        return self._path.toUri().getPath()

    @property
    def uri(self) -> str:
        """The location as a URI, with special characters escaped."""
        return self._path.toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The equivalent URI for opening this path through Arrow on an executor."""
        return re.sub(r"\As3a:", "s3:", self.uri)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self, prefix: str = "") -> list["SharedPath"]:
        """Return the entries whose names start with ``prefix``, or ``[]`` if this is not a folder."""
        if not self._system.isDirectory(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return [self / name for name in sorted(names) if name.startswith(prefix)]

    def last_match(self, pattern: str) -> "SharedPath | None":
        """Return the last path by name under this folder that matches a glob pattern, if any."""
        glob = self._spark._jvm.org.apache.hadoop.fs.Path(
            f"{escape_glob(self)}/{pattern}"
        )
        matches = self._system.globStatus(glob)
        return (
            SharedPath(self._spark, matches[-1].getPath().toString())
            if matches
            else None
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> "SharedPath":
        """Create a temporary subfolder that is deleted on application exit."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        self._system.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def passing_folder(self) -> Iterator["SharedPath"]:
        """Create a temporary subfolder that is deleted when the ``with`` block exits."""
        folder = self / uuid.uuid4().hex
        folder.make_folder()
        try:
            yield folder
        finally:
            self._system.delete(folder._path, True)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. Fails if it already exists."""
        temp_file = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)


def escape_glob(location: str) -> str:
    """Escape wildcards in a location, because Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(location))
