"""Hadoop FileSystem operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import SparkSession


class ClusterPath:
    """A local, HDFS or object-store path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> ClusterPath:
        return ClusterPath(self._spark, f"{self._location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, for tasks that open files directly."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self) -> bool:
        """Return whether this path matches anything as a glob pattern."""
        return bool(self._files.globStatus(self._path))

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return the names of direct children, or an empty list if this is not a directory."""
        if not self._files.isDirectory(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def file_names(self) -> Iterator[str]:
        """Lazily yield the names of all files under this path, recursively."""
        if self.exists():
            listing = self._files.listFiles(self._path, True)
            while listing.hasNext():
                yield listing.next().getPath().getName()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Fingerprint all files under this path or glob by path, size and modification time."""
        num_files = combined_hash = 0
        for match in self._files.globStatus(self._path) or []:
            listing = self._files.listFiles(match.getPath(), True)
            while listing.hasNext():
                file = listing.next()
                metadata = f"{file.getPath().toString()} {file.getLen()} {file.getModificationTime()}"
                combined_hash ^= int(hashlib.sha256(metadata.encode()).hexdigest(), 16)
                num_files += 1
        return f"{self._location}: {num_files} files, {combined_hash:064x}"

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        temp_path = self._path.suffix(".pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self}")

    def create_folder(self) -> OwnedFolder:
        """Create this directory, which must not exist yet."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise FileExistsError(
                f"could not create {self}; is another run writing there?"
            )
        return OwnedFolder(self._spark, self._location)


class OwnedFolder(ClusterPath):
    """A directory created by this run. A run may only delete directories that it created."""

    def remove(self) -> None:
        self._files.delete(self._path, True)
