"""Read and write small metadata files on any file system that Spark is configured to access."""

import re
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but other stores do not, so at least serialize renames across threads.
_RENAME_LOCK = threading.Lock()

# Matches characters that Spark treats as glob wildcards or escapes in a path.
GLOB_CHAR_PATTERN = r"([\\*?\[\]{}])"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(GLOB_CHAR_PATTERN, r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the percent-encoded ``absolute`` path, matching how Spark reports input file paths."""
        return self._path(self.absolute(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._hadoop.exists(self._path(path))

    def signature(self, path: str) -> str:
        """Return a fingerprint of a file's size and modification time, used to detect rewrites."""
        status = self._hadoop.getFileStatus(self._path(path))
        return f"{status.getLen()}-{status.getModificationTime()}"

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a folder."""
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def modified_seconds(self, path: str) -> int:
        """Return a file's modification time in epoch seconds."""
        return (
            self._hadoop.getFileStatus(self._path(path)).getModificationTime() // 1000
        )

    def matches(self, folder: str, pattern: str) -> list[str]:
        """List the paths under a folder that match a glob pattern, sorted by name."""
        return [status.getPath().toString() for status in self._glob(folder, pattern)]

    def last_match(self, folder: str, pattern: str) -> str | None:
        """Return the last path in ``matches``, if any, without fetching the others from the JVM."""
        statuses = self._glob(folder, pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file in full."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a UTF-8 text file using ``create_file``."""
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _RENAME_LOCK:
            if self._hadoop.exists(target_path) or not self._hadoop.rename(
                temp_path, target_path
            ):
                raise (
                    FileExistsError(path)
                    if self._hadoop.exists(target_path)
                    else OSError(f"Could not create {path}")
                )

    def _glob(self, folder: str, pattern: str) -> Sequence:
        return (
            self._hadoop.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
            or []
        )


class ManagedFolder(FileSystem):
    """A new, uniquely named folder. The library can delete only these folders, and only in the run that owns them."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, prefix)
        self.path = f"{prefix}-{uuid.uuid4().hex}"
        self._own = self._path(self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._hadoop.delete(self._own, True)
        self._hadoop.cancelDeleteOnExit(self._own)


class TemporaryFolder(ManagedFolder):
    """A ``ManagedFolder`` that is created immediately and deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, prefix)
        self._hadoop.mkdirs(self._own)
        self._hadoop.deleteOnExit(self._own)
