"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class Folder:
    """A folder that may not exist yet. Its methods accept and return names relative to the folder."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(location)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(path)
        self.path: str = self._root.toString()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._root.toUri().toASCIIString()

    def matches(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern, in sorted order."""
        return [self._name_of(status) for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, if any."""
        statuses = self._glob(pattern)
        return self._name_of(statuses[len(statuses) - 1]) if statuses else None

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._child(name))

    def size(self) -> tuple[int, int]:
        """Return the total size in bytes and the file count, including subfolders."""
        summary = self._fs.getContentSummary(self._root)
        return summary.getLength(), summary.getFileCount()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, content: str) -> None:
        """Create a small text file atomically, failing if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        final_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(
                f"{self.path}/{name} has been written by someone else"
            )

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or subfolder within this folder, failing if the destination exists."""
        destination = self._child(new_name)
        self._fs.mkdirs(destination.getParent())
        if self.has(new_name) or not self._fs.rename(self._child(name), destination):
            raise OSError(f"{self.path}/{name} could not be renamed to {new_name}")

    def create(self) -> None:
        """Create the folder if it is missing."""
        self._fs.mkdirs(self._root)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def _name_of(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")


class OwnedFolder(Folder):
    """A folder owned by this instance. Its name is randomly generated, so it holds no other writer's data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex[-16:]}"
        super().__init__(spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        """Delete the folder and its contents."""
        self._fs.delete(self._root, True)


class TemporaryFolder(OwnedFolder):
    """An `OwnedFolder` that is created immediately and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, f"{prefix}-")
        self.create()
        self._fs.deleteOnExit(self._root)

    def discard(self) -> None:
        """Delete the folder now rather than on exit."""
        super().discard()
        self._fs.cancelDeleteOnExit(self._root)
