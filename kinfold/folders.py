"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI with a trailing slash."""
        return self._fs.makeQualified(self._locate()).toString().rstrip("/") + "/"

    def encloses(self, other: "Folder") -> bool:
        """Return whether `other` is this directory or is nested under it."""
        return other.uri().startswith(self.uri())

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._locate(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._fs.globStatus(self._locate(pattern)) or ())

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, temp_name: str) -> None:
        """Create a small file atomically by writing `temp_name` and renaming it. Never overwrites an existing file."""
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target_path = self._locate(name)
        if self._fs.exists(target_path) or not self._fs.rename(
            self._locate(temp_name), target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class ManagedTempDir(Folder):
    """A temporary directory with a generated random name. This is the only kind of directory the library deletes."""

    def __init__(self, spark: SparkSession, parent_path: str, prefix: str = ""):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(spark, f"{parent_path}/{self.name}")

    def delete(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._locate(), True)
