"""Basic file operations under a root directory, on any file system configured for Spark."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem API. All paths are relative to `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, relative_path: str = ""):
        return self._hadoop_path(f"{self.root}/{relative_path}")

    def names(self, directory: str = "") -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(path)
        )

    def size(self, relative_path: str = "") -> int:
        return self._system.getContentSummary(self._path(relative_path)).getLength()

    def read_text(self, file_path: str) -> str:
        stream = self._system.open(self._path(file_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, file_path: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_path = f"{file_path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, file_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. An existing target is never overwritten."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(f"{self.root}/{target}")
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"cannot move {source} to {target} in {self.root}")

    def create_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def create_for_this_run(self) -> None:
        """Create the root directory, which must not exist, and delete it on application exit."""
        path = self._path()
        if self._system.exists(path):
            raise FileExistsError(self.root)
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)
