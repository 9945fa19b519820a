"""File operations that DataFrame readers and writers do not provide, for any file system Spark supports."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for a given location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Resolve a path to its percent-encoded physical URI, for readers that do not support mount tables."""
        base_path = self._fs.makeQualified(self._path(path))
        missing_parts = []
        while not (base_path.isRoot() or self._fs.exists(base_path)):
            base_path, missing_parts = base_path.getParent(), [
                base_path.getName(),
                *missing_parts,
            ]
        resolved = self._fs.resolvePath(base_path).toUri().toString()
        return (
            "/".join([resolved.removesuffix("/"), *map(quote, missing_parts)])
            if missing_parts
            else resolved
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing and renaming a temporary file. Fails if the path exists."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def new_folder(self, parent: str) -> ManagedFolder:
        """Allocate a unique folder path under ``parent`` without creating it."""
        return ManagedFolder(self, parent)


class ManagedFolder:
    """A uniquely named folder owned by this run, and therefore the only kind of path the package ever deletes."""

    def __init__(self, file_system: HadoopFileSystem, parent: str) -> None:
        self._files = file_system
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        self._files._fs.delete(self._files._path(self.path), True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits. The folder must already exist."""
        self._files._fs.deleteOnExit(self._files._path(self.path))
