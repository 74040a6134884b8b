"""File operations using the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists(directory):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def listing(self, path: str) -> list[tuple[str, int, int]]:
        """Recursively list the name, size and modification time of every file at or under a path."""
        iterator = self._system.listFiles(self._path(path), True)
        entries = []
        while iterator.hasNext():
            status = iterator.next()
            entries.append(
                (
                    status.getPath().getName(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return sorted(entries)

    def touch(self, path: str) -> None:
        """Create an empty file. This is atomic on every storage backend."""
        self._system.create(self._path(path)).close()

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Use only on uniquely named directories created by the current job."""
        self._system.delete(self._path(directory), True)

    def move(self, source: str, target: str) -> None:
        """Rename a directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
