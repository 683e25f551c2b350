"""File utilities for any file system supported by the session's Hadoop configuration."""

import os
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path) and file_system.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def file_stamps(self) -> dict[str, list[int]]:
        """Return the size and modification time of this file, or of each data file in this directory, by path."""
        file_system, path = self._resolve()
        status = file_system.getFileStatus(path)
        if status.isFile():
            return {
                status.getPath().toString(): [
                    status.getLen(),
                    status.getModificationTime(),
                ]
            }
        files_df = self.spark.read.format("binaryFile").load(self.path)
        rows = files_df.selectExpr(
            "path", "length", "unix_millis(modificationTime)"
        ).collect()
        return {file_path: stats for file_path, *stats in rows}

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob pattern."""
        file_system, path = (self / pattern)._resolve()
        return bool(file_system.globStatus(path))

    def create_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def read_bytes(self, limit: int | None = None) -> bytes:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def rename_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        (file_system, path), (_, target_path) = self._resolve(), target._resolve()
        file_system.mkdirs(target_path.getParent())
        if target.exists() or not file_system.rename(path, target_path):
            raise OSError(f"could not rename {self} to {target}")

    def is_finished(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed write."""
        return (self / SUCCESS_MARKER).exists()

    def mark_finished(self) -> None:
        """Ensure the ``_SUCCESS`` marker exists, even on clusters configured not to write it."""
        if not self.is_finished():
            (self / SUCCESS_MARKER).write_text("")


class UniqueFolder(Location):
    """A uniquely named directory that this instance creates and can therefore safely delete."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, (parent / self.name).path)
        self.create_folder()

    def remove(self, child_name: str | None = None) -> None:
        """Recursively delete the directory, or only the given entry in it."""
        file_system, path = (self / child_name if child_name else self)._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


class TemporaryFolder(UniqueFolder):
    """A temporary directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent, prefix)
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)
