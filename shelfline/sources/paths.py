"""Paths on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class StoragePath:
    """A Hadoop path with file operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession, location: object):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        if target.exists() or not self._files.rename(self._path, target._path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"cannot move {self} to {target}")


class TemporaryFolder(StoragePath):
    """A newly created folder that is deleted when Spark exits, unless removed earlier."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(location)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
