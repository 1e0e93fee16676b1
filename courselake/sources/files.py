"""Hadoop FileSystem operations that the DataFrame reader and writer APIs do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def last_match(self) -> HadoopPath | None:
        """Expand the path as a glob pattern and return the last match in name order, or None if nothing matches."""
        matches = self._system.globStatus(self._path)
        return (
            HadoopPath(self._spark, matches[len(matches) - 1].getPath().toString())
            if matches
            else None
        )

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_path = HadoopPath(
            self._spark, f"{self._path.getParent().toString()}/_draft-{uuid4().hex}"
        )._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            self._system.delete(temp_path, False)
            raise FileExistsError(str(self))
