"""Directory and small-file operations on any file system the session is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on HDFS, an object store or a local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> HadoopPath:
        """The parent directory."""
        return HadoopPath(self.spark, self.path.rpartition("/")[0])

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def rename_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists():
            raise FileExistsError(target.path)
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"Could not rename {self.path} to {target.path}.")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from this directory."""
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file to a staging path, then rename it so readers never see a partial file."""
        staging_path = self / f"_pending-{uuid.uuid4().hex}"
        fs, path = staging_path._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        staging_path.rename_to(self / name)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
