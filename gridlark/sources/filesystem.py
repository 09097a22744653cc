"""Path operations built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopPath:
    """A file or directory path on any file system the session is configured for."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def name(self) -> str:
        """The final path component."""
        return self._resolve()[1].getName()

    @property
    def parent(self) -> HadoopPath:
        """The parent directory."""
        fs, path = self._resolve()
        return HadoopPath(self.spark, fs.makeQualified(path).getParent().toString())

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob pattern, or an empty list if the directory is missing."""
        fs, path = (self / pattern)._resolve()
        return sorted(
            status.getPath().getName() for status in fs.globStatus(path) or ()
        )

    def touch(self) -> None:
        """Create an empty file. Raises if it already exists."""
        fs, path = self._resolve()
        fs.create(path, False).close()

    def move_to(self, target: HadoopPath) -> None:
        """Move this directory to ``target`` on the same file system. Raises if the target already exists."""
        (fs, source_path), (_, target_path) = self._resolve(), target._resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def delete(self) -> None:
        """Recursively delete this directory. Use only on directories created by this application."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Raises if it already exists."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
