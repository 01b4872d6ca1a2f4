"""File and folder operations for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Hadoop path to an Arrow file system URI, for tasks that open files directly."""
    qualified_path = FileSystem(spark, path).qualified(path)
    return re.sub(r"\As3a:", "s3:", qualified_path).removeprefix("file:")


class FileSystem:
    """The Hadoop file system for `location`, with the same configuration as Spark's readers and writers."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, including scheme and authority."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> set[str]:
        """Return the names of a folder's entries."""
        return {
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        }

    def has_entries(self, folder: str) -> bool:
        """Return whether a folder is non-empty, without listing it in full."""
        return self._system.listStatusIterator(self._path(folder)).hasNext()

    def subfolders(self, folder: str, depth: int) -> list[str]:
        """List the paths `depth` levels below a folder, excluding hidden ones."""
        paths = [folder]
        for _ in range(depth):
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in sorted(self.names(path))
                if name[0] not in "._"
            ]
        return paths

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file and any missing parent folders. Fails if the file exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if `target` exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a folder that the caller created in this run."""
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Mark a temporary folder that the caller just created for deletion when the application exits."""
        self._system.deleteOnExit(self._path(path))
