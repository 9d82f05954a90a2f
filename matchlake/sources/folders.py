"""Folder operations that Spark has no API for, on any Hadoop-compatible file system."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def get_input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input files as URL-decoded paths that Spark readers accept."""
    return [unquote(uri) for uri in df.inputFiles()]


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def mounted_path(self) -> str | None:
        """Return the local path for use outside Hadoop, or None if the folder is not on the local file system."""
        uri = self._file_system.makeQualified(self._root).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self._file_system.exists(self._root):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._root)
        )

    def touch(self, name: str) -> None:
        """Create an empty file in the folder. Fails if the file exists."""
        self._file_system.create(self._hadoop_path(self._root, name), False).close()

    def remove(self) -> None:
        self._file_system.delete(self._root, True)

    def create_temporary(self) -> None:
        """Create the folder and register it for deletion on application exit. Fails if the folder exists."""
        if self._file_system.exists(self._root):
            raise FileExistsError(self._root.toString())
        self._file_system.mkdirs(self._root)
        self._file_system.deleteOnExit(self._root)
