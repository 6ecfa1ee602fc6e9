"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any file system the session can write to.
"""

import uuid

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of files and folders that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def list_folder_names(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted folder names in `parent`, or an empty list if it does not exist."""
    file_system, pattern = _resolve(spark, f"{parent}/*")
    statuses = file_system.globStatus(pattern) or []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in `parent` that contain a `_SUCCESS` marker."""
    return [
        marker.split("/")[-2] for marker in glob_paths(spark, f"{parent}/*/_SUCCESS")
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a `_SUCCESS` marker to a folder populated by multiple Spark writes."""
    write_text(spark, f"{folder}/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 text file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 text file, or return None if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


class ManagedFolder:
    """A new, uniquely named folder in `parent`. The library only ever deletes managed folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._file_system, self._made = _resolve(spark, self.path)
        self._file_system.mkdirs(self._made)

    def remove(self) -> None:
        """Delete the folder recursively and cancel any pending delete-on-exit."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


class TemporaryFolder(ManagedFolder):
    """A managed folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, parent, f"settlebook-{label}-")
        self._file_system.deleteOnExit(self._made)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
