"""File operations for stored tables, using the Hadoop file system that Spark resolves for each path."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the path is missing or is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder."""
    if not _rename(spark, source, target):
        raise OSError(f"Could not move {source} to {target}.")


def _rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    return fs.rename(_get_filesystem_and_path(spark, source)[1], target_path)


def try_create_folder_atomically(
    spark: SparkSession, folder: str, file_name: str, text: str, drafts: str
) -> bool:
    """Atomically create ``folder`` containing one file. Return False if another writer created it first.

    The folder is staged under ``drafts`` and renamed into place. A rename never overwrites a non-empty folder, so
    reading the file back shows which writer won the race.
    """
    staging_path = f"{drafts}/{uuid4().hex}"
    write_bytes(spark, f"{staging_path}/{file_name}", text.encode())
    return (
        _rename(spark, staging_path, folder)
        and read_text(spark, f"{folder}/{file_name}") == text
    )


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named subfolder of ``parent``. Only the subfolder is deleted when the application exits."""
    folder = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named subfolder of ``parent``. Only the subfolder is deleted when the context exits."""
    folder = f"{parent}/{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
