"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any storage Spark is configured for."""

from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

from garimpo.errors import MissingInputError


class StorageSize(NamedTuple):
    bytes: int
    files: int


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def require(spark: SparkSession, path: str, what: str, remedy: str) -> None:
    """Raise ``MissingInputError`` with a suggested fix if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"No {what} at {path}. {remedy}")


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def size(spark: SparkSession, folder: str) -> StorageSize:
    """Return the total bytes and file count of a folder, including its subfolders."""
    fs, hadoop_path = locate(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return StorageSize(summary.getLength(), summary.getFileCount())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    fs, hadoop_path = locate(spark, path)
    fs.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()
