"""File and path utilities built on the Hadoop FileSystem API."""

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# `is_write_complete` relies on _SUCCESS markers, so enable them even if the cluster disables them.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, f"{directory}/_SUCCESS")


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [match.getPath().toString() for match in fs.globStatus(hadoop_path) or []]


def get_folder_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def new_staging_path(path: str) -> str:
    """Return a unique sibling path, prefixed with an underscore so that readers ignore it."""
    return f"{path.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"


def publish(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Rename output staged at a `new_staging_path` so that it appears atomically at the target."""
    fs, hadoop_path = _get_fs_and_path(spark, target_path)
    if not fs.rename(
        _get_fs_and_path(spark, staging_path)[1], hadoop_path
    ) and not exists(spark, target_path):
        raise OSError(f"could not move {staging_path} to {target_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file."""
    staging_path = new_staging_path(path)
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    publish(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def find_first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the first file at or under a path or glob that Spark would read, or ``None``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    for match in fs.globStatus(hadoop_path) or []:
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            path = files.next().getPath().toString()
            if not re.search("/[_.]", path.removeprefix(match.getPath().toString())):
                return path
    return None


def is_parquet(spark: SparkSession, pattern: str) -> bool:
    """Detect Parquet from the path's extension or the magic bytes of its first data file."""
    if pattern.endswith(".parquet"):
        return True
    if (first_file := find_first_data_file(spark, pattern)) is None:
        return False
    fs, hadoop_path = _get_fs_and_path(spark, first_file)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(4)) == b"PAR1"
