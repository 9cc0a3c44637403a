"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

import hashlib
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ticketmill.errors import InputError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using Spark's default scheme and working directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Fetch a Java array as strings in bulk; iterating would cost one JVM call per element."""
    joined = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        java_array
    ).mkString("\0")
    return joined.split("\0") if joined else []


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    statuses = file_system.globStatus(hadoop_path)
    return (
        sorted(
            _java_array_to_strings(
                spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
            )
        )
        if statuses
        else []
    )


def input_files(df: DataFrame) -> list[str]:
    """Like `DataFrame.inputFiles`, but faster for large numbers of files."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def size(spark: SparkSession, uri: str) -> int:
    """Return the file size in bytes for a URI from `input_files`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short hash of the inputs' metadata that changes when files are added or rewritten."""
    metadata = []
    for path in paths:
        file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        if not file_system.exists(hadoop_path):
            raise InputError(f"The input {path} does not exist")
        status = file_system.getFileStatus(hadoop_path)
        summary = file_system.getContentSummary(hadoop_path)
        metadata.append(
            (
                status.getPath().toString(),
                status.getModificationTime(),
                summary.getFileCount(),
                summary.getLength(),
            )
        )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]
