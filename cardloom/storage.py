"""Helpers for file listings and small metadata files on the session's configured file system."""

import re
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to a path so that it resolves identically on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_arrow_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, for use in Python tasks."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", qualified_path), safe=":/@")
    )


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``base_dir``."""
    filesystem, glob_path = resolve_hadoop_path(spark, f"{base_dir}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString() for status in filesystem.globStatus(glob_path) or []
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes for a path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    summary = filesystem.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file, raising ``FileExistsError`` if it already exists."""
    parent_dir, file_name = path.rsplit("/", 1)
    filesystem, temp_path = resolve_hadoop_path(
        spark, f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    _, target_path = resolve_hadoop_path(spark, path)
    if filesystem.exists(target_path) or not filesystem.rename(temp_path, target_path):
        filesystem.delete(temp_path, False)
        raise FileExistsError(path)
