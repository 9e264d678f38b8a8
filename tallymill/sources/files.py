"""List paths and read or write small metadata files on any Hadoop-compatible file system.

These helpers only handle paths, sizes and small documents, never table data.
"""

import json
import re
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects, for which PySpark has no public API."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under `base_dir` that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(
        spark, re.sub(r"([\\*?\[\]{}])", r"\\\1", base_dir) + "/" + pattern
    )
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM: one Py4J call per path takes far longer than the listing itself.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(re.split(r",(?=[\w+.-]+:/)", joined_paths[1:-1]))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob pattern matches any file or directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise FileNotFoundError unless the path exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def get_data_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total data file size, excluding markers and checksums, without opening files."""

    def get_size_bytes(pattern: str) -> int:
        fs, hadoop_path = get_fs_and_path(spark, pattern)
        statuses = fs.globStatus(hadoop_path) or ()
        return sum(
            fs.getContentSummary(status.getPath()).getLength() for status in statuses
        )

    return get_size_bytes(path) - get_size_bytes(f"{path}/[_.]*")


def write_json_file(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, default=str).encode() + b"\n")
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
