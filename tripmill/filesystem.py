"""Path and small-file utilities for any filesystem Spark can read, such as HDFS or an object store."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(directory: str, *parts: str) -> str:
    """Join path components to a directory path or URI with single slashes."""
    return "/".join([directory.rstrip("/"), *parts])


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and its parents if they don't exist, and return the path."""
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.mkdirs(hadoop_path)
    return path


def list_data_paths(spark: SparkSession, path: str) -> list[str]:
    """List a directory's paths in sorted order, skipping marker and hidden files. For a file, list only that file."""
    filesystem, hadoop_path = resolve(spark, path)
    entries = (
        status.getPath().toString() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(
        entry for entry in entries if not base_name(entry).startswith(("_", "."))
    )


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first non-empty file that ``list_data_paths`` would list, or None if there is none."""
    filesystem, hadoop_path = resolve(spark, path)
    statuses = (
        status
        for status in filesystem.listStatus(hadoop_path)
        if status.isFile() and status.getLen()
    )
    uris = (status.getPath().toString() for status in statuses)
    return min(
        (uri for uri in uris if not base_name(uri).startswith(("_", "."))), default=None
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = resolve(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str, max_bytes: int | None = None) -> bytes:
    """Read a small file in full, or the first ``max_bytes`` bytes of a file of any size."""
    filesystem, hadoop_path = resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(
            stream.readAllBytes() if max_bytes is None else stream.readNBytes(max_bytes)
        )
