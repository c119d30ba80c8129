"""Path utilities for any file system that Spark can write to."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "viewfs": "viewfs",
    "wasb": "abfs",
    "wasbs": "abfss",
}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a PyArrow URI, for tasks that read or write files directly.

    Raises ``ValueError`` if PyArrow does not support the file system.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.toUri().getScheme():
        hadoop_path = resolve_hadoop_path(spark, path)[0].makeQualified(hadoop_path)
    scheme, rest = hadoop_path.toUri().toASCIIString().split(":", 1)
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"tasks cannot open {scheme}: paths, only {', '.join(_ARROW_SCHEMES)}"
        )
    return f"{_ARROW_SCHEMES[scheme]}:{rest}"


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path, for readers that treat it as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def list_folders_with_file(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the names of the immediate subdirectories of ``parent`` that contain ``file_name``."""
    filesystem, pattern = resolve_hadoop_path(
        spark, f"{escape_glob(parent)}/*/{file_name}"
    )
    return [
        status.getPath().getParent().getName()
        for status in filesystem.globStatus(pattern) or []
    ]


def list_subfolders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``parent``."""
    filesystem, pattern = resolve_hadoop_path(spark, f"{escape_glob(parent)}/*")
    statuses = filesystem.globStatus(pattern) or []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))
