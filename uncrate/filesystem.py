"""Path resolution and status lookups using the same Hadoop file systems as Spark's readers."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession


class PathStatus(NamedTuple):
    uri: str
    is_folder: bool
    length: int
    modified_millis: int


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, in the format used by Spark's file listings."""
    return hadoop_path(spark, path)[1].toString()


def path_status(spark: SparkSession, path: str) -> PathStatus | None:
    """Return the status of ``path``, or None if it does not exist."""
    filesystem, qualified = hadoop_path(spark, path)
    if not filesystem.exists(qualified):
        return None
    status = filesystem.getFileStatus(qualified)
    return PathStatus(
        qualified.toString(),
        status.isDirectory(),
        status.getLen(),
        status.getModificationTime(),
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
