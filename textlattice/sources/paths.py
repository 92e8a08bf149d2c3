"""File-system checks on paths of any Hadoop-supported file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (file or folder)."""
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).isDirectory()


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose write has been completed."""
    fs, hpath = _status(spark, f"{pattern}/_SUCCESS")
    return [str(f.getPath().getParent()) for f in fs.globStatus(hpath) or []]
