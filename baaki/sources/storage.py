"""File-system helpers that work on any Hadoop-compatible store.

A path that is not there is an answer; every other error of the store is raised,
so that a job never takes an unreachable table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None if it is in another kind of store."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (a folder listing, not
    a data read); none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not exist yet."""
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all its files; only for folders that the caller has just made."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
