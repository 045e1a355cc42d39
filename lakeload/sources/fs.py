"""Filesystem calls the DataFrame API has no words for.

Staging folders are created by the jobs and removed again once published; that and
existence checks are the only filesystem work the library does outside Spark readers
and writers. Everything goes through the Hadoop FileSystem of the session, so the same
code works on local disk, HDFS or an object store. This module is the one place that
reaches the JVM gateway.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one visible (not ``_`` or ``.``) file."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes in all files below a folder, 0 if it is absent."""
    fs, p = _fs_and_path(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def delete_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this library created during the current run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a staging plan, in one piece."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (scheme included), as Spark reports file paths."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toString()
