"""Looking at files wherever Spark can read them, not only on the driver's disk."""

from __future__ import annotations

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = locate(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = locate(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of every file at or below ``path``, in order of path."""
    fs, hpath = locate(spark, path)
    found, remaining = [], fs.listFiles(hpath, True)
    while remaining.hasNext():
        status = remaining.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    fs, hpath = locate(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, replacing an earlier one."""
    fs, hpath = locate(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
