"""Path helpers through Spark's Hadoop file system layer, so local folders and
cluster stores behave alike."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The path as Spark reports it in file metadata, decoded."""
    fs, p = _fs_and_path(spark, path)
    return unquote(fs.makeQualified(p).toString())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one non-hidden file, at any depth."""
    if not exists(spark, path):
        return False
    fs, p = _fs_and_path(spark, path)
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def names(spark: SparkSession, path: str) -> set[str]:
    """Names of what lies directly in a folder; none if it does not exist."""
    fs, p = _fs_and_path(spark, path)
    return {entry.getPath().getName() for entry in fs.listStatus(p)} if fs.exists(p) else set()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a new small text file; fails if there is one already."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray("".join(f"{line}\n" for line in lines).encode()))
    finally:
        out.close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """The lines of a small text file."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()
