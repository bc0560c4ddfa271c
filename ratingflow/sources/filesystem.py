"""Hadoop FileSystem helpers for listing files and managing completion markers."""

import re
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_sizes(
    spark: SparkSession, path: str, pattern: str = "*"
) -> dict[str, int]:
    """Return the size in bytes of a file, or of each matching file in a folder, skipping hidden and empty files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        statuses = [fs.getFileStatus(hadoop_path)]
    else:
        statuses = fs.globStatus(hadoop_path.suffix(f"/{pattern}")) or []
    sizes = {
        status.getPath().toString(): status.getLen()
        for status in statuses
        if status.isFile()
    }
    return {
        file: size
        for file, size in sizes.items()
        if size and not file.rpartition("/")[2].startswith(("_", "."))
    }


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of matching entries in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]


def read_first_line(spark: SparkSession, file: str) -> str:
    """Read the first line of a text file, decompressing it if needed."""
    jvm = spark._jvm
    fs, hadoop_path = resolve_hadoop_path(spark, file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if codec:
            stream = codec.createInputStream(stream)
        line = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        ).readLine()
    finally:
        stream.close()
    return (line or "").removeprefix("\N{BYTE ORDER MARK}")


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Overwrite a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, file)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to indicate that a folder is fully written."""
    write_text(spark, f"{folder}/{COMPLETE_MARKER}", "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``mark_complete`` was called since the folder was last overwritten."""
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders that have a completion marker."""
    return [
        name
        for name in list_child_names(spark, folder)
        if is_complete(spark, f"{folder}/{name}")
    ]
