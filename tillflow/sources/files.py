"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from __future__ import annotations

import re
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location as an absolute path with its scheme."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def is_delta(spark: SparkSession, location: str) -> bool:
    """Return whether a folder is a Delta table, whose Parquet files may be stale and must not be read directly."""
    return not is_file(spark, location) and exists(spark, f"{location}/_delta_log")


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last path in a folder that matches a glob pattern, or None."""
    fs, path = resolve_hadoop_path(spark, f"{glob_literal(folder)}/{pattern}")
    matches = fs.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def glob_literal(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without copying their names into Python."""
    return len(rows._jdf.inputFiles())


def list_input_files(rows: DataFrame) -> list[str]:
    """Return a DataFrame's input files in the format used by ``qualify_path``."""
    string_utils = getattr(rows.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    return [
        uri_to_path(uri)
        for uri in string_utils.join("\n", rows._jdf.inputFiles()).split("\n")
        if uri
    ]


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the format used by ``qualify_path``."""
    return unquote(uri).replace(":///", ":/", 1)


def make_directory(spark: SparkSession, folder: str) -> None:
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def publish(spark: SparkSession, draft: str, location: str) -> None:
    """Rename a fully written file or folder to its final location, which must not already exist."""
    fs, target = resolve_hadoop_path(spark, location)
    if fs.exists(target):
        raise FileExistsError(f"{location} already exists")
    if not fs.rename(resolve_hadoop_path(spark, draft)[1], target):
        raise OSError(f"Could not rename {draft} to {location}")


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())
