"""File and directory utilities for any Hadoop-compatible file system."""

import re
import secrets
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def list_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the non-hidden entry names in a directory, or nothing if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        name = statuses.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file or a directory with at least one non-hidden entry."""
    return any(list_visible_names(spark, path))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths in a directory that match a glob pattern, including hidden ones."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{_escape_glob(folder)}/{pattern}"
    )
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    # Fetching one joined string over Py4J is much faster than fetching each path separately.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def path_of(uri: str) -> str:
    """Convert a file URI to a glob-escaped path that makes Spark read only that file."""
    return _escape_glob(unquote(uri))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def isolated_attempt_options() -> dict[str, int]:
    """Return writer options that stop an append from committing a killed job's leftover output.

    Hadoop's output committer commits every completed task it finds under its attempt ID, and by
    default all writes share the same ID.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
