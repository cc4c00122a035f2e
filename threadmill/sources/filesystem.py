"""Path and listing helpers for any Hadoop file system configured on the cluster."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from urllib.parse import unquote

from pyspark.sql import SparkSession


def get_hadoop_configuration(spark: SparkSession) -> object:
    """Return the Hadoop configuration used by Spark's built-in readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(get_hadoop_configuration(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so that it resolves identically on every node."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def qualify_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Qualify and deduplicate file paths, resolving each parent folder only once."""
    qualify_folder = cache(
        lambda folder: qualify_path(spark, folder or ".").removesuffix("/")
    )
    split_paths = (path.rpartition("/") for path in paths)
    return list(
        dict.fromkeys(
            f"{qualify_folder(folder + slash)}/{name}"
            for folder, slash, name in split_paths
        )
    )


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_scannable(path: str) -> bool:
    """Return whether Spark's readers can open a qualified path.

    Spark skips files whose names start with a dot or an underscore. Hadoop cannot check a file whose name contains a
    colon, or resolve an escaped glob through a folder whose name contains one.
    """
    parent_path, _, name = re.sub("^[^/]*(//[^/]*)?", "", path).rpartition("/")
    return not (
        name.startswith((".", "_"))
        or ":" in name
        or ":" in parent_path
        and escape_glob(path) != path
    )


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the qualified paths under ``folder`` that match ``pattern``, or an empty list if the folder is missing."""
    filesystem, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    if (statuses := filesystem.globStatus(hadoop_path)) is None:
        return []
    # Concatenate the paths in the JVM to make one Py4J call instead of two per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return list(
        filter(
            None,
            spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0"),
        )
    )


def parse_partition_value(path: str, column: str) -> str:
    """Extract and decode the value from the ``<column>=<value>`` partition folder in a path."""
    return unquote(path.rpartition(f"/{column}=")[2].partition("/")[0])


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise if an input folder does not exist, so that it is not mistaken for a folder with no sites."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"There is no folder {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it on exit."""
    folder = f"{parent}/staging-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)
