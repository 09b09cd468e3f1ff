"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which must exist, is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def supports_unicode_names(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` supports non-ASCII file names (locale-dependent on local disk)."""
    fs, _ = resolve_hadoop_path(spark, folder)
    encoding = getattr(spark._jvm, "java.lang.System").getProperty("sun.jnu.encoding")
    return fs.getUri().getScheme() != "file" or encoding == "UTF-8"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, encoded the way Spark reports file paths."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, qualified_path = resolve_hadoop_path(
        spark, fs.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString()


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and directories directly under ``folder``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory at ``path``, raising ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_viewfs_mounts(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[str, dict[str, str]]:
    """Mount ``paths`` as /0, /1 and so on, and return the root URI and required reader options.

    Uses a Hadoop ViewFs mount table, so no data is copied.
    """
    mount_table = f"armlog{uuid.uuid4().hex}"
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{index}": qualify_path(spark, path)
        for index, path in enumerate(paths)
    }
    return f"viewfs://{mount_table}", links | {"fs.viewfs.impl.disable.cache": "true"}
