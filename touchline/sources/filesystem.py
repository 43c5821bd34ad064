"""Hadoop FileSystem helpers that work on HDFS, object stores and local disks."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_subpath(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether the fully qualified ``path`` is under ``directory`` (qualified or not)."""
    fs, hadoop_path = resolve_path(spark, directory)
    return path.startswith(fs.makeQualified(hadoop_path).toString().rstrip("/") + "/")


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the full contents of a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
