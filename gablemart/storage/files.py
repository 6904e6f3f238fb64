"""Helpers for listings, renames and marker files on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at this exact path."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def rename(spark: SparkSession, path: str, unused_path: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.rename(hadoop_path, _resolve_filesystem(spark, unused_path)[1]):
        raise OSError(f"{path} could not be renamed to {unused_path}")


def replace_path(spark: SparkSession, draft: str, path: str) -> None:
    """Move ``draft`` to ``path``, first moving any existing target to ``<draft>_replaced``."""
    if exists(spark, path):
        rename(spark, path, f"{draft}_replaced")
    rename(spark, draft, path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, unless the path exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.createNewFile(hadoop_path)


def delete_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch folder created by this application."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Register a scratch folder created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.deleteOnExit(hadoop_path)
