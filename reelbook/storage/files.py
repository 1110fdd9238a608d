"""Hadoop FileSystem helpers that work on any file system Spark supports."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def child(folder: str, *segments: str) -> str:
    """Join ``segments`` onto the path or URI ``folder``."""
    return "/".join([str(folder).rstrip("/"), *segments])


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, failing if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme Spark would use."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_nested_columns(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> list[str]:
    """Return the subset of ``columns`` that a Parquet table stores as arrays or other nested types.

    A single footer is read directly to avoid the Spark job that schema inference would trigger.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not (columns and fs.exists(hadoop_path)):
        return []
    status = fs.getFileStatus(hadoop_path)
    while status.isDirectory():
        entries = fs.listStatus(status.getPath())
        status = next(
            (entry for entry in entries if entry.getPath().getName()[0] not in "._"),
            None,
        )
        if status is None:
            return []
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = reader.readFooter(fs.getConf(), status).getFileMetaData().getSchema()
    existing_columns = [name for name in columns if schema.containsField(name)]
    return [name for name in existing_columns if not schema.getType(name).isPrimitive()]


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only on paths the caller named and created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
