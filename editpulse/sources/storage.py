"""File and directory operations on any filesystem in the session's Hadoop configuration."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on the local filesystem."""
    fs, _ = resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` qualified with its filesystem's scheme and authority."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def list_child_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Return sorted child names starting with `prefix`, or an empty list if `path` is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching name in sort order, without fetching the others from the JVM."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. An existing target is never overwritten."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Only pass paths generated and written in the same run."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.delete(hadoop_path, True):
        raise OSError(f"cannot remove {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small binary file atomically."""
    staging_path = f"{path}.{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    rename(spark, staging_path, path)


def get_or_store_value(spark: SparkSession, path: str, initial_value: str) -> str:
    """Return the value stored at `path`, writing `initial_value` first if there is none."""
    stored_value = read_text_file(spark, path)
    if stored_value is not None:
        return stored_value
    write_text_atomically(spark, path, initial_value)
    return initial_value
