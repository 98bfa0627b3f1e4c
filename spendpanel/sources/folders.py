"""File and directory utilities for any file system that Spark can read."""

from pyspark.sql import SparkSession


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under the paths matching a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def create_dir(spark: SparkSession, location: str) -> str:
    """Create a directory and return its fully qualified path. Raise if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(f"{location} already exists")
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def mark(spark: SparkSession, location: str) -> None:
    """Create an empty marker directory. This operation is idempotent."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"could not create {location}")


def list_dir_names(spark: SparkSession, directory: str) -> set[str]:
    """Return the names of a directory's immediate children."""
    fs, path = _get_filesystem_and_path(spark, directory)
    return {status.getPath().getName() for status in fs.listStatus(path)}


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory that the caller created during this run."""
    fs, path = _get_filesystem_and_path(spark, scratch_dir)
    fs.delete(path, True)


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _get_filesystem_and_path(spark, f"{location}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, f"{location}.draft", location)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
