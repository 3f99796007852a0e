"""Hadoop FileSystem helpers for marker and model files on any file system that Spark supports."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def count_folder_entries(spark: SparkSession, folder: str) -> int:
    """Count the files and folders directly inside a folder."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return len(fs.listStatus(path)) if fs.exists(path) else 0


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small text file, creating parent folders as needed. Fail if the file already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fail if the target already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
