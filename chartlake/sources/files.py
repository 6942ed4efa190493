"""File and folder operations on any Hadoop-compatible file system, via Spark's Hadoop client."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default, a streaming file source ignores files more than a week older than the newest it has
# seen, such as files copied in with their original modification time.
OF_ANY_AGE = {"maxFileAge": "365000d"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of immediate subfolders, or an empty list if ``path`` is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    entries = file_system.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def iter_entries(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the names of entries directly under ``path``, or nothing if it is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        entries = file_system.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def count_files(spark: SparkSession, path: str) -> int:
    """Recursively count files under ``path``, including empty ones. Return 0 if it is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    return file_system.getContentSummary(hadoop_path).getFileCount()


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or 0 for a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else 0


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` instead of overwriting the target."""
    file_system, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def move_all(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Move each source to its target in order, rolling back completed moves on failure."""
    for index, (source, target) in enumerate(moves):
        try:
            move(spark, source, target)
        except BaseException:
            for original_path, moved_path in reversed(moves[:index]):
                move(spark, moved_path, original_path)
            raise


@contextmanager
def staging_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a uniquely named staging folder, and delete it and any remaining contents on exit."""
    path = f"{prefix}{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{prefix}{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
