"""Executor-side listing, reading and writing of many small files on a mounted file system.

Spark's readers hold every file status on the driver and assign only about 30 files to each task.
Its writers add a checksum file per data file and, without Hadoop's native library, spawn a process
to set the permissions of both. With one file per response, this overhead far exceeds the data I/O.
"""

import os
import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from itertools import islice
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.sources import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATHS_PER_BATCH = 10_000
BYTES_PER_BATCH = 4 * 1024 * 1024

# Characters that Spark percent-encodes in file URIs.
_URI_ESCAPE_PATTERN = re.compile(r"[^A-Za-z0-9_.!~*'():@&=+$,;/\xa1-\U0010ffff-]|\s")


def local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if ``path`` is not on a mounted file system."""
    scheme, _, os_path = files.qualify_path(spark, path).partition(":")
    return os_path if scheme == "file" else None


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list files in a ``path`` column, skipping those that Spark treats as hidden."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder_index in batch["id"].to_pylist():
                path_iter = _walk(folders[folder_index])
                while paths := list(islice(path_iter, PATHS_PER_BATCH)):
                    yield pa.record_batch([paths], ["path"])

    indices_df = spark.range(len(folders), numPartitions=max(len(folders), 1))
    return indices_df.mapInArrow(list_folders, "path STRING")


def read_files(listing_df: DataFrame) -> DataFrame:
    """Read each listed file's text and ``_metadata``, matching Spark's ``wholetext`` reader."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        while records := _read_file_batch(paths):
            yield pa.RecordBatch.from_pylist(records)

    modified_at = F.timestamp_millis("millis").alias("file_modification_time")
    return listing_df.mapInArrow(
        read_batches, "value BINARY, file_path STRING, millis BIGINT"
    ).select(
        F.col("value").cast("string"),
        F.struct("file_path", modified_at).alias("_metadata"),
    )


def write_files(df: DataFrame, root: str, prefix: str, suffix: str) -> None:
    """Write each ``body`` to a separate file in the folder ``prefix + label`` under ``root``.

    File names are deterministic across task attempts, and each file is renamed into place only
    once it is fully written. This makes retried and speculative tasks idempotent.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_paths: dict[str, Path] = {}
        for batch in batches:
            for label, name, body in zip(*batch.columns):
                if (label := label.as_py()) not in temp_paths:
                    temp_paths[label] = Path(
                        root, prefix + quote(label, safe=""), f".{uuid.uuid4()}"
                    )
                    temp_paths[label].parent.mkdir(exist_ok=True)
                temp_paths[label].write_bytes(body.as_buffer())
                os.replace(temp_paths[label], temp_paths[label].with_name(name.as_py()))
            yield batch.select(["name"])

    stem = F.format_string(
        "part-%05d-%d", F.spark_partition_id(), F.monotonically_increasing_id()
    )
    output_df = df.sortWithinPartitions("body", "label").select(
        "label",
        F.concat(stem, F.lit(suffix)).alias("name"),
        F.col("body").cast("binary"),
    )
    output_df.mapInArrow(write_batches, "name STRING").count()


def _walk(folder: str) -> Iterator[str]:
    with os.scandir(folder) as entries:
        for entry in entries:
            if not _is_hidden(entry.name):
                if entry.is_dir():
                    yield from _walk(entry.path)
                elif entry.is_file():
                    yield entry.path


def _is_hidden(name: str) -> bool:
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")


def _read_file_batch(paths: Iterator[str]) -> list[dict]:
    """Read files until the batch reaches ``BYTES_PER_BATCH``, skipping empty files."""
    records, batch_bytes = [], 0
    for path in paths:
        with open(path, "rb", buffering=0) as source:
            content, mtime_ms = (
                source.read(),
                os.fstat(source.fileno()).st_mtime_ns // 10**6,
            )
        if content:
            escaped_path = _URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), path)
            records.append(
                {
                    "value": content,
                    "file_path": f"file:{escaped_path}",
                    "millis": mtime_ms,
                }
            )
        batch_bytes += len(content)
        if batch_bytes >= BYTES_PER_BATCH:
            break
    return records
