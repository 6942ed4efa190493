"""Count the tokens per document in flat, unindexed token files.

Each file is a sequence of little-endian token ids in which a separator ends each document. Files
are split into blocks regardless of document boundaries, so many tasks can read one large file. Each
block is searched with one vectorised comparison, and a prefix scan over the blocks gives the start
offset of the document that continues into each block.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.running import running
from chartlake.sources.scratch import materialize

BLOCK_TOKENS = 8 * 1024 * 1024


def list_token_files(
    spark: SparkSession, folder: str, glob: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` (URI) and ``length`` of matching files without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=glob, recursiveFileLookup=True
    )
    # Unlike the path column, the metadata column holds the percent-encoded path.
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("path"), "length"
    )


def count_tokens(
    files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Count the tokens of each document in ``files``, whose token ids are ``width`` bytes each.

    Returns one row per document: ``path``, its ``ordinal`` in the file, its ``start`` offset in
    tokens, ``n_tokens`` excluding the separator, and whether it is ``terminated``.

    Two consecutive separators delimit an empty document. Tokens after a file's last separator form
    an unterminated document, and a trailing partial token is ignored. A file listed twice is read
    once. Empty files, rows with a null path or length, and empty input produce no rows. Other
    columns are ignored.
    """
    if width not in (1, 2, 4, 8) or not 0 <= separator < 256**width or block_tokens < 1:
        raise ValueError(
            "ids take 1, 2, 4 or 8 bytes, include the separator, and fill blocks"
        )
    num_tokens = F.floor(F.max("length") / width).alias("tokens")
    file_sizes = (
        files.dropna(subset="path")
        .groupBy("path")
        .agg(num_tokens)
        .filter(F.col("tokens") > 0)
    )
    block_starts = F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))
    blocks = file_sizes.withColumn("block", F.explode(block_starts))
    # Each row represents megabytes of I/O, so the planner must not coalesce the partitions.
    num_partitions = max(
        blocks.count() // 8, files.sparkSession.sparkContext.defaultParallelism
    )
    scan_blocks = partial(_find_separators, separator, width, block_tokens)
    scanned = materialize(
        blocks.repartition(num_partitions, "path", "block").mapInArrow(
            scan_blocks, "path string, tokens bigint, block bigint, ends array<bigint>"
        )
    )

    # Shift each block's totals to the next block, so running values cover only preceding blocks.
    shifted_totals = scanned.select(
        "path",
        (F.col("block") + block_tokens).alias("block"),
        F.size("ends").alias("documents"),
        F.zeroifnull(F.array_max("ends") + 1).alias("resumes"),
    )
    prefix_totals = running(
        shifted_totals,
        ["block"],
        ["path"],
        sums={"documents_before": "documents"},
        maxima={"open_since": "resumes"},
    )
    with_totals = scanned.join(prefix_totals, ["path", "block"], "left")
    first_start = F.array(F.zeroifnull("open_since"))
    bounds = with_totals.withColumn(
        "starts", F.concat(first_start, F.transform("ends", lambda e: e + 1))
    )
    documents = bounds.select(
        "path",
        "tokens",
        "documents_before",
        F.posexplode(F.arrays_zip("starts", "ends")),
    )
    return documents.filter(F.isnotnull("col.ends")).select(
        "path",
        (F.zeroifnull("documents_before") + F.col("pos")).alias("ordinal"),
        F.col("col.starts").alias("start"),
        (F.col("col.ends") - F.col("col.starts")).alias("n_tokens"),
        (F.col("col.ends") < F.col("tokens")).alias("terminated"),
    )


def _find_separators(
    separator: int, width: int, block_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the document end offsets to each block. End of file also ends a document."""
    for batch in batches:
        for index, block in enumerate(batch.to_pylist()):
            start = block["block"]
            stop = min(block["block"] + block_tokens, block["tokens"])
            file_system, path = FileSystem.from_uri(
                re.sub("^s3a:", "s3:", block["path"])
            )
            with file_system.open_input_file(path) as file:
                data = file.read_at((stop - start) * width, start * width)
            ids = np.frombuffer(data, f"<u{width}", count=stop - start)
            ends = np.flatnonzero(ids == separator) + start
            if stop == block["tokens"] and ids[-1] != separator:
                ends = np.append(ends, stop)
            yield batch.slice(index, 1).append_column("ends", pa.array([ends]))
