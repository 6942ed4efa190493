"""Column profiling and JSON schema drift detection across batches."""

import json
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from types import NoneType

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.functions.measures import total
from chartlake.session import session_setting
from chartlake.sources.raw_zone import filter_valid_date_files, split_responses
from chartlake.sources.scratch import materialize

# Size limit for each Arrow batch of JSON text sent to a Python worker.
BYTES_PER_BATCH = 2 * 1024 * 1024
# Bounds memory use: each aggregation task holds all of its distinct cells in memory.
CELLS_PER_TASK = 2_000_000

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    NoneType: "null",
}


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null count, exact distinct count and top value frequency per batch and column.

    All columns are unpivoted into (column, value) cells and aggregated together. Rows are first
    range-partitioned evenly by batch date and row hash, so a larger table gets more tasks rather
    than larger ones, and frequent values are partially aggregated before the shuffle. The profile
    is materialized eagerly, while the shuffle partition count is set to that number of tasks.
    """
    spark = df.sparkSession
    min_partitions = math.ceil(df.count() * len(columns) / CELLS_PER_TASK)
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    repartitioned = df.repartitionByRange(
        num_partitions, "_batch_date", F.xxhash64(*columns)
    )
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        return materialize(_profile_cells(repartitioned, columns))


def _profile_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    timestamp_cols = {name for name, dtype in df.dtypes if dtype == "timestamp"}
    string_cols = [
        (F.unix_micros(name) if name in timestamp_cols else F.col(name))
        .cast("string")
        .alias(name)
        for name in columns
    ]
    frequencies = (
        df.select("_batch_date", *string_cols)
        .unpivot("_batch_date", list(columns), "column_name", "value")
        .groupBy("_batch_date", "column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    profile = frequencies.groupBy("_batch_date", "column_name").agg(
        F.sum("rows").alias("row_count"),
        total(F.when(F.isnull("value"), F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(F.isnull("value"), 0).otherwise(F.col("rows"))).alias(
            "top_value_rows"
        ),
    )
    column_window = Window.partitionBy("column_name").orderBy("_batch_date")
    null_shares = profile.withColumn(
        "null_share", F.col("null_count") / F.col("row_count")
    )
    return null_shares.withColumn(
        "previous_null_share", F.lag("null_share").over(column_window)
    )


def detect_schema_drift(landed: DataFrame) -> DataFrame:
    """Count JSON values by landed date, path and type, and flag new (path, type) pairs.

    The report is materialized eagerly because the Arrow batch size limit that bounds worker memory
    is a session config, which is restored on return.
    """
    counts = (
        _count_json_values(
            split_responses(filter_valid_date_files(landed)).drop("_position")
        )
        .groupBy("batch_date", "json_path", "json_type")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    first_seen = F.min("batch_date").over(Window.partitionBy("json_path", "json_type"))
    max_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_setting(landed.sparkSession, max_bytes_key, str(BYTES_PER_BATCH)):
        return materialize(
            counts.withColumn("is_new", F.col("batch_date") == first_seen)
        )


def _count_json_values(responses: DataFrame) -> DataFrame:
    """Compute partial counts by date, JSON path and type from (batch_date, body) rows.

    Spark's built-in functions flatten only one nesting level per pass over the data. This
    traverses any depth in a single pass and emits one row per date, path and type per Arrow batch.
    """
    schema = StructType.fromDDL(
        "batch_date STRING, json_path STRING, json_type STRING, occurrences BIGINT"
    )

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # int() rejects NaN and Infinity, which are not valid JSON.
        decoder = json.JSONDecoder(parse_int=float, parse_constant=int)
        for batch in batches:
            counts: Counter[tuple[str, str, str]] = Counter()
            for batch_date, body in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                try:
                    response, _ = decoder.raw_decode(body.lstrip(" \t\r\n"))
                except (ValueError, RecursionError):
                    continue
                queue = list(response.items()) if isinstance(response, dict) else []
                for path, value in queue:
                    counts[batch_date, path, _JSON_TYPES[type(value)]] += 1
                    if isinstance(value, dict):
                        queue += [
                            (f"{path}.{key}", child) for key, child in value.items()
                        ]
                    elif isinstance(value, list):
                        queue += [(f"{path}[]", element) for element in value]
            if counts:
                columns = [*map(list, zip(*counts)), list(counts.values())]
                yield pa.record_batch(columns, schema.names)

    return responses.mapInArrow(count_paths, schema)
