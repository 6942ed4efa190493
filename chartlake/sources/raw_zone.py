"""The landing zone: one folder per batch date, with JSON files in it or in its subfolders.

Only the first JSON value in a file is parsed, and it may span lines. An object is one response and
an array of objects is one response per element. Blank files are skipped; anything else is corrupt.
"""

import json
import logging
import math
import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartlake.functions.text import relative_path_parts
from chartlake.functions.times import is_batch_date, parse_batch_date
from chartlake.sources import files, mounted, schemas
from chartlake.sources.scratch import materialize_with_metrics
from chartlake.sources.tables import NULL_FOLDER, new_retired_path

log = logging.getLogger(__name__)

CORRUPT_RECORD = "_corrupt_record"
RESCUED_RECORD = "_rescued_record"

# Small-file I/O time scales with the number of files, not with their size.
FILES_PER_TASK = 2000

# Hive-style partition prefix that Spark writes. Folders named with just the date are also read.
_FOLDER_PREFIX = "_batch_date="

_BYTE_ORDER_MARK = "\ufeff"

_WHOLE_FILE_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}

# File extensions that Spark's reader decompresses automatically.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


@dataclass(frozen=True)
class RawZone:
    """Reads and writes raw JSON files in the batch date folders under ``root``."""

    spark: SparkSession
    root: str

    def folders(self) -> dict[str, list[str]]:
        """Group folder paths by the batch date in their name, without validating the date."""
        paths_by_date: dict[str, list[str]] = {}
        for name in files.list_subfolders(self.spark, self.root):
            if name.startswith(_FOLDER_PREFIX) or not name.startswith(("_", ".")):
                batch_date = unquote(name.removeprefix(_FOLDER_PREFIX))
                paths_by_date.setdefault(batch_date, []).append(f"{self.root}/{name}")
        return paths_by_date

    def batch_dates(self) -> list[str]:
        """Return the sorted batch dates that have a folder, logging any invalid folder names."""
        names = sorted(self.folders())
        if invalid_names := [name for name in names if not is_batch_date(name)]:
            log.warning(
                "%s has folders that are not batch dates: %s", self.root, invalid_names
            )
        return list(filter(is_batch_date, names))

    def count_files(self, batch_dates: Sequence[str]) -> dict[str, int]:
        """Count the landed files for each batch date, regardless of their content."""
        folders = self.folders()
        return {
            day: sum(
                files.count_files(self.spark, path) for path in folders.get(day, [])
            )
            for day in batch_dates
        }

    def land(self, responses_df: DataFrame) -> None:
        """Write each row as a separate JSON file in its ``_batch_date`` partition.

        Only the partitions present in ``responses_df`` are overwritten. On a mounted file system
        the replaced files are kept under ``<root>.retired``.
        """
        if mounted.local_path(self.spark, self.root):
            self._land_mounted(responses_df)
            return
        # With FileOutputCommitter v2, each task moves its own files. The output is still staged,
        # and a partition is replaced only after all tasks have succeeded.
        committer_options = {"mapreduce.fileoutputcommitter.algorithm.version": 2}
        writer = (
            _repartition_files(responses_df)
            .write.mode("overwrite")
            .partitionBy("_batch_date")
        )
        writer = writer.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=1, **committer_options
        )
        writer.json(self.root)

    def restore(self, archive_df: DataFrame) -> int:
        """Restore archived rows (file_id, batch_date, body) as files and return the file count.

        Spark's text writer would append a newline to every body, so the tasks write the exact
        bytes directly. Files are named by id, which makes task retries idempotent.
        """
        root = quote(files.qualify_path(self.spark, self.root), safe="/:@").replace(
            "s3a:", "s3:", 1
        )
        prefix = _FOLDER_PREFIX

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, base_path = FileSystem.from_uri(root)
            folders: dict[str, str] = {}
            for batch in batches:
                for file_id, day, body in zip(
                    *(column.to_pylist() for column in batch.columns)
                ):
                    if day not in folders:
                        folders[day] = f"{base_path}/{prefix}{quote(day, safe='')}"
                        file_system.create_dir(folders[day])
                    with file_system.open_output_stream(
                        f"{folders[day]}/{file_id}.json"
                    ) as sink:
                        sink.write(body)
                yield batch.select(["file_id"])

        files.make_folder(self.spark, self.root)
        bodies_df = archive_df.select(
            "file_id", "batch_date", F.col("body").cast("binary")
        )
        return (
            _repartition_files(bodies_df)
            .mapInArrow(write_files, "file_id BIGINT")
            .count()
        )

    def infer_schemas(self, batch_dates: Sequence[str]) -> dict[str, StructType]:
        """Infer the response schema of each batch date in a single pass over all dates.

        Unlike the JSON reader, this infers ``void`` rather than string for a field that is always
        null or an empty array. A field with mixed types is inferred as ``variant``.
        """
        responses_by_date = parse_responses(self._bodies(batch_dates)).groupBy(
            "_batch_date"
        )
        schemas_by_date = dict(
            responses_by_date.agg(F.schema_of_variant_agg("response")).collect()
        )
        return {
            day: _parse_variant_schema(schemas_by_date.get(day, "VOID"))
            for day in batch_dates
        }

    def infer_schema(self, batch_dates: Sequence[str]) -> StructType:
        """Infer one merged schema across all given dates, using the rules of ``infer_schemas``."""
        responses_df = parse_responses(self._bodies(batch_dates))
        return _parse_variant_schema(
            responses_df.agg(F.schema_of_variant_agg("response")).first()[0]
        )

    def read(
        self,
        batch_dates: Sequence[str],
        schema: StructType | None = None,
        excluded_fields: Collection[str] = (),
    ) -> DataFrame:
        """Read the given dates with ``parse_records``, adding batch date, file and landing time."""
        return parse_records(self._bodies(batch_dates), schema, excluded_fields)

    def read_stream(
        self, schema: StructType | None = None, files_per_batch: int | None = None
    ) -> DataFrame:
        """Like ``read``, but stream files as they land in any folder with a valid batch date."""
        reader = self.spark.readStream.schema("value STRING").options(
            **files.OF_ANY_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        bodies_df = self._with_origin(reader.text(self.root, **_WHOLE_FILE_OPTIONS))
        return parse_records(
            bodies_df.filter(parse_batch_date("_batch_date").isNotNull()), schema
        )

    def _land_mounted(self, responses_df: DataFrame) -> None:
        """Stage all files in a hidden folder, then swap in the affected partition folders."""
        batch_date = F.nullif(F.col("_batch_date").cast("string"), F.lit(""))
        quoted_columns = [
            f"`{name.replace('`', '``')}`"
            for name in responses_df.drop("_batch_date").columns
        ]
        json_df = responses_df.select(
            F.coalesce(batch_date, F.lit(NULL_FOLDER)).alias("label"),
            F.concat(F.to_json(F.struct(*quoted_columns)), F.lit("\n")).alias("body"),
        )
        root = files.qualify_path(self.spark, self.root)
        with files.staging_folder(self.spark, f"{root}/.staging-") as staging_path:
            local_staging_path = mounted.local_path(self.spark, staging_path)
            mounted.write_files(
                _repartition_files(json_df), local_staging_path, _FOLDER_PREFIX, ".json"
            )
            staged_folders = files.list_subfolders(self.spark, staging_path)
            retired_path = new_retired_path(root)
            replaced_folders = sorted(
                set(staged_folders).intersection(
                    files.list_subfolders(self.spark, root)
                )
            )
            retire_moves = [
                (f"{root}/{name}", f"{retired_path}/{name}")
                for name in replaced_folders
            ]
            publish_moves = [
                (f"{staging_path}/{name}", f"{root}/{name}") for name in staged_folders
            ]
            files.move_all(self.spark, retire_moves + publish_moves)

    def _bodies(self, batch_dates: Sequence[str]) -> DataFrame:
        folders = self.folders()
        paths = [path for day in batch_dates for path in folders.get(day, [])]
        if paths and mounted.local_path(self.spark, self.root):
            local_paths = [mounted.local_path(self.spark, path) for path in paths]
            listing_df, metrics = materialize_with_metrics(
                mounted.list_files(self.spark, local_paths),
                files=F.count("*"),
                compressed=F.count_if(F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)),
            )
            if not metrics["compressed"]:
                return self._with_origin(
                    mounted.read_files(_repartition_files(listing_df, metrics["files"]))
                )
        return self._with_origin(self.spark.read.text(paths, **_WHOLE_FILE_OPTIONS))

    def _with_origin(self, files_df: DataFrame) -> DataFrame:
        parts = relative_path_parts(
            "_metadata.file_path", files.qualify_path(self.spark, self.root)
        )
        return files_df.select(
            F.col("value").alias("body"),
            F.array_join(parts, "/").alias("_source_file"),
            F.col("_metadata.file_modification_time").alias("_landed_at"),
            F.regexp_replace(F.get(parts, 0), f"^{_FOLDER_PREFIX}", "").alias(
                "_batch_date"
            ),
        )


def filter_valid_date_files(archive_df: DataFrame) -> DataFrame:
    """Return (batch_date, body) for the archived files that have a valid batch date."""
    return archive_df.filter(parse_batch_date("batch_date").isNotNull()).select(
        "batch_date", "body"
    )


def parse_records(
    raw_df: DataFrame,
    schema: StructType | None = None,
    excluded_fields: Collection[str] = (),
) -> DataFrame:
    """Parse each file's ``body`` into one row per response, with the fields in ``schema``.

    The schema defaults to ``schemas.RESPONSE``. A response with a type mismatch, or with a field in
    ``excluded_fields``, keeps its other fields and has its raw text stored in ``_rescued_record``.
    A corrupt file produces a single row with only its raw text, in ``_corrupt_record``. Spark's
    JSON file reader would instead return partial results for such a file, which is why files are
    read whole and parsed here.
    """
    response_schema = StructType.fromDDL(schemas.RESPONSE) if schema is None else schema
    parse_schema = StructType(
        [*response_schema, StructField(CORRUPT_RECORD, StringType())]
    )
    responses_df = split_responses(raw_df)
    parsed_df = responses_df.withColumn(
        "_record", F.from_json("body", parse_schema, _STRICT_JSON_OPTIONS)
    )
    record = F.col("_record")
    is_well_formed = F.col("_sound")
    matches_schema = record[CORRUPT_RECORD].isNull()
    is_fully_parsed = matches_schema & ~_has_member("body", excluded_fields)
    flagged_df = parsed_df.withColumns(
        {
            "_sound": matches_schema | _parse_json_object("body").isNotNull(),
            "_text": F.when(~is_fully_parsed, F.col("body")),
        }
    )
    return flagged_df.select(
        *[
            F.when(is_well_formed, record[name]).alias(name)
            for name in response_schema.names
        ],
        F.when(~is_well_formed, record[CORRUPT_RECORD]).alias(CORRUPT_RECORD),
        F.when(is_well_formed, flagged_df["_text"]).alias(RESCUED_RECORD),
        *responses_df.drop("body").columns,
    )


def parse_responses(raw_df: DataFrame) -> DataFrame:
    """Parse each file's ``body`` into one row per ``response``: a variant, or null if corrupt."""
    return (
        split_responses(raw_df)
        .withColumn("response", _parse_json_object("body"))
        .drop("body")
    )


def split_responses(raw_df: DataFrame) -> DataFrame:
    """Explode each ``body`` that is an array of objects into JSON strings, and drop blank bodies.

    ``_position`` is a response's index within its file. JSON may contain duplicate keys, in which
    case the last value is used. Spark needs a session setting to allow this, so it is enabled here.
    """
    raw_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = _strip_bom(F.col("body"))
    elements = F.try_parse_json(body).try_cast("array<map<string, variant>>")
    is_object_array = body.rlike(r"\A\s*\[") & F.forall(elements, F.isnotnull)
    json_strings = F.when(is_object_array, F.from_json(body, "array<string>"))
    json_strings = json_strings.when(~is_blank("body"), F.array(body))
    other_columns = raw_df.drop("body").columns
    return raw_df.select(
        *other_columns, F.posexplode(json_strings).alias("_position", "body")
    )


def is_blank(column: str) -> Column:
    """Check whether a string column contains only whitespace and byte order marks."""
    return ~F.col(column).rlike(rf"[^\s{_BYTE_ORDER_MARK}]")


def _strip_bom(body: Column) -> Column:
    """Strip leading and trailing BOMs, checking the ends first as trimming scans the whole text."""
    has_bom = body.startswith(_BYTE_ORDER_MARK) | body.endswith(_BYTE_ORDER_MARK)
    return F.when(has_bom, F.btrim(body, F.lit(_BYTE_ORDER_MARK))).otherwise(body)


def _parse_json_object(column: str) -> Column:
    return F.when(F.col(column).rlike(r"\A\s*\{"), F.try_parse_json(column))


def _has_member(column: str, field_names: Collection[str]) -> Column:
    """Check whether a JSON response contains any of ``field_names``, at any depth."""
    if not field_names:
        return F.lit(False)
    json_keys = F.lit(
        [f"{json.dumps(name, ensure_ascii=False)}:" for name in sorted(field_names)]
    )
    return F.exists(
        json_keys, lambda key: F.to_json(F.try_parse_json(column)).contains(key)
    )


def _repartition_files(df: DataFrame, file_count: int | None = None) -> DataFrame:
    """Repartition a DataFrame with one row per file to use all cores and limit files per task."""
    file_count = df.count() if file_count is None else file_count
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(file_count / FILES_PER_TASK), min(file_count, parallelism), 1)
    )


def _parse_variant_schema(variant_schema: str) -> StructType:
    """Parse a variant schema string, which is DDL with ``OBJECT`` in place of ``STRUCT``."""
    if variant_schema == "VOID":
        return StructType()
    ddl = re.sub(
        r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    return StructType.fromDDL(ddl)
