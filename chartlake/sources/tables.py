"""A single-writer Parquet table that supports append, overwrite and merge.

Old files stay in place until their replacements are completely written, so a failed job or a lost
executor leaves the table unchanged. Only the final file swap is not atomic.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartlake.functions.constants import collection_literal
from chartlake.operators.fingerprints import row_hash
from chartlake.operators.joins import in_key_range
from chartlake.sources import files
from chartlake.sources.catalog import Database
from chartlake.sources.scratch import materialize_with_metrics

# Partition column values, in ``partition_by`` order.
Partition = tuple

RETIRED_SUFFIX = ".retired"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class WriteResult:
    """Write metrics: rows written, partitions changed and, for a merge, rows replaced."""

    rows: int
    partitions: frozenset[Partition] = field(repr=False)
    replaced_rows: int = 0


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files. If it has a ``database``, every write also registers it there.

    Partition columns must be low-cardinality numbers or dates, such as days or months, because
    partition lists are held in memory. Without a declared ``schema``, the schema evolves to include
    every column written to the table, and partition values are strings.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    partition_by: tuple[str, ...] = ()
    database: Database | None = None

    @property
    def name(self) -> str:
        """The table name, taken from its folder name."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Check whether the table has been written, even if it is empty."""
        return files.exists(self.spark, self.path)

    def has_partitions(self) -> bool:
        """Check whether the table has any partition folders, meaning rows have been written."""
        return any("=" in name for name in files.iter_entries(self.spark, self.path))

    def with_schema(self, schema: StructType | str) -> "Table":
        """Return an unregistered table that reads the same files with a different schema."""
        return replace(self, schema=schema, database=None)

    def current_schema(self) -> StructType:
        """Return the declared schema, falling back to the catalog, then to merged file footers."""
        if self.schema is not None:
            return (
                StructType.fromDDL(self.schema)
                if isinstance(self.schema, str)
                else self.schema
            )
        if self.database and (
            catalog_schema := self.database.registered_schema(self.name, self.path)
        ):
            return catalog_schema
        merged_schema = (
            self.spark.read.option("mergeSchema", True).parquet(self.path).schema
        )
        data_fields = [
            column for column in merged_schema if column.name not in self.partition_by
        ]
        return StructType(
            data_fields
            + [StructField(name, StringType()) for name in self.partition_by]
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, only those are listed and scanned."""
        folders = [self.path] if partitions is None else map(self._folder, partitions)
        return self._scan(
            [folder for folder in folders if files.exists(self.spark, folder)]
        )

    def read_files(self, uris: Collection[str]) -> DataFrame:
        """Read only the given files, identified by the URIs that ``read_with_files`` returns."""
        return self._scan([f"{self.path}/{self._relative(uri)}" for uri in uris])

    def read_with_files(self) -> DataFrame:
        """Read the table, adding each row's source file path as ``_file``."""
        return self.read().withColumn("_file", F.col("_metadata.file_path"))

    def read_registered(self) -> DataFrame:
        """Read the table through the catalog, as a SQL query would."""
        return self.spark.table(self.database.full_name(self.name))

    def read_stream(self) -> DataFrame:
        """Stream the files added to the table, regardless of their modification time."""
        reader = self.spark.readStream.schema(self.current_schema())
        return reader.options(**files.OF_ANY_AGE).parquet(self.path)

    def register(
        self,
        schema: StructType | None = None,
        changed: Collection[Partition] | None = None,
    ) -> None:
        """Sync the catalog with the table's current state. This is idempotent.

        Pass the ``changed`` partitions to avoid a full partition listing.
        """
        if self.database:
            partition_has_files = (
                None
                if changed is None
                else {key: self._has_files(key) for key in changed}
            )
            table_schema = schema or self.current_schema()
            self.database.register(
                self.name,
                self.path,
                table_schema,
                self.partition_by,
                partition_has_files,
            )

    def append(
        self, df: DataFrame, evolved_schema: StructType | None = None
    ) -> WriteResult:
        """Append rows as new files. If they add fields, ``evolved_schema`` is the new schema."""
        observed_df, get_result = self._observed(self._balanced(df))
        # With Hadoop's default attempt id, the commit would also publish any files that a killed
        # writer left in the table's temporary folder.
        attempt_options = {
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31
        }
        self._writer(observed_df).options(**attempt_options).mode("append").parquet(
            self.path
        )
        self.register(evolved_schema, get_result().partitions)
        return get_result()

    def overwrite(self, df: DataFrame, arranged: bool = False) -> WriteResult:
        """Overwrite the whole table. ``df`` may read from the table itself.

        Set ``arranged`` to skip rebalancing and write ``df`` with its existing partitioning.
        """
        observed_df, get_result = self._observed(df if arranged else self._balanced(df))
        self.swap_in(observed_df)
        return get_result()

    def overwrite_partitions(
        self, df: DataFrame, stale: Collection[Partition] = ()
    ) -> WriteResult:
        """Overwrite the partitions present in ``df``, which may read from the table itself.

        Partitions listed in ``stale`` are cleared even if ``df`` has no rows for them.
        """
        if not self.partition_by:
            return self.overwrite(df)
        observed_df, get_result = self._observed(self._balanced(df))
        writer = self._writer(observed_df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
        written_folders = set(map(self._folder, get_result().partitions))
        dropped_partitions = [
            key for key in stale if self._folder(key) not in written_folders
        ]
        files.move_all(
            self.spark, self._folder_moves(dropped_partitions, self._retired_copy())
        )
        self.register(changed=[*get_result().partitions, *dropped_partitions])
        return get_result()

    def swap_in(self, df: DataFrame) -> None:
        """Stage ``df`` without repartitioning it, then swap it in for the current table.

        The old files are kept under ``<table>.retired`` so that they can be restored.
        """
        with self._staged(df) as staging_table:
            retire_moves = self._folder_moves([()], self._retired_copy())
            files.move_all(self.spark, [*retire_moves, (staging_table.path, self.path)])
        self.register(None if self.schema else df.schema)

    def replace_files(
        self,
        old_uris: Collection[str],
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        write_options: Mapping[str, str | int] | None = None,
    ) -> None:
        """Replace the given files with ``df``, without repartitioning. Other files are untouched.

        The rows are staged next to the table, where ``validate`` can read them and raise to abort
        the write. The replaced files are kept under ``<table>.retired``.
        """
        with self._staged(df, write_options) as staging_table:
            staged_df = staging_table.read()
            if validate:
                validate(staged_df)
            old_files = self._by_partition(old_uris)
            new_files = self._by_partition(staged_df.inputFiles())
            changed_partitions = old_files.keys() | new_files.keys()
            retired_table = self._retired_copy()
            retire_moves, publish_moves = [], []
            for key in changed_partitions:
                # If every file in a partition is replaced, swap the whole folder in two moves.
                if key and len(old_files[key]) == files.count_files(
                    self.spark, self._folder(key)
                ):
                    retire_moves += self._folder_moves([key], retired_table)
                    publish_moves += staging_table._folder_moves([key], self)
                else:
                    retire_moves += self._file_moves(old_files[key], retired_table)
                    publish_moves += staging_table._file_moves(new_files[key], self)
            files.move_all(self.spark, retire_moves + publish_moves)
        self.register(changed=changed_partitions)

    def merge(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        keep: Column | bool = True,
        audit_columns: Collection[str] = (),
    ) -> WriteResult:
        """Upsert ``source_df``, which must be unique on ``keys``, creating the table if needed.

        New rows are appended, and rows that are unchanged apart from ``audit_columns`` are
        skipped. Only files containing a changed row are rewritten, so the cost scales with the
        changes and rerunning a merge writes nothing. A source row that fails ``keep`` deletes the
        matching target row and is not inserted.
        """
        columns = self.current_schema().names
        if not self.exists():
            return self.append(source_df.filter(F.lit(keep)).select(columns))
        content_hash = row_hash(
            [column for column in columns if column not in audit_columns]
        )
        partition = F.struct(*self.partition_by)
        source_df, source_metrics = materialize_with_metrics(
            source_df.withColumn("_wanted", F.when(F.lit(keep), content_hash)),
            rows=F.count("_wanted"),
            partitions=F.collect_set(partition),
        )
        target_df = self.read_with_files().filter(in_key_range(source_df, keys))
        locator_columns = sorted({*keys, *self.partition_by, "_file"})
        target_hashes_df = target_df.select(
            *locator_columns, content_hash.alias("_held")
        )
        is_stale = ~F.equal_null("_held", "_wanted")
        matched_df, match_metrics = materialize_with_metrics(
            target_hashes_df.join(source_df.select(*keys, "_wanted"), list(keys)),
            rows=F.count("*"),
            stale=F.collect_set(F.when(is_stale, F.struct("_file", partition))),
        )

        changes_df = source_df.join(
            matched_df.filter(~is_stale).select(*keys), list(keys), "left_anti"
        )
        upserts_df = changes_df.dropna(subset="_wanted").select(columns)
        if stale_files := {
            uri: tuple(values) for uri, values in match_metrics["stale"]
        }:
            stale_df = matched_df.filter(is_stale).select(*keys, "_held")
            existing_df = self.read_files(stale_files).withColumn("_held", content_hash)
            unchanged_df = existing_df.join(
                stale_df, stale_df.columns, "left_anti"
            ).select(columns)
            merged_df, get_result = self._observed(
                unchanged_df.union(self._balanced(upserts_df))
            )
            self.replace_files(stale_files, merged_df)
            changed_partitions = get_result().partitions.union(stale_files.values())
        elif (
            source_metrics["rows"] != match_metrics["rows"] or not upserts_df.isEmpty()
        ):
            changed_partitions = self.append(upserts_df).partitions
        else:
            changed_partitions = frozenset()
            self.register(changed=list(map(tuple, source_metrics["partitions"])))
        return WriteResult(
            source_metrics["rows"], changed_partitions, match_metrics["rows"]
        )

    def per_partition(self, values: Mapping[Partition, int]) -> Column:
        """Return a column that looks up each row's partition in ``values``, or null if missing."""
        string_columns = [F.col(column).cast("string") for column in self.partition_by]
        lookup_key = F.concat_ws(
            "/", *[F.coalesce(column, F.lit(NULL_FOLDER)) for column in string_columns]
        )
        lookup = {
            "/".join(map(_format_partition_value, key)): value
            for key, value in values.items()
        }
        return F.try_element_at(
            collection_literal(lookup, "map<string, bigint>"), lookup_key
        )

    def _scan(self, paths: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema or self.current_schema())
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*sorted(paths))

    @contextmanager
    def _staged(
        self, df: DataFrame, write_options: Mapping[str, str | int] | None = None
    ) -> Iterator["Table"]:
        """Write ``df`` to a staging table next to this one. Files left in it are deleted on exit."""
        with files.staging_folder(self.spark, f"{self.path}.staging-") as folder:
            staging_table = replace(
                self.with_schema(df.schema), path=f"{folder}/{self.name}"
            )
            self._writer(df).options(**write_options or {}).parquet(staging_table.path)
            yield staging_table

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition becomes one file and a large one spans tasks."""
        return df.hint("rebalance", *self.partition_by)

    def _observed(self, df: DataFrame) -> tuple[DataFrame, Callable[[], WriteResult]]:
        """Return ``df`` with an observation, and a function to get its metrics after the write."""
        observation = Observation()
        partitions = F.collect_set(F.struct(*self.partition_by))
        metrics = F.count("*").alias("rows"), partitions.alias("partitions")

        def get_result() -> WriteResult:
            return WriteResult(
                observation.get["rows"],
                frozenset(map(tuple, observation.get["partitions"])),
            )

        return df.observe(observation, *metrics), get_result

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.partitionBy(*self.partition_by) if self.partition_by else df.write
        )

    def _folder(self, partition: Partition) -> str:
        """Return a partition's folder path, or the table root for an empty tuple."""
        partition_spec = zip(self.partition_by, map(_format_partition_value, partition))
        return "/".join(
            [self.path, *(f"{column}={value}" for column, value in partition_spec)]
        )

    def _has_files(self, partition: Partition) -> bool:
        return any(files.iter_entries(self.spark, self._folder(partition)))

    def _by_partition(self, uris: Collection[str]) -> dict[Partition, list[str]]:
        """Group file URIs by partition, parsing the values from their paths as strings."""
        groups = defaultdict(list)
        for uri in uris:
            values = [
                segment.partition("=")[2]
                for segment in self._relative(uri).split("/")[:-1]
            ]
            groups[
                tuple(None if value == NULL_FOLDER else value for value in values)
            ].append(uri)
        return groups

    def _relative(self, uri: str) -> str:
        """Return a data file's path relative to the table root."""
        return unquote("/".join(uri.split("/")[-len(self.partition_by) - 1 :]))

    def _file_moves(
        self, uris: Collection[str], target: "Table"
    ) -> list[tuple[str, str]]:
        relative_paths = map(self._relative, uris)
        return [
            (f"{self.path}/{path}", f"{target.path}/{path}") for path in relative_paths
        ]

    def _folder_moves(
        self, partitions: Collection[Partition], target: "Table"
    ) -> list[tuple[str, str]]:
        moves = {self._folder(key): target._folder(key) for key in partitions}
        return [move for move in moves.items() if files.exists(self.spark, move[0])]

    def _retired_copy(self) -> "Table":
        return replace(self, path=new_retired_path(self.path), database=None)


def new_retired_path(path: str) -> str:
    """Return a unique path for a folder's replaced files, named with the current Unix time."""
    return f"{path}{RETIRED_SUFFIX}/{int(datetime.now(UTC).timestamp())}-{uuid.uuid4().hex[:8]}"


def _format_partition_value(value: object) -> str:
    return NULL_FOLDER if value is None else str(value)
