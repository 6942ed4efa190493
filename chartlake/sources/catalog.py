"""Register Parquet folders as external tables so they can be queried by name in SQL."""

import json
import re
import threading
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from chartlake.errors import LakeError
from chartlake.sources import files


class Database:
    """A database of external tables, created when its first table is registered."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = _validate_identifier(name)
        self.location = location
        self._creating = threading.Lock()

    def full_name(self, table: str) -> str:
        """Return the qualified ``database.table`` name."""
        return f"{self.name}.{_validate_identifier(table)}"

    def registered_schema(self, table: str, path: str) -> StructType | None:
        """Return the catalog schema of ``table``, or None if it is not registered.

        Raises ``LakeError`` if the table exists but is not an external table at ``path``, for
        example when it belongs to another lake.
        """
        name = self.full_name(table)
        if not self.spark.catalog.tableExists(name):
            return None
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        )
        location = metadata.get("location", "")
        location_matches = files.qualify_path(self.spark, path) in (
            location,
            unquote(location),
        )
        if metadata.get("type") != "EXTERNAL" or not location_matches:
            raise LakeError(f"{name} exists, but is not an external table over {path}")
        return self.spark.table(name).schema

    def register(
        self,
        table: str,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        changed: Mapping[tuple, bool] | None = None,
    ) -> None:
        """Create the table if it does not exist, and sync its schema and partitions.

        ``changed`` maps partition values to whether that partition now contains files. If it is
        given and the table is already registered with this schema, only those partitions are added
        or dropped, which avoids listing the table's folder.
        """
        name = self.full_name(table)
        registered = self.registered_schema(table, path)
        is_current = registered is not None and _column_types(
            registered
        ) == _column_types(schema)
        if not is_current:
            if registered is not None:
                # ALTER TABLE cannot add nested fields. Dropping an external table keeps its files.
                self.spark.sql(f"DROP TABLE {name}")
            self._create(name, path, schema, partition_by)
        if not partition_by:
            self.spark.catalog.refreshTable(name)
        elif changed is None or not is_current:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        else:
            self._alter_partitions(name, partition_by, changed)

    def _alter_partitions(
        self, name: str, partition_by: Sequence[str], changed: Mapping[tuple, bool]
    ) -> None:
        specs = {True: [], False: []}
        for values, has_files in changed.items():
            literals = [
                "NULL" if value is None else _quote_literal(str(value))
                for value in values
            ]
            partition_spec = ", ".join(map(" = ".join, zip(partition_by, literals)))
            specs[has_files].append(f"PARTITION ({partition_spec})")
        if specs[True]:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs[True])}"
            )
        if specs[False]:
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs[False])}"
            )

    def _create(
        self, name: str, path: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        with self._creating:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name} {self._at(self.location)}"
            )
        columns = schema.toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        files.make_folder(self.spark, path)
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {partition_clause} {self._at(path)}"
        )

    def _at(self, path: str) -> str:
        return f"LOCATION {_quote_literal(files.qualify_path(self.spark, path))}"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} must consist of letters, digits and underscores")
    return name


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
