"""Storage paths, partitioning and catalog names for the data lake's tables."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.functions.text import relative_path_parts
from chartlake.sources import files, schemas
from chartlake.sources.catalog import Database
from chartlake.sources.raw_zone import RawZone
from chartlake.sources.scratch import get_shared_folder
from chartlake.sources.tables import RETIRED_SUFFIX, Table

DEFAULT_DATABASE = "trending"
LAYERS = ("raw", "bronze", "silver", "gold", "audit", "streams")


class Lake:
    """Tables stored as ``<root>/<layer>/<name>`` and registered as ``<database>.<name>``."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = Database(spark, database, f"{self.root}/_database")
        self.bronze = self.table("bronze", "bronze_raw", partition_by=("_batch_date",))
        self.silver = self.table(
            "silver",
            "silver_videos",
            schemas.SILVER,
            ("published_year", "published_month"),
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake with its own database in the cluster's shared folder."""
        name = f"chartlake_{uuid.uuid4().hex[:16]}"
        return cls(spark, f"{get_shared_folder(spark)}/{name}", name)

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType | str | None = None,
        partition_by: tuple[str, ...] = (),
    ) -> Table:
        """Return a table in ``layer`` that is registered in this lake's database on write."""
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            schema,
            partition_by,
            self.database,
        )

    def gold(self, name: str) -> Table:
        """Return an unpartitioned reporting table in the gold layer."""
        return self.table("gold", name)

    def raw_zone(self) -> RawZone:
        """Return the landing zone under the lake root, for setups without an external one."""
        return RawZone(self.spark, f"{self.root}/raw")

    def inventory(self, layers: Sequence[str] = LAYERS) -> DataFrame:
        """List the non-empty data files in the given layers without opening them.

        Columns: path, layer, table_name, size_bytes, changed_at and is_live. ``changed_at`` is
        the retirement time for replaced files and the modification time for all other files.
        """
        existing_layers = set(files.list_subfolders(self.spark, self.root))
        folders = [
            f"{self.root}/{layer}" for layer in layers if layer in existing_layers
        ]
        listing_df = self.spark.read.format("binaryFile").load(
            folders, recursiveFileLookup=True
        )
        layer, folder, version = (
            F.get(relative_path_parts("path", self.root), level) for level in range(3)
        )
        table_name = F.substring_index(folder, ".", 1)
        retired_epoch = F.substring_index(version, "-", 1).try_cast("long")
        retired_at = F.when(
            folder.endswith(RETIRED_SUFFIX), F.timestamp_seconds(retired_epoch)
        )
        return listing_df.select(
            "path",
            layer.alias("layer"),
            F.when(layer != "raw", table_name).alias("table_name"),
            F.col("length").alias("size_bytes"),
            F.coalesce(retired_at, "modificationTime").alias("changed_at"),
            (folder == table_name).alias("is_live"),
        )
