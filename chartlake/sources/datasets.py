"""Dataset loaders. A dataset is a folder of exported tables, each stored as ``<name>.parquet``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chartlake.sources import schemas
from chartlake.sources.lake import Lake
from chartlake.sources.raw_zone import RawZone

# Default as-of timestamp for a dataset's storage listing.
LISTING_TIME = datetime(2024, 3, 4, tzinfo=UTC)

TABLES = {
    "landed_files": schemas.LANDED_FILE,
    "bronze_responses": schemas.BRONZE_RESPONSE,
    "video_snapshots": schemas.SNAPSHOT,
    "snapshot_updates": schemas.SNAPSHOT,
    "batch_runs": schemas.BATCH_RUN,
    "activity_runs": schemas.ACTIVITY_RUN,
    "metric_points": schemas.METRIC_POINT,
    "alert_rules": schemas.ALERT_RULE,
    "lake_files": schemas.LAKE_FILE,
    "live_files": schemas.LIVE_FILE,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table. The explicit schema avoids schema inference from Parquet footers."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def restore_raw_zone(lake: Lake, data_dir: str) -> RawZone:
    """Restore a dataset's archived files to the lake's raw zone, byte for byte."""
    raw_zone = lake.raw_zone()
    raw_zone.restore(load(lake.spark, data_dir, "landed_files"))
    return raw_zone
