"""Builders for small synthetic test inputs, with defaults for the fields a test does not set."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.sources.datasets import TABLES
from chartlake.sources.raw_zone import RawZone
from chartlake.sources.tables import Table


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows: list[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_arrow_table(schema, rows))


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            _arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def land(raw_zone: RawZone, subdir: str, *payloads: object) -> None:
    """Write each payload to its own JSON file in the raw zone. Strings are written verbatim."""
    target_dir = local_path(raw_zone.root) / subdir
    target_dir.mkdir(parents=True, exist_ok=True)
    for payload in payloads:
        text = payload if isinstance(payload, str) else json.dumps(payload, indent=1)
        (target_dir / f"{len(list(target_dir.iterdir()))}.json").write_text(
            text, encoding="utf-8"
        )


def backdate(paths: Iterable[Path], days: float) -> None:
    """Move each file's modification time back by ``days`` days."""
    for path in paths:
        os.utime(path, (path.stat().st_atime, path.stat().st_mtime - days * 86_400))


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def list_data_files(table: Table) -> set[Path]:
    return set(local_path(table.path).rglob("*.parquet"))


def item(video_id: str | None, views=1, likes=None, comments=None, **snippet) -> dict:
    counts = {"viewCount": views, "likeCount": likes, "commentCount": comments}
    return {
        "id": video_id,
        "snippet": {"publishedAt": "2024-02-28T10:00:00Z", "channelId": "c1"} | snippet,
        "statistics": {
            name: str(count) for name, count in counts.items() if count is not None
        },
    }


def response(
    response_id: int, items: list | None, batch_date: str = "2024-03-01", **overrides
) -> dict:
    return {
        "response_id": response_id,
        "feed_id": 1,
        "items": items,
        "_ingested_at": utc(f"{batch_date} 06:00"),
        "_batch_date": batch_date,
        "_source_system": "video_api_v3",
        "_layer": "bronze",
    } | overrides


def snapshot(
    video_id: str | None, batch_date: str = "2024-03-01", views: int = 1, **overrides
) -> dict:
    return {
        "video_id": video_id,
        "published_at": utc("2024-02-28 10:00"),
        "channel_id": "c1",
        "view_count": views,
        "like_count": 0,
        "comment_count": 0,
        "definition": "hd",
        "_batch_date": batch_date,
        "_silver_processed_at": utc(f"{batch_date} 06:10"),
    } | overrides


def point(
    metric: str,
    event_time: str,
    value: int | None,
    received_at: str | None = None,
    feed_id=1,
) -> dict:
    timestamps = {"ts": utc(event_time), "received_at": utc(received_at or event_time)}
    return {"feed_id": feed_id, "metric": metric, "value": value} | timestamps


def failed_step(
    activity_run_id: int, ended_at: str, run_id: int = 1, feed_id: int = 1
) -> dict:
    return {
        "activity_run_id": activity_run_id,
        "run_id": run_id,
        "feed_id": feed_id,
        "activity": "fetch",
        "started_at": utc(ended_at),
        "ended_at": utc(ended_at),
        "status": "Failed",
    }


def _arrow_table(schema: str, rows: list[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
