"""A small edge-case dataset with many nulls, ties, duplicates and boundary values.

All data, including the corrupt files and malformed values, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import response, snapshot, utc, write_dataset

DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-27",
    "2024-02-28",
    "2024-03-01",
    "2024-03-02",
]
VIDEOS = [
    "",
    "a",
    "A",
    "a ",
    "é",
    "😀",
    "\uffee",
    *(f"v{index}" for index in range(25)),
]
CHANNELS = [None, "", "c", "C", "😀", "\uffee", "hot", "hot", "hot", "d", "e", "f", "g"]
TITLES = [
    *(None, "", " ", "One", " one ", "ONE"),
    *("\tone", "\u00a0one", 'two\n"lines"', "Äpfel", "äpfel"),
]
CATEGORIES = [None, "", "7", "7", "7", "07"]
COUNTS = [0, 0, 1, 7, 7, 300, 100_000, 999_999, 1_000_000, 5_000_000_000]
COUNT_TEXTS = [
    *(
        None,
        "",
        " ",
        "7",
        "7",
        "+7",
        " 007 ",
        "-1",
        "300",
        "5000000000",
        "n/a",
        "1.5",
        "2e4",
    ),
    *("1,204", "\t7", "7\n", "٧", "+", "9" * 20, "9223372036854775808"),
]
TIMES = [
    None,
    "1969-12-31 23:59:59",
    "2023-12-31 23:59:59",
    "2024-01-01",
    "2024-02-26 06:00",
]
TIME_TEXTS = [
    *(None, "", "2024-01-31T23:59:59Z", "2024-02-01T00:00:00Z", "2024-03-10T02:30:00Z"),
    *(
        "2024-02-30T00:00:00Z",
        "2024-01-31T24:00:00Z",
        "2024-01-31T23:59:59.5Z",
        "2024-01-31",
    ),
    *("2024-1-31T23:59:59Z", "2024-01-31T23:59:59Z\n", "2024-01-31T23:59:59+00:00"),
]
DURATIONS = [
    *(
        None,
        "",
        "P",
        "PT",
        "P0D",
        "P1DT",
        "PT60S",
        "PT1M1S",
        "PT20M",
        "PT1201S",
        "P1DT2H",
        "pt1m",
    ),
    *("PT1S1M", "P1M", "PT1234567890S", "P999999999D", "PT5S\n"),
]
STATUSES = [
    "Succeeded",
    "Succeeded",
    "Failed",
    "Failed",
    "Cancelled",
    "InProgress",
    "failed",
]
METRICS = [
    "PipelineFailedRuns",
    "PipelineSucceededRuns",
    "ActivityFailedRuns",
    "usedcapacity",
]


def write_edge_case_dataset(data_dir: Path, seed: int = 0) -> str:
    """Write all edge-case tables to ``data_dir`` and return its path."""
    pick = random.Random(seed).choice
    snapshot_keys = {(pick(VIDEOS), pick(DAYS)): None for _ in range(250)}
    paths = [pick(["", "/", "a/", "a/b/", "A/"]) + f"f{index}" for index in range(40)]
    return write_dataset(
        data_dir,
        landed_files=[_landed_file(pick, file_id) for file_id in range(60)],
        bronze_responses=_with_duplicates(
            [_response(pick, index) for index in range(70)]
        ),
        video_snapshots=[_snapshot(pick, *key) for key in snapshot_keys],
        snapshot_updates=_with_duplicates(
            [
                _snapshot(pick, pick([None, "new", *VIDEOS[:9]]), pick(DAYS))
                for _ in range(120)
            ]
        ),
        batch_runs=[_run(pick, run_id) for run_id in range(60)],
        activity_runs=_with_duplicates([_step(pick, index) for index in range(150)]),
        metric_points=_with_duplicates([_point(pick) for _ in range(250)]),
        alert_rules=[_rule(pick, index) for index in range(25)],
        lake_files=[_lake_file(pick, path) for path in paths[:34]],
        live_files=[{"path": pick(paths)} for _ in range(20)],
    )


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::7]


def _window_boundary_timestamp(pick) -> datetime:
    """Return a timestamp within one microsecond of a five-minute window boundary."""
    offset = timedelta(
        minutes=5 * pick(range(-20, 20)), microseconds=pick([0, 0, 0, 1, -1])
    )
    return utc(pick(["2024-02-29", "2024-03-01", "2024-03-01", "1970-01-01"])) + offset


def _item(pick, batch_date: str) -> dict | None:
    snippet = {
        "publishedAt": pick(TIME_TEXTS),
        "channelId": pick(CHANNELS),
        "title": pick(TITLES),
        "channelTitle": pick(TITLES),
        "categoryId": pick(CATEGORIES),
        "tags": pick([None, [], [pick(TITLES + VIDEOS) for _ in range(4)]]),
    }
    statistics = {
        name: pick(COUNT_TEXTS) for name in ("viewCount", "likeCount", "commentCount")
    }
    details = {"duration": pick(DURATIONS), "definition": pick([None, "hd", "HD"])}
    item = {
        "id": pick(VIDEOS[:12]),
        "snippet": pick([snippet] * 7 + [None]),
        "statistics": pick([statistics] * 7 + [None]),
        "contentDetails": pick([details, None]),
    }
    return (
        pick([item] * 6 + [None, item | {"id": None}])
        if batch_date == "2024-02-27"
        else item
    )


def _items(pick, batch_date: str) -> list | None:
    return pick(
        [None, []] + [[_item(pick, batch_date) for _ in range(pick([1, 3, 8]))]] * 6
    )


def _response(pick, index: int) -> dict:
    batch_date = pick(DAYS[2:])
    return response(
        pick(range(-2, 45)),
        _items(pick, batch_date),
        batch_date,
        feed_id=pick([None, 1, 1, 2, 9]),
        etag=pick(TITLES),
        _corrupt_record=pick([None] * 8 + ["", "{"]),
        _ingested_at=utc("2024-03-03")
        + timedelta(hours=pick(range(9)), microseconds=index),
    )


def _landed_file(pick, file_id: int) -> dict:
    batch_date = pick(
        DAYS[2:] * 3 + ["2024-3-1", "2024-02-30", "", "a/b", "2024-03-05 ", "_x", "%41"]
    )

    def make_payload() -> dict:
        extra_fields = pick(
            [{}, {"fetchMillis": pick([None, 5, 9])}, {"error": {"code": 403}}]
        )
        fields = {
            "feedId": pick([None, 1, 2]),
            "etag": pick(TITLES),
            "items": _items(pick, batch_date),
        }
        return fields | extra_fields

    json_object = json.dumps(
        make_payload(), indent=pick([None, 1]), ensure_ascii=pick([True, False])
    )
    json_array = json.dumps([make_payload(), make_payload()])
    malformed = [
        json_object[: pick(range(len(json_object)))],
        json_array[:-1],
        "",
        " \n",
        "<html>",
        "7",
        "null",
        "[]",
    ]
    body = pick(
        [json_object] * 12
        + [
            json_array,
            json_array,
            f"{json_object}\n{json_object}",
            f" {json_object} ",
            "{}",
            *malformed,
        ]
    )
    landed_at = utc("2024-03-01 06:05") + timedelta(seconds=pick([-1, 0, 1]))
    return {
        "file_id": file_id,
        "batch_date": batch_date,
        "landed_at": landed_at,
        "body": body,
    }


def _snapshot(pick, video_id: str | None, batch_date: str) -> dict:
    published_at = pick(TIMES)
    channel_id = pick(CHANNELS)
    return snapshot(
        video_id,
        batch_date,
        pick(COUNTS),
        published_at=published_at and utc(published_at),
        channel_id=channel_id,
        video_title=pick(TITLES),
        channel_title=pick([channel_id] * 9 + [pick(TITLES)]),
        category_id=pick(CATEGORIES),
        like_count=pick([-1, 0, 1, 7, 7, 300]),
        comment_count=pick([0, 1]),
        duration=pick(DURATIONS),
        definition=pick(["hd", "HD", "unknown"]),
        _silver_processed_at=utc(pick(DAYS)),
    )


def _run(pick, run_id: int) -> dict:
    batch_date = pick(DAYS[2:])
    started_at = utc(f"{batch_date} 06:00") + timedelta(minutes=pick([0, 10, 30]))
    ended_at = started_at + timedelta(
        minutes=pick([0, 20, 30]), microseconds=pick([0, 0, 500_000])
    )
    return {
        "run_id": run_id,
        "feed_id": pick([1, 1, 2, 3, run_id + 10]),
        "batch_date": batch_date,
        "trigger_type": "rerun",
        "rerun_of": pick(
            [None, 999, pick(range(60)), run_id + 1, run_id] + [run_id - 1] * 12
        ),
        "started_at": started_at,
        "ended_at": pick([ended_at] * 5 + [None]),
        "status": pick(STATUSES),
    }


def _step(pick, activity_run_id: int) -> dict:
    ended_at = _window_boundary_timestamp(pick)
    return {
        "activity_run_id": activity_run_id,
        "run_id": pick([1, 2, 3, 4, 999]),
        "feed_id": pick([1, 1, 1, 2]),
        "activity": pick(["fetch", "silver", "Silver"]),
        "started_at": ended_at
        - timedelta(seconds=pick([0, 1.5, 60, 720, 721, 900, 10**6, 10**8])),
        "ended_at": pick([ended_at] * 9 + [None]),
        "status": pick(STATUSES),
        "error_code": pick([None, "", "E1", "e1"]),
    }


def _point(pick) -> dict:
    metric = pick([*METRICS, "UsedCapacity", "PipelineFailedRuns"])
    threshold = 4 * 1024**3 if metric == "UsedCapacity" else 0
    return {
        "feed_id": pick([1, 1, 2]),
        "ts": _window_boundary_timestamp(pick),
        "metric": metric,
        "value": pick([None] + [threshold + delta for delta in (-1, 0, 1, 1)]),
        "received_at": _window_boundary_timestamp(pick),
    }


def _rule(pick, index: int) -> dict:
    return {
        "rule_name": f"rule {index}",
        "metric": pick([*METRICS, "UsedCapacity", "Unknown"]),
        "aggregation": pick(
            ["Total", "Average", "Minimum", "Maximum", "Count", "total"]
        ),
        "window_minutes": pick([0, 1, 7, 15, 25, 25, 1440]),
        "slide_minutes": pick([0, -5, 5, 5, 7, 10, 10, 60]),
        "threshold": pick([-1, 0, 1]),
        "severity": index,
        "enabled": pick([True] * 7 + [False]),
    }


def _lake_file(pick, path: str) -> dict:
    age = timedelta(hours=168, microseconds=pick([-1, 0, 1, 1, 10**12]))
    return {
        "path": path,
        "layer": pick(["raw", "bronze", "silver", "silver", "gold", "Gold"]),
        "table_name": pick([None, "silver_videos", "gold_daily_summary", "other"]),
        "size_bytes": pick([None, 0, 1, 2**27, 3 * 10**9]),
        "changed_at": pick([None] + [utc("2024-03-04") - age] * 5),
    }
