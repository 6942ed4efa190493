"""Report tests on small synthetic datasets with hand-computed tie, null and boundary cases."""

import json
from datetime import date

import pytest

from chartlake.cli import QUERIES
from tests.builders import failed_step, item, response, snapshot, utc, write_dataset
from tests.comparison import rows

FIRST = "2024-03-01"
SECOND = "2024-03-02"
THIRD = "2024-03-03"
MEBIBYTE = 2**20


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the given tables and collects its rows."""
    return lambda name, **tables: rows(
        QUERIES[name](spark, write_dataset(tmp_path, **tables))
    )


def listed(path, size, layer="silver"):
    return {"path": path, "layer": layer, "size_bytes": size}


def make_landed_files(*bodies, day=FIRST):
    texts = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
    return [
        {"file_id": n, "batch_date": day, "body": text} for n, text in enumerate(texts)
    ]


def run(run_id, feed, status, day=FIRST):
    return {"run_id": run_id, "feed_id": feed, "batch_date": day, "status": status}


def test_storage_by_layer(report):
    files = [listed("a", 30), listed("b", None), listed("c", 10, "Silver")]
    files += [listed("d", None, "raw")]
    assert report("storage_by_layer", lake_files=files) == [
        ("Silver", 1, 10, 0.25),
        ("raw", 1, 0, 0.0),
        ("silver", 2, 30, 0.75),
    ]


def test_storage_audit(report):
    sizes = {
        "full/a": 128 * MEBIBYTE,
        "full/b": None,
        "over/a": 128 * MEBIBYTE,
        "over/b": 1,
    }
    files = [
        *map(listed, sizes, sizes.values()),
        listed("top", 5),
        listed("raw/a", 9, "raw"),
    ]
    live_files = [{"path": path} for path in [*sizes, "full/a", "lost/a", "lost/a"]]
    assert report("storage_audit", lake_files=files, live_files=live_files) == [
        ("", 0, 0, 1, 5, 0, 0, False),
        ("full", 2, 128 * MEBIBYTE, 0, 0, 0, 1, True),
        ("lost", 0, 0, 0, 0, 1, 0, False),
        ("over", 2, 128 * MEBIBYTE + 1, 0, 0, 0, 2, False),
    ]


def test_stage_counts(report):
    bronze = [response(1, [item("a"), item("A")])] * 2 + [response(2, [])]
    bronze += [response(3, None, _corrupt_record="{")]
    bronze += [response(4, [item("a"), item(None), None], SECOND)]
    silver = [snapshot("a"), snapshot("b"), snapshot("z", SECOND), snapshot("z", THIRD)]
    assert report("stage_counts", bronze_responses=bronze, video_snapshots=silver) == [
        (FIRST, 4, 1, 2, 4, 0, 2, 3),
        (SECOND, 1, 0, 0, 3, 2, 2, 1),
    ]


def test_quality_gates(report):
    files = (
        make_landed_files("", "{", day="2024-02-28")
        + make_landed_files("{}")
        + make_landed_files("{}", day="2024-3-9")
    )
    bronze = [response(1, [item("")]), *[response(2, [item(None), None], SECOND)] * 2]
    assert report("quality_gates", landed_files=files, bronze_responses=bronze) == [
        ("bronze_not_empty", None, 3, True),
        ("landing_present", "2024-02-28", 2, True),
        ("landing_present", "2024-02-29", 0, False),
        ("landing_present", FIRST, 1, True),
        ("video_id_not_null", FIRST, 0, True),
        ("video_id_not_null", SECOND, 4, False),
    ]


def test_failed_fetches(report):
    files = make_landed_files(
        [{"feedId": feed, "error": {"code": 403}} for feed in (1, 1, 2)],
        {"error": {"message": "quota"}},
        {"error": "denied"},
        {"feedId": 3, "error": {"code": "quotaExceeded"}},
        {"feedId": 4, "error": None, "items": []},
        {"items": [item("a")]},
        *["", " \n", '{"error": {"code": 500}'],
    )
    assert report(
        "failed_fetches", landed_files=files + make_landed_files("", day="latest")
    ) == [
        (FIRST, "api_error", "403", 3, 2),
        (FIRST, "api_error", "quotaExceeded", 1, 1),
        (FIRST, "api_error", None, 2, 0),
        (FIRST, "blank_file", None, 2, 0),
        (FIRST, "corrupt", None, 1, 0),
        (FIRST, "empty_chart", None, 1, 1),
    ]


def test_daily_health_check(report):
    states = [(1, "Failed"), (1, "Succeeded"), (2, "Succeeded"), (3, "Succeeded")]
    states += [
        (4, "InProgress"),
        (4, "Failed"),
        (5, "Cancelled"),
        (6, "Succeeded", SECOND),
    ]
    bronze = [response(1, [item("a"), None])] * 2 + [
        response(2, [item("A")], feed_id=2)
    ]
    assert report(
        "daily_health_check",
        batch_runs=[run(run_id, *state) for run_id, state in enumerate(states)],
        bronze_responses=[*bronze, response(3, [item("a")], feed_id=None)],
        video_snapshots=[snapshot("a"), snapshot("A", SECOND)],
    ) == [
        (1, FIRST, "succeeded", 2, 1, 1, True),
        (2, FIRST, "succeeded", 1, 1, 0, False),
        (3, FIRST, "succeeded", 0, 0, 0, False),
        (4, FIRST, "running", 0, 0, 0, False),
        (5, FIRST, "failed", 0, 0, 0, False),
        (6, FIRST, "missing", 0, 0, 0, False),
    ]


def test_reconcile_bronze_silver(report):
    items = [
        item("same", " +7 "),
        item("same", 3),
        item("odd", "1.5"),
        item("new", 4),
        item(None),
    ]
    silver = [
        snapshot("same", views=7),
        snapshot("odd"),
        snapshot("old"),
        snapshot("x", SECOND),
    ]
    assert report(
        "reconcile_bronze_silver",
        bronze_responses=[response(1, items)] * 2,
        video_snapshots=silver,
    ) == [
        ("new", FIRST, "missing_in_silver", 4, None),
        ("odd", FIRST, "views_differ", 0, 1),
        ("old", FIRST, "missing_in_bronze", None, 1),
    ]


def test_duplicate_conflicts(report):
    duplicate = response(1, [item("tied", 9, 1), item("same", "n/a"), item(None, 1)])
    other = response(
        2, [item("tied", 9, 2), item("tied", 5), item("same", 0, 0), item(None, 2)]
    )
    actual = report(
        "duplicate_conflicts", bronze_responses=[duplicate, duplicate, other]
    )
    assert actual == [("tied", FIRST, 4, 2, 3, 5, 9, 2)]


def test_snapshot_change_log(report):
    top_ranked = snapshot(
        "a", views=5, channel_id="C1", video_title="", published_at=None
    )
    updates = [
        top_ranked,
        snapshot("a", views=5, channel_id=None),
        snapshot("new"),
        snapshot(None),
    ]
    existing = [snapshot("a", views=9)]
    assert report(
        "snapshot_change_log", video_snapshots=existing, snapshot_updates=updates
    ) == [
        ("a", FIRST, "channel_id", "c1", "C1"),
        ("a", FIRST, "published_at", "2024-02-28T10:00:00Z", None),
        ("a", FIRST, "video_title", None, ""),
        ("a", FIRST, "view_count", "9", "5"),
    ]


def test_silver_column_profile(report):
    silver = [
        snapshot(str(n), video_title=t) for n, t in enumerate(["a", "a", "A", "", None])
    ]
    actual = report(
        "silver_column_profile", video_snapshots=[*silver, snapshot("0", THIRD)]
    )
    assert len(actual) == 22
    assert [row for row in actual if row[1] == "video_title"] == [
        (FIRST, "video_title", 5, 1, 3, 2, 0.2, None),
        (THIRD, "video_title", 1, 1, 0, 0, 1.0, 0.2),
    ]


def test_activity_reliability(report):
    success = {
        "status": "Succeeded",
        "started_at": utc(f"{FIRST} 06:00"),
        "error_code": "ignored",
    }
    steps = [failed_step(n, f"{FIRST} 06:00:{n}") | success for n in (10, 20, 30, 40)]
    error_codes = ["a", "B", None, None]
    steps += [
        failed_step(n, FIRST) | {"error_code": code}
        for n, code in enumerate(error_codes)
    ]
    steps += [steps[4], failed_step(9, FIRST, run_id=404)]
    runs = [run(1, 1, "Failed")]
    assert report("activity_reliability", activity_runs=steps, batch_runs=runs) == [
        (FIRST, "fetch", 8, 4, "B", 20.0, 40.0),
        (None, "fetch", 1, 1, None, None, None),
    ]


def test_current_videos(report):
    silver = [
        snapshot("a", FIRST, 5, video_title="T", category_id="7"),
        snapshot("a", SECOND, 9, video_title="t", channel_id="c2"),
        snapshot("a", "2024-03-09", 0, channel_id=None, published_at=None),
    ]
    [video] = report("current_videos", video_snapshots=silver)
    assert video[:5] == ("a", "c2", "t", "7", utc("2024-02-28 10:00"))
    assert video[5:] == (date(2024, 3, 1), date(2024, 3, 9), 3, 0, 9, 2)


def test_video_daily_growth(report):
    silver = [snapshot("a", "2024-02-28", 10, like_count=3), snapshot("a", FIRST, 15)]
    silver += [snapshot("a", SECOND, 0), snapshot("A", THIRD)]
    assert report("video_daily_growth", video_snapshots=silver) == [
        ("A", THIRD, None, None, None, None),
        ("a", "2024-02-28", None, None, None, None),
        ("a", FIRST, 2, 5, -3, 2.5),
        ("a", SECOND, 1, -15, 0, -15.0),
    ]


def test_category_daily_top_videos(report):
    silver = [snapshot(video_id, views=5, category_id="7") for video_id in "aBCDEFGHIJ"]
    silver += [snapshot("z", views=50, category_id="7"), snapshot("n", views=0)]
    assert report("category_daily_top_videos", video_snapshots=silver) == [
        (FIRST, "7", 1, "z", None, 50, 0.5),
        *[
            (FIRST, "7", rank, video_id, None, 5, 0.05)
            for rank, video_id in enumerate("BCDEFGHIJ", 2)
        ],
        (FIRST, None, 1, "n", None, 0, None),
    ]


def test_category_share_trend(report):
    silver = [
        snapshot("a", category_id="7"),
        snapshot("b"),
        snapshot("b", "2024-03-09"),
    ]
    actual = report("category_share_trend", video_snapshots=silver)
    assert len(actual) == 18
    assert [actual[index][2:] for index in (0, 6, 7, 8, 17)] == [
        (1, 0.5, 1, 0.5),
        (0, None, 1, 0.5),
        (0, None, 0, None),
        (0, 0.0, 0, 0.0),
        (1, 1.0, 1, 1.0),
    ]


def test_channel_leaderboard(report):
    silver = [
        snapshot("moved", FIRST, 99, channel_id="gone"),
        snapshot("moved", SECOND, 3, channel_title="b", like_count=2),
        snapshot("other", SECOND, 1, channel_title="C"),
        snapshot("untitled", THIRD, 1),
        snapshot("rival", FIRST, 5, channel_id="C2"),
        snapshot("orphan", FIRST, 99),
        snapshot("orphan", SECOND, 99, channel_id=None),
    ]
    assert report("channel_leaderboard", video_snapshots=silver) == [
        ("C2", None, 1, 5, 0, 1, 0.5),
        ("c1", "C", 3, 5, 2, 2, 1.0),
    ]


def test_engagement_cube(report):
    silver = [snapshot("a", "2024-02-29", 0, like_count=1)]
    silver += [snapshot("a", FIRST, 8, channel_id=None)]
    actual = report("engagement_cube", video_snapshots=silver)
    assert [row[0] for row in actual] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 7]
    assert [*actual[:2], actual[-1]] == [
        (0, "2024-02", None, "hd", 1, 1, 1, 0, 1000.0),
        (0, "2024-03", None, "hd", 1, 1, 0, 8, 0.0),
        (7, None, None, None, 2, 1, 1, 8, 500.0),
    ]


def test_duration_band_engagement(report):
    durations = [
        "PT1M",
        "PT61S",
        "PT20M",
        "PT20M1S",
        "P1DT1S",
        "PT",
        "pt1m",
        "P1DT",
        None,
    ]
    silver = [
        snapshot(str(n), views=4, like_count=1, duration=d)
        for n, d in enumerate(durations)
    ]
    silver += [
        snapshot("live", duration="PT1S"),
        snapshot("live", SECOND, 0, duration="P0D"),
    ]
    assert report("duration_band_engagement", video_snapshots=silver) == [
        (None, "live", 1, 0.0, 0, None),
        (None, "long", 2, 43_801.0, 8, 250.0),
        (None, "medium", 2, 630.5, 8, 250.0),
        (None, "short", 1, 60.0, 4, 250.0),
        (None, "unknown", 4, None, 16, 250.0),
    ]


def test_time_to_trend(report):
    publish_times = [
        "03-01 06:00",
        "03-01 04:30",
        "02-29 06:00",
        "02-29 05:45",
        "03-01 06:01",
    ]
    silver = [
        snapshot(time, published_at=utc(f"2024-{time}")) for time in publish_times
    ]
    silver += [snapshot("x", category_id="7", published_at=None), snapshot("x", SECOND)]
    assert report("time_to_trend", video_snapshots=silver) == [
        ("7", 1, 1, 0, None, None),
        (None, 5, 1, 3, 1.5, 24.25),
    ]


def test_publish_slot_performance(report):
    sunday_night = utc("2024-02-25 23:59:59")
    monday = utc("2024-02-26")
    silver = [
        snapshot("a", FIRST, 9, published_at=monday),
        snapshot("a", SECOND, 1, published_at=sunday_night),
        snapshot("a", THIRD, 1, published_at=None),
        snapshot("b", FIRST, 2, published_at=sunday_night),
        snapshot("c", FIRST, 4, published_at=monday),
        snapshot("d", published_at=None),
    ]
    actual = report("publish_slot_performance", video_snapshots=silver)
    assert actual == [(1, 0, 1, 1.0, 4.0), (7, 23, 2, 2.0, 5.5)]


def test_latest_batch_summary(report):
    late_snapshot = snapshot("a", FIRST, _silver_processed_at=utc("2025-01-01"))
    silver = [late_snapshot, snapshot("a", SECOND), snapshot("A", SECOND)]
    assert report("latest_batch_summary", video_snapshots=silver) == [(SECOND, 2)]
    assert report("latest_batch_summary") == [(None, 0)]


def test_top_videos(report):
    silver = [snapshot(video_id, views=0, like_count=2) for video_id in "cDEFGHIJK"]
    silver += [snapshot("z", day, 3, like_count=2) for day in (SECOND, FIRST)]
    assert report("top_videos", video_snapshots=silver) == [
        (1, "z", FIRST, None, None, 3, 666.6667),
        (2, "z", SECOND, None, None, 3, 666.6667),
        *[
            (rank, video_id, FIRST, None, None, 0, 2000.0)
            for rank, video_id in enumerate("DEFGHIJK", 3)
        ],
    ]
