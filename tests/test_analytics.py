"""Test reports and audits on small datasets with hand-computed expected results."""

from datetime import date

import pytest

from chartlake.analytics import channels, charts, engagement, tags, videos
from chartlake.quality.profiles import detect_schema_drift
from chartlake.sources import schemas
from tests.builders import make_df, item, response, snapshot
from tests.comparison import rows


def march(day):
    return date(2024, 3, day)


@pytest.fixture
def with_a_missed_load(spark):
    """Return snapshots with no batch for 2 March. Video b is also off the chart on 3 March."""
    days_by_video = {"a": [1, 3, 4], "b": [1, 4], "c": [3]}
    snapshots = [
        snapshot(video_id, str(march(day)), 10 * day)
        for video_id in days_by_video
        for day in days_by_video[video_id]
    ]
    return make_df(spark, schemas.SNAPSHOT, snapshots)


def test_missing_batch_does_not_break_streak(with_a_missed_load):
    assert rows(videos.find_trending_streaks(with_a_missed_load)) == [
        ("a", 1, march(1), march(4), 3, 30),
        ("b", 1, march(1), march(1), 1, 0),
        ("b", 2, march(4), march(4), 1, 0),
        ("c", 1, march(3), march(3), 1, 0),
    ]


def test_turnover_compares_with_previous_available_batch(with_a_missed_load):
    assert rows(charts.compute_chart_turnover(with_a_missed_load)) == [
        ("2024-03-01", 2, 2, 0, 0, 0),
        ("2024-03-03", 2, 1, 1, 0, 1),
        ("2024-03-04", 2, 0, 1, 1, 1),
    ]


def test_retention_skips_ages_without_a_batch(with_a_missed_load):
    retention_by_age = rows(
        charts.retention(with_a_missed_load), "age_days", "observable", "retained"
    )
    assert retention_by_age == [(0, 3, 3), (1, 1, 0), (2, 2, 1), (3, 2, 2)]


def test_null_and_duplicate_items_count_toward_rank(spark):
    responses = [
        response(1, [item("a"), item("b")]),
        response(2, [item("earlier fetch")], "2024-03-02"),
        response(3, [item("b"), None, item("b"), item("a")], "2024-03-02"),
        response(4, [], "2024-03-02"),
    ]
    rank_changes_df = charts.compute_rank_changes(
        make_df(spark, schemas.BRONZE_RESPONSE, responses)
    )
    assert rows(
        rank_changes_df.filter("_batch_date = '2024-03-02'").drop(
            "feed_id", "_batch_date"
        )
    ) == [
        ("a", 4, 1, -3),
        ("b", 1, 2, 1),
    ]


def test_reverted_title_creates_new_version(spark):
    titles = {1: "Old", 2: None, 5: "Old", 6: "old", 7: "Old"}
    snapshots = [
        snapshot("v", str(march(day)), channel_title=title)
        for day, title in titles.items()
    ]
    assert rows(
        channels.build_title_history(make_df(spark, schemas.SNAPSHOT, snapshots))
    ) == [
        ("c1", 1, "Old", march(1), march(6), False),
        ("c1", 2, "old", march(6), march(7), False),
        ("c1", 3, "Old", march(7), None, True),
    ]


def test_shared_titles_link_channels_transitively(spark):
    channel_titles = [
        ("x", "Äb"),
        ("y", " äb "),
        ("y", "Two"),
        ("w", "TWO"),
        ("p", " "),
        ("q", ""),
    ]
    snapshots = [
        snapshot(str(i), channel_id=channel_id, channel_title=title)
        for i, (channel_id, title) in enumerate(channel_titles)
    ]
    assert rows(
        channels.find_alias_groups(make_df(spark, schemas.SNAPSHOT, snapshots))
    ) == [
        ("p", "p", 1, 0),
        ("q", "q", 1, 0),
        *[(channel_id, "w", 3, 2) for channel_id in "wxy"],
    ]


def test_outliers_require_minimum_group_size_and_nonzero_mad(spark):
    likes_by_category = {
        None: [1, 2, 3, 4, 10],
        "edge": [1, 2, 3, 4, 9],
        "few": [1, 2, 3, 99],
    }
    likes_by_category["flat"] = [5, 5, 5, 5, 99]
    snapshots = [
        snapshot(f"{category} {i}", views=1000, like_count=count, category_id=category)
        for category, counts in likes_by_category.items()
        for i, count in enumerate(counts)
    ]
    outliers_df = engagement.engagement_outliers(
        make_df(spark, schemas.SNAPSHOT, snapshots)
    )
    assert rows(outliers_df.drop("video_id", "_batch_date")) == [
        (None, 10.0, 3.0, 1.0, 7.0)
    ]


def test_tag_trends_count_distinct_videos_and_compare_with_previous_calendar_day(spark):
    responses = [
        response(1, [item("a", tags=["x"]), item("b", tags=["X ", "y"])]),
        response(
            2,
            [item("a", tags=["Y", " y", None, ""]), item("a", tags=["y"])],
            "2024-03-02",
        ),
        response(3, [item("a", tags=["y"])], "2024-03-04"),
    ]
    assert rows(
        tags.tag_trends(make_df(spark, schemas.BRONZE_RESPONSE, responses), k=1)
    ) == [
        ("2024-03-01", 1, "x", 2, 0),
        ("2024-03-02", 1, "y", 1, 1),
        ("2024-03-04", 1, "y", 1, 0),
    ]


def test_schema_drift_detects_unknown_fields_at_any_depth(spark):
    # The last two bodies are deliberately invalid.
    bodies = [
        '{"A": [[1, 2.5]]}',
        '[{"A": [[{"b c": null}]]}]',
        '{"A": NaN}',
        '[{"A": 1}, 2]',
    ]
    raw_files = [(str(march(day)), body) for day, body in enumerate(bodies, start=1)]
    drift_df = detect_schema_drift(
        make_df(spark, "batch_date STRING, body STRING", raw_files)
    )
    assert rows(drift_df.filter("is_new").drop("is_new")) == [
        ("2024-03-01", "A", "array", 1),
        ("2024-03-01", "A[]", "array", 1),
        ("2024-03-01", "A[][]", "number", 2),
        ("2024-03-02", "A[][]", "object", 1),
        ("2024-03-02", "A[][].b c", "null", 1),
    ]
