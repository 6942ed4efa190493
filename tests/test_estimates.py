"""Test approximate aggregations and feed community detection against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chartlake.analytics import feeds, queries, tags
from chartlake.analytics.queries_sql import TAG_USES
from chartlake.sources import schemas
from chartlake.sources.datasets_sql import BRONZE_ITEMS
from tests.awkward_dataset import write_edge_case_dataset
from tests.builders import make_df, item, response
from tests.comparison import rows, run_sql, sorted_rows


@pytest.fixture(params=["realistic", "awkward"])
def data_dir(request, spark, sample_dir, tmp_path):
    return (
        sample_dir
        if request.param == "realistic"
        else write_edge_case_dataset(tmp_path)
    )


def test_rolling_reach_is_within_five_percent(spark, data_dir):
    reference_sql = """
        SELECT period.*, count(*) AS snapshots, count(DISTINCT video_id) AS videos,
            count(DISTINCT channel_id) AS channels
        FROM (SELECT DISTINCT _batch_date, category_id FROM video_snapshots) period
        JOIN video_snapshots seen ON seen.category_id IS NOT DISTINCT FROM period.category_id
            AND period._batch_date::DATE - seen._batch_date::DATE BETWEEN 0 AND 6
        GROUP BY ALL"""
    estimates = rows(queries.approx_rolling_reach(spark, data_dir))
    for actual, expected in zip(
        estimates, sorted_rows(run_sql(reference_sql, data_dir)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    reference_sql = """
        SELECT category_id, name, list(value ORDER BY value)
        FROM (UNPIVOT video_snapshots ON view_count, like_count, comment_count) GROUP BY ALL"""
    estimates = rows(queries.approx_view_quantiles(spark, data_dir))
    groups = sorted_rows(run_sql(reference_sql, data_dir))
    for actual, (category, measure, values) in zip(estimates, groups, strict=True):
        assert actual[:5] == (category, measure, len(values), values[0], values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[5:]):
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.005) * len(values)


def assert_frequent_tag_estimates(result_rows, exact_counts):
    total = exact_counts.total()
    assert {row.total_uses for row in result_rows} == {total}
    estimates = {row.tag: row.estimated_uses for row in result_rows}
    assert {
        tag for tag, count in exact_counts.items() if count >= 0.003 * total
    } <= set(estimates)
    for tag, estimate in estimates.items():
        assert (
            exact_counts[tag] >= 0.002 * total
            and abs(estimate - exact_counts[tag]) <= 0.001 * total
        )


def test_frequent_tag_estimates_are_within_error_bound(spark, data_dir):
    exact_counts = Counter(run_sql(TAG_USES, data_dir)["tag"].to_pylist())
    assert_frequent_tag_estimates(
        queries.approx_frequent_tags(spark, data_dir).collect(), exact_counts
    )


def test_finds_frequent_tags_when_long_tail_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    tag = (
        F.when(bucket < 30, "frequent")
        .when(bucket < 49, "rare")
        .when(bucket < 3_000, "hot")
    )
    tags_df = spark.range(300_000).select(
        tag.otherwise(F.col("id").cast("string")).alias("tag")
    )
    snippet = F.struct(F.array("tag").alias("tags")).alias("snippet")
    items = F.array(F.struct(F.lit("v").alias("id"), snippet)).alias("items")
    bronze_df = tags_df.select(F.lit("2024-03-01").alias("_batch_date"), items)
    exact_counts = Counter(tags_df.toArrow()["tag"].to_pylist())
    assert_frequent_tag_estimates(
        tags.find_frequent_tags(bronze_df).collect(), exact_counts
    )


def test_feed_communities_cover_every_feed_with_exact_counts(spark, data_dir):
    reference_sql = f"""
        SELECT feed_id, count(*) AS videos, count(*) FILTER (feeds = 1) AS exclusive_videos
        FROM (SELECT feed_id, count(*) OVER (PARTITION BY video_id) AS feeds FROM {BRONZE_ITEMS}
            WHERE feed_id IS NOT NULL AND video_id IS NOT NULL GROUP BY feed_id, video_id)
        GROUP BY feed_id"""
    communities_df = queries.feed_communities(spark, data_dir)
    counts = rows(communities_df, "feed_id", "videos", "exclusive_videos")
    assert counts == sorted_rows(run_sql(reference_sql, data_dir))
    feeds_by_id = {feed.feed_id: feed for feed in communities_df.collect()}
    community_sizes = Counter(feed.community_id for feed in feeds_by_id.values())
    for feed in feeds_by_id.values():
        expected_id = (
            feeds_by_id[feed.broader_feed_id].community_id
            if feed.overlap
            else feed.feed_id
        )
        assert (feed.community_id, feed.community_feeds) == (
            expected_id,
            community_sizes[expected_id],
        )


def closest_by_brute_force(videos_by_feed):
    """Return each feed's best-matching broader feed and IDF-weighted overlap, if at least 0.5."""
    feed_counts = Counter(
        video for videos in videos_by_feed.values() for video in videos
    )
    idf_weights = {
        v: math.ceil(1000 * math.log((len(videos_by_feed) + 1) / n))
        for v, n in feed_counts.items()
    }
    best_matches = {}
    for feed, broader_feed in combinations(
        sorted(videos_by_feed, key=lambda feed: (len(videos_by_feed[feed]), feed)), 2
    ):
        shared_videos = videos_by_feed[feed] & videos_by_feed[broader_feed]
        overlap = sum(map(idf_weights.get, shared_videos)) / sum(
            map(idf_weights.get, videos_by_feed[feed])
        )
        if overlap >= best_matches.get(feed, (None, 0.5))[1]:
            best_matches[feed] = (broader_feed, overlap)
    return [
        (feed, *best_matches.get(feed, (None, None))) for feed in sorted(videos_by_feed)
    ]


def test_prefix_filtering_on_rarest_videos_matches_brute_force(spark, sample_dir):
    feed_videos_sql = f"""
        SELECT feed_id, list(DISTINCT video_id) FROM {BRONZE_ITEMS}
        WHERE feed_id IS NOT NULL AND video_id IS NOT NULL GROUP BY feed_id"""
    videos_by_feed = {
        feed: set(videos)
        for feed, videos in sorted_rows(run_sql(feed_videos_sql, sample_dir))
    }
    communities_df = queries.feed_communities(spark, sample_dir)
    assert rows(
        communities_df, "feed_id", "broader_feed_id", "overlap"
    ) == closest_by_brute_force(videos_by_feed)


def test_overlaps_match_brute_force_with_tied_and_identical_feeds(spark):
    rng = random.Random(0)
    videos_by_feed = {
        feed: set(rng.choices("abcdefghijkl", k=1 + feed % 6)) for feed in range(120)
    }
    responses = [
        response(feed, list(map(item, videos_by_feed[feed])), feed_id=feed)
        for feed in videos_by_feed
    ]
    overlaps_df = feeds.compute_feed_overlaps(
        make_df(spark, schemas.BRONZE_RESPONSE, responses)
    )
    assert rows(
        overlaps_df, "feed_id", "broader_feed_id", "overlap"
    ) == closest_by_brute_force(videos_by_feed)


def get_community_ids(spark, videos_by_feed):
    responses = [
        response(feed, list(map(item, videos_by_feed[feed])), feed_id=feed)
        for feed in videos_by_feed
    ]
    communities_df = feeds.find_feed_communities(
        make_df(spark, schemas.BRONZE_RESPONSE, responses)
    )
    return dict(rows(communities_df, "feed_id", "community_id"))


def test_videos_shared_by_all_feeds_do_not_merge_communities(spark, at_scale):
    videos_by_feed = {1: "abcde", 2: "abcd", 3: "bc", 4: "mnopq", 5: "nopz", 6: "y"}
    with_shared_videos = {
        feed: f"{videos}HITS" for feed, videos in videos_by_feed.items()
    }
    assert get_community_ids(spark, with_shared_videos) == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 4,
        6: 6,
    }


def test_groups_identical_feeds_despite_partial_overlap_with_broader_feeds(spark):
    videos_by_feed = {1: "abc", 2: "abc", 3: "aDEFG", 4: "bHIJK", 5: "cLMNO"}
    assert get_community_ids(spark, videos_by_feed) == {1: 2, 2: 2, 3: 3, 4: 4, 5: 5}
