"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from chartlake.cli import QUERIES
from chartlake.operators.batches import filter_batch, latest_batch
from chartlake.operators.joins import in_key_range
from chartlake.plans.silver import deduplicate_snapshots, parse_items
from chartlake.quality.values import find_invalid_values
from chartlake.sources import schemas
from chartlake.sources.datasets import load
from tests.builders import make_df, response
from tests.comparison import physical_plan

EXPECTED_SHUFFLES = {
    "top_videos": 0,
    "gold_top_channels": 1,
    "gold_trending_monthly": 1,
    "gold_category_stats": 1,
    "gold_daily_summary": 2,
    "capacity_alerts": 1,
    "capacity_forecast": 1,
    "rule_driven_alerts": 2,
    "video_daily_growth": 1,
    "chart_rank_moves": 2,
    "duration_band_engagement": 2,
    "approx_view_quantiles": 1,
}

# These queries build a dense grid, compare rows with a total or compare rows with each other.
CROSS_JOIN_PRONE_QUERIES = [
    "category_share_trend",
    "channel_leaderboard",
    "daily_health_check",
    "delivery_deadline_report",
    "overlapping_runs",
    "quality_gates",
    "related_channels",
    "storage_by_layer",
    "trending_retention",
]


def scanned_fields(df):
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", physical_plan(df)))
        )
    )


def scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_shuffle_count(spark, sample_dir, name):
    plan = physical_plan(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == EXPECTED_SHUFFLES[name]
    assert "Python" not in plan


@pytest.mark.parametrize("name", CROSS_JOIN_PRONE_QUERIES)
def test_no_cartesian_or_nested_loop_joins(spark, sample_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop", physical_plan(QUERIES[name](spark, sample_dir))
    )


def test_scans_prune_unused_nested_fields(spark, sample_dir):
    bronze = load(spark, sample_dir, "bronze_responses")
    assert not scanned_fields(parse_items(bronze)) & {"description", "tags", "etag"}
    assert not scanned_fields(find_invalid_values(bronze)) & {
        "description",
        "title",
        "contentDetails",
    }
    tag_fields = {"items", "id", "snippet", "tags", "_batch_date"}
    assert scanned_fields(QUERIES["tag_trends"](spark, sample_dir)) == tag_fields


def test_snapshots_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    deduplicated = deduplicate_snapshots(
        parse_items(load(spark, sample_dir, "bronze_responses"))
    )
    assert "row_number(), 1, Partial" in physical_plan(deduplicated)


def test_metric_filter_is_pushed_down(spark, sample_dir):
    plan = physical_plan(QUERIES["capacity_alerts"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(metric,UsedCapacity\)", plan)


def test_batch_filter_prunes_partitions(spark, lake):
    table = lake.table("bronze", "responses", schemas.BRONZE_RESPONSE, ("_batch_date",))
    table.append(make_df(spark, table.schema, [response(1, [])]))
    plan = physical_plan(filter_batch(table.read_registered(), "2024-03-01"))
    assert re.search(r"PartitionFilters: .*= 2024-03-01", plan)


def test_key_range_and_latest_batch_filters_skip_files(spark, lake, configure):
    configure("spark.sql.adaptive.enabled", "false")
    table = lake.gold("sorted_ids")
    table.swap_in(spark.range(1_000, numPartitions=10))
    assert (
        scanned_rows(table.read().filter(in_key_range(spark.range(310, 320), ["id"])))
        == 100
    )
    assert scanned_rows(latest_batch(table.read(), "id")) == 100
