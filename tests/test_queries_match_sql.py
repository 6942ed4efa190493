"""Tests that compare every query expressible in SQL with its DuckDB reference result."""

import importlib.util
import json

import pytest

from chartlake.cli import QUERIES
from tests.awkward_dataset import write_edge_case_dataset
from tests.builders import item, response, snapshot, utc, write_dataset
from tests.comparison import assert_matches_sql


def _get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module):
        return getattr(importlib.import_module(module), name.upper(), None)


SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}

# Queries that take a different code path for large lookup tables, hot keys or large groups.
SIZE_DEPENDENT = [
    "activity_reliability",
    "channel_alias_groups",
    "channel_influence",
    "channel_leaderboard",
    "engagement_outliers",
    "overlapping_runs",
    "publish_slot_performance",
    "refresh_gold_incrementally",
    "related_channels",
    "rerun_chains",
    "rule_driven_alerts",
    "stream_late_points",
    "time_to_trend",
]


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_realistic_data(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), SQL[name], sample_dir)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), SQL[name], awkward_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_on_large_data_code_paths(spark, awkward_dir, at_scale, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), SQL[name], awkward_dir)


@pytest.mark.parametrize(
    "name", ["merge_silver_batch", "run_daily_batch", "rerun_after_stop"]
)
def test_matches_sql_when_latest_batch_fails_null_id_check(spark, tmp_path, name):
    items = [item("a", 99), item(None)]
    landed_file = {
        "file_id": 1,
        "batch_date": "2024-03-01",
        "body": json.dumps({"items": items}),
    }
    data_dir = write_dataset(
        tmp_path,
        landed_files=[landed_file],
        bronze_responses=[response(1, items)],
        video_snapshots=[snapshot("a")],
    )
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)


@pytest.mark.parametrize(
    "name", ["gold_top_channels", "upsert_snapshots", "snapshot_change_log"]
)
def test_matches_sql_on_extreme_counts_and_timestamps(spark, tmp_path, name):
    stored = snapshot("a", views=2**53 + 1, published_at=utc("1582-10-10"))
    corrected = snapshot("a", views=-5, published_at=utc("9999-12-31 23:59:59"))
    data_dir = write_dataset(
        tmp_path, video_snapshots=[stored], snapshot_updates=[corrected]
    )
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)
