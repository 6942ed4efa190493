"""End-to-end pipeline tests from raw files to gold, with hand-computed expected values."""

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from chartlake import cli
from chartlake.errors import InvalidBatchDateError, DataQualityError
from chartlake.plans import daily, gold, reporting, silver
from chartlake.quality.values import quarantine
from chartlake.sources import schemas
from tests.builders import list_data_files, make_df, item, land, response, snapshot
from tests.comparison import rows
from tests.stages import task_counts

ALPHA = {"channelTitle": " Alpha ", "categoryId": "10"}
BETA = {"channelId": "c2", "channelTitle": "Beta", "categoryId": "20"}
DECEMBER = {"publishedAt": "2023-12-31T00:00:00Z"}
CHARTS = {
    "2024-03-01": [
        item("v1", 1000, 50, 5, **ALPHA),
        item("v1", 900, 90, 4, **ALPHA),
        item("v2", 3, 1, **ALPHA, publishedAt="2024-02-29T23:59:59Z"),
        item("v3", 0, 2, 0, **BETA, **DECEMBER),
        item("v4", None, **BETA, publishedAt=None),
    ],
    "2024-03-02": [
        item("v1", 2000, 80, 9, channelTitle="Alpha HD", categoryId="10"),
        item("v3", 8, 2, 1, **BETA, **DECEMBER),
    ],
}
EXPECTED_GOLD = {
    "gold_top_channels": [
        ("c1", "Alpha", 2, 1003, 51, 501, 191.66665),
        ("c1", "Alpha HD", 1, 2000, 80, 2000, 40.0),
        ("c2", "Beta", 3, 8, 4, 2, 750.0),
    ],
    "gold_trending_monthly": [
        (2023, 12, "20", 2, 8, 1125.0, "2023-12"),
        (2024, 2, "10", 3, 3003, 141.1111, "2024-02"),
        (None, None, "20", 1, 0, 0.0, ""),
    ],
    "gold_category_stats": [
        ("10", 3, 1001.0, 131 / 3, 141.1111, 3003),
        ("20", 3, 8 / 3, 4 / 3, 750.0, 8),
    ],
    "gold_daily_summary": [
        ("2024-03-01", 4, 2, 1003, 595.833325),
        ("2024-03-02", 2, 2, 2008, 145.0),
    ],
}


@pytest.fixture
def raw(lake):
    for batch_date, items in CHARTS.items():
        land(lake.raw_zone(), batch_date, {"items": items})
    return lake.raw_zone()


def run(lake, batch_date, **options):
    raw_root = lake.raw_zone().root
    return daily.run_batch(
        lake.spark, raw_root, lake.root, batch_date, lake.database.name, **options
    )


def assert_gold_is_complete(lake):
    for name, expected in EXPECTED_GOLD.items():
        gold_df = lake.spark.table(f"{lake.database.name}.{name}").dropna(
            subset="_gold_updated_at"
        )
        assert rows(gold_df.drop("_gold_updated_at")) == [
            pytest.approx(row) for row in expected
        ]


def test_partial_run_rerun_and_next_batch_produce_expected_tables(lake, raw):
    assert list(run(lake, "2024-03-01", last_stage="silver").stages) == [
        "bronze",
        "silver",
    ]
    assert not lake.gold("gold_top_channels").exists()
    rerun = run(lake, "2024-03-01").stages
    next_run = run(lake, "2024-03-02").stages

    assert_gold_is_complete(lake)
    assert lake.bronze.read_registered().count() == 3
    assert rows(
        lake.silver.read_registered(), "video_id", *silver.COUNTS, "engagement_rate"
    ) == [
        ("v1", 1000, 50, 5, 50.0),
        ("v1", 2000, 80, 9, 40.0),
        ("v2", 3, 1, 0, 333.3333),
        ("v3", 0, 2, 0, 2000.0),
        ("v3", 8, 2, 1, 250.0),
        ("v4", 0, 0, 0, 0.0),
    ]
    assert (rerun["bronze"].appended_rows, rerun["silver"].items) == (1, 10)
    assert (rerun["silver"].merged.rows, rerun["silver"].merged.replaced_rows) == (4, 4)
    assert not rerun["silver"].merged.partitions
    assert (
        next_run["silver"].merged.rows,
        next_run["silver"].merged.replaced_rows,
    ) == (2, 0)
    assert next_run["gold"] == {
        name: len(expected) for name, expected in EXPECTED_GOLD.items()
    }
    assert (next_run["bronze"].stored_rows, next_run["silver"].stored_rows) == (3, 6)
    assert next_run["maintenance"].verified_rows == dict.fromkeys(EXPECTED_GOLD, 0) | {
        "silver_videos": 2
    }


def test_missing_item_id_fails_run_without_modifying_silver(lake, raw):
    run(lake, "2024-03-01", last_stage="silver")
    rows_before = rows(lake.silver.read())
    land(raw, "2024-03-02", {"items": [item(None), None]})
    with pytest.raises(daily.StageFailed, match="2 items lack an id") as exc_info:
        run(lake, "2024-03-02")
    assert exc_info.value.stage == "silver"
    assert exc_info.value.report.stages["bronze"].appended_rows == 2
    assert rows(lake.silver.read()) == rows_before
    assert not lake.gold("gold_top_channels").exists()


def test_empty_files_fail_run_only_when_lake_has_no_history(spark, lake):
    land(lake.raw_zone(), "2024-03-02", "")
    with pytest.raises(daily.StageFailed, match="bronze_not_empty"):
        run(lake, "2024-03-02")
    silver.overwrite_snapshots(lake, make_df(spark, schemas.SNAPSHOT, [snapshot("v1")]))
    assert (
        run(lake, "2024-03-02", last_stage="gold").stages["gold"]["gold_daily_summary"]
        == 1
    )


def test_rejects_invalid_batch_date_before_any_stage(lake, raw):
    with pytest.raises(InvalidBatchDateError):
        run(lake, "2024-3-1")
    assert not lake.bronze.exists()


def test_backfill_continues_past_failed_dates(lake, raw):
    land(raw, "2024-03-03", {"items": [item("v9"), item(None)]})
    land(raw, "2024-03-04", "")
    land(raw, "latest", {"items": [item("v9")]})
    result_df = daily.backfill(lake, raw)
    assert rows(
        result_df, "batch_date", "status", "bronze_rows", "videos_processed"
    ) == [
        ("2024-03-01", "loaded", 1, 4),
        ("2024-03-02", "loaded", 1, 2),
        ("2024-03-03", "null_ids", 1, None),
        ("2024-03-04", "loaded", 0, None),
        ("latest", "bad_date", 0, None),
    ]
    assert_gold_is_complete(lake)


def test_catch_up_loads_only_dates_incomplete_in_silver(spark, lake, raw):
    run(lake, "2024-03-01", last_stage="silver")
    silver.upsert_snapshots(
        lake, make_df(spark, schemas.SNAPSHOT, [snapshot("v1", "2024-03-02")])
    )
    land(raw, "2024-02-29", {"items": [item("v9"), item(None)]}, "made-up corrupt file")
    land(raw, "2024-03-03", {"items": [item(None)]})
    assert rows(daily.catch_up(lake, raw)) == [
        ("2024-02-29", "null_ids", 2, 0, 0, 3, 5),
        ("2024-03-01", "complete", 0, 0, 0, 3, 5),
        ("2024-03-02", "loaded", 1, 1, 1, 4, 6),
        ("2024-03-03", "complete", 0, 0, 0, 4, 6),
    ]
    assert_gold_is_complete(lake)


def test_catch_up_reads_many_small_files_in_few_tasks(spark, lake):
    cores = max(spark.sparkContext.defaultParallelism, 8)
    for feed_id in range(cores):
        responses = [{"items": [item(f"{feed_id}-{i}")]} for i in range(70)]
        land(lake.raw_zone(), f"2024-03-01/{feed_id}", *responses)
    with task_counts(spark) as tasks_per_stage:
        actual = rows(daily.catch_up(lake, lake.raw_zone()))
    n_files = cores * 70
    assert actual == [("2024-03-01", "loaded", n_files, n_files, 0, n_files, n_files)]
    assert max(tasks_per_stage) <= cores


def test_catch_up_rewrites_only_files_for_loaded_dates(spark, lake, monkeypatch):
    monkeypatch.setattr(silver, "ROWS_PER_LOADED_FILE", 5)
    batch_dates = [f"2024-03-0{day}" for day in range(1, 9)]
    history = [snapshot(f"v{i}", day) for i in range(5) for day in batch_dates]
    silver.overwrite_snapshots(lake, make_df(spark, schemas.SNAPSHOT, history))
    files_before = list_data_files(lake.silver)
    land(lake.raw_zone(), "2024-03-07", {"items": [item("v0", 9), item("v5", 9)]})

    assert rows(daily.catch_up(lake, lake.raw_zone())) == [
        ("2024-03-07", "loaded", 1, 1, 1, 1, 41)
    ]
    unchanged_files = files_before & list_data_files(lake.silver)
    assert sum(pq.read_metadata(path).num_rows for path in unchanged_files) == 35
    expected_views = {(row["video_id"], row["_batch_date"]): 1 for row in history}
    expected_views |= {("v0", "2024-03-07"): 9, ("v5", "2024-03-07"): 9}
    actual = rows(lake.silver.read_registered(), *silver.KEY, "view_count")
    assert actual == [(*key, expected_views[key]) for key in sorted(expected_views)]


def test_reports_null_ids_written_by_upsert(spark, lake, capsys):
    updates = [
        snapshot(""),
        snapshot(None),
        snapshot(None, views=2),
        snapshot("a", "2024-03-02"),
    ]
    silver.upsert_snapshots(lake, make_df(spark, schemas.SNAPSHOT, updates))
    assert rows(silver.check_stored_ids(lake.silver.read())) == [
        ("2024-03-01", 2, 1, False),
        ("2024-03-02", 1, 0, True),
        (None, 3, 1, False),
    ]
    with pytest.raises(DataQualityError, match="1 rows without a video id"):
        silver.check_stored_ids(lake.silver.read(), strict=True)
    assert (
        cli.main(
            ["status", "--lake", lake.root, "--database", lake.database.name], spark
        )
        == 0
    )
    assert "|2024-03-01|2|1|false|" in capsys.readouterr().out.replace(" ", "")


def test_facts_reference_channel_title_as_of_batch_date(spark, lake):
    titles = {"01": None, "02": "Old", "04": "New", "05": None}
    snapshots = [
        snapshot("a", f"2024-03-{day}", channel_title=title)
        for day, title in titles.items()
    ]
    snapshots += [
        snapshot("b", "2024-03-04", channel_title="new"),
        snapshot("c", channel_id=None),
    ]
    reporting.publish_model(lake, make_df(spark, schemas.SNAPSHOT, snapshots[:1]))
    counts = reporting.publish_model(lake, make_df(spark, schemas.SNAPSHOT, snapshots))
    assert counts == {
        "dim_video": 3,
        "dim_channel": 3,
        "dim_date": 5,
        "fact_snapshots": 6,
    }
    facts_df = reporting.read_model(lake)
    assert rows(facts_df, *silver.KEY, "channel_key", "title_then", "title_now") == [
        ("a", "2024-03-01", 0, None, None),
        ("a", "2024-03-02", 1, "Old", "New"),
        ("a", "2024-03-04", 2, "New", "New"),
        ("a", "2024-03-05", 2, "New", "New"),
        ("b", "2024-03-04", 2, "New", "New"),
        ("c", "2024-03-01", 0, None, None),
    ]
    dim_video = lake.gold("dim_video")
    dim_video.overwrite(dim_video.read().replace("a", "b"))
    assert rows(
        reporting.check_referential_integrity(lake).filter("NOT passed"), "observed"
    ) == [(5,)]


def test_backfill_writes_nothing_when_raw_zone_is_missing(lake):
    with pytest.raises(DataQualityError, match="no raw zone"):
        daily.backfill(lake, lake.raw_zone())
    assert not lake.bronze.exists()


TIED_DUPLICATES = [
    item("v", 9, 9, 9),
    item("v", 10, 1, 9),
    item("v", 10, 2, 3, channelId=None),
    item("v", 10, 2, 3, channelId="c2", publishedAt="2020-01-01T00:00:00Z"),
    item("v", 10, 2, 3, title="a"),
    item("v", 10, 2, 3, title=" B"),
]


@given(copies=st.permutations(TIED_DUPLICATES))
def test_deduplication_is_independent_of_input_order(spark, copies):
    candidates_df = silver.parse_items(
        make_df(spark, schemas.BRONZE_RESPONSE, [response(1, copies)])
    )
    assert rows(
        silver.deduplicate_snapshots(candidates_df), "channel_id", "video_title"
    ) == [("c1", "B")]


def test_strict_modes_raise_on_invalid_count(spark, lake):
    bronze_df = make_df(
        spark, schemas.BRONZE_RESPONSE, [response(1, [item("v", "n/a")])]
    )
    with pytest.raises(PySparkException, match="'n/a' is not a valid"):
        silver.refine_silver(lake, bronze_df, strict=True)
    assert lake.silver.read().isEmpty()
    with pytest.raises(DataQualityError, match="1 faulty values"):
        quarantine(lake, bronze_df, strict=True)


def test_corrected_batch_is_removed_from_quarantine(spark, lake):
    invalid_responses = [
        response(1, [item("v", "1.5")]),
        response(2, [item("v", "2e4")], "2024-03-02"),
    ]
    quarantine(lake, make_df(spark, schemas.BRONZE_RESPONSE, invalid_responses))
    table = quarantine(
        lake, make_df(spark, schemas.BRONZE_RESPONSE, [response(1, [item("v", 2)])])
    )
    assert rows(table.read_registered(), "_batch_date", "raw_value") == [
        ("2024-03-02", "2e4")
    ]


def test_incremental_refresh_recomputes_only_changed_channels(spark, lake):
    def make_silver_df(**channel_by_video):
        snapshots = [
            snapshot(video_id, channel_id=channel_id)
            for video_id, channel_id in channel_by_video.items()
        ]
        return silver.add_silver_columns(make_df(spark, schemas.SNAPSHOT, snapshots))

    def get_update_timestamps():
        return dict(
            rows(
                lake.gold("gold_top_channels").read(), "channel_id", "_gold_updated_at"
            )
        )

    gold.publish_gold(lake, make_silver_df(a="quiet", b=None))
    before = get_update_timestamps()
    changed_df = make_silver_df(b=None).union(make_silver_df(b="new"))
    gold.refresh_channel_stats(lake, make_silver_df(a="quiet", b="new"), changed_df)
    after = get_update_timestamps()
    assert set(after) == {"quiet", "new"}
    assert after["new"] > after["quiet"] == before["quiet"]


def test_cli_builds_and_inspects_lake(spark, lake, raw, capsys):
    lake_args = ["--lake", lake.root, "--database", lake.database.name]
    assert (
        cli.main(["run", "--raw", raw.root, *lake_args, "--date", "2024-03-09"], spark)
        == 1
    )
    assert cli.main(["follow", "--raw", raw.root, *lake_args], spark) == 0
    for command in ("publish", "maintain", "status"):
        assert cli.main([command, *lake_args], spark) == 0
    assert_gold_is_complete(lake)
    assert "|gold_channels|3|" in capsys.readouterr().out.replace(" ", "")

    statement = "SELECT max(_batch_date), count(*) FROM unknown_so_far.bronze_raw"
    assert cli.main(["sql", *lake_args[:-1], "unknown_so_far", statement], spark) == 0
    assert "|2024-03-02|2|" in capsys.readouterr().out.replace(" ", "")


def test_cli_runs_named_query(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "top_videos", "--data", sample_dir, "--output", output_path],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 10


def test_cli_accepts_options_only_for_queries_that_support_them(
    spark, sample_dir, tmp_path
):
    output_path = str(tmp_path / "result")
    options = ["--data", sample_dir, "--output", output_path, "--as-of", "2000-01-01"]
    assert cli.main(["query", "top_videos", *options], spark) == 1
    assert cli.main(["query", "expired_files", *options], spark) == 0
    assert spark.read.parquet(output_path).isEmpty()
