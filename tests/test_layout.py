"""Tests that compaction and clustering change the file layout while preserving rows."""

import math
import operator
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from chartlake.errors import DataIntegrityError
from chartlake.operators.batches import repartition_by_batch
from chartlake.operators.fingerprints import Fingerprint
from chartlake.operators.zorder import ZCurve
from chartlake.plans import silver
from chartlake.plans.gold import publish_gold
from chartlake.plans.maintenance import (
    CLUSTER_COLUMNS,
    cluster_silver,
    maintain_layout,
    silver_curve,
)
from chartlake.sources import schemas
from chartlake.sources.tables import Table
from chartlake.storage import layout, queries
from chartlake.storage.inventory import expired_files
from chartlake.storage.skipping import count_files_per_lookup
from tests.awkward_dataset import write_edge_case_dataset
from tests.builders import list_data_files, make_df, snapshot
from tests.comparison import assert_matches_sql, rows, run_sql, sorted_rows
from tests.stages import rows_read


@pytest.fixture
def fragmented(spark, lake):
    """Create a skewed table of 3,000 rows with ten files per partition."""
    df = spark.range(3_000, numPartitions=10).select(
        F.md5(F.col("id").cast("string")).alias("x"),
        F.when(F.col("id") % 9 > 0, F.col("id") % 97).alias("y"),
        F.when(F.col("id") % 30 > 0, 1).alias("part"),
    )
    table = lake.table("silver", "fragmented", df.schema, ("part",))
    table.swap_in(df)
    return table


def assert_buckets_follow_ranks(pairs):
    """Assert buckets follow value order (nulls first) and are within four of the exact bucket."""
    ordered = sorted(((value is not None, value), bucket) for value, bucket in pairs)
    values = [value for value, _ in ordered]
    assert len(set(ordered)) == len(set(values))
    assert all(low <= high for (_, low), (_, high) in pairwise(ordered))
    for value, bucket in set(ordered):
        min_rank, max_rank = (
            fn(values, value) / len(values) for fn in (bisect_left, bisect_right)
        )
        assert (
            max(math.floor(256 * min_rank) - 4, 0)
            <= bucket
            <= min(256 * max_rank + 4, 255)
        )


def test_compaction_scales_file_count_with_partition_size(fragmented):
    before = rows(fragmented.read())
    assert layout.compact(fragmented, rows_per_file=1_000) == 3_000
    assert rows(fragmented.read_registered()) == before
    sizes = fragmented.read_with_files().groupBy("part", "_file").count().collect()
    file_counts = Counter(size.part for size in sizes)
    assert file_counts[None] == 1 and 3 <= file_counts[1] <= 6
    assert max(size["count"] for size in sizes) <= 1_000


def test_compaction_never_adds_files_to_unpartitioned_table(spark, lake):
    table = lake.gold("whole")
    table.swap_in(spark.range(100, numPartitions=2))
    layout.compact(table, rows_per_file=10)
    assert len(list_data_files(table)) == 2


@pytest.mark.parametrize("made", [[], [(None,), (1,), (1,)]])
def test_compaction_does_not_scan_single_file_unpartitioned_table(spark, lake, made):
    table = lake.gold("single")
    table.swap_in(make_df(spark, "n INT", made).coalesce(1))
    before = list_data_files(table)
    with rows_read(spark) as scans:
        assert layout.compact(table, rows_per_file=2) == 0
    assert not scans and list_data_files(table) == before


def test_rewrite_that_alters_values_is_not_committed(fragmented, monkeypatch):
    writer = Table._writer
    monkeypatch.setattr(
        Table, "_writer", lambda table, df: writer(table, df.fillna(0, "y"))
    )
    before = list_data_files(fragmented)
    with pytest.raises(DataIntegrityError):
        layout.compact(fragmented)
    assert list_data_files(fragmented) == before


def test_replaced_files_expire_only_after_retention_period(lake, fragmented):
    replaced_count = len(list_data_files(fragmented))
    layout.compact(fragmented)
    inventory = lake.inventory()
    expired_counts = [
        expired_files(
            inventory, inventory.filter("is_live"), datetime.now(UTC) + elapsed
        ).count()
        for elapsed in (timedelta(hours=167), timedelta(hours=169))
    ]
    assert expired_counts == [0, replaced_count]


def test_clustered_files_have_sorted_non_overlapping_z_ranges(fragmented):
    before = rows(fragmented.read())
    curve = ZCurve.fit(fragmented.read(), ["x", "y"])
    layout.cluster(fragmented, curve, rows_per_file=200)
    assert rows(fragmented.read()) == before

    stored = fragmented.read_with_files().withColumn(
        "row", F.col("_metadata.row_index")
    )
    by_file = defaultdict(list)
    for file, _, z_value in rows(
        curve.locate(stored.filter("part = 1")), "_file", "row", "z_value"
    ):
        by_file[file].append(z_value)
    z_values = [
        z_value for file_values in sorted(by_file.values()) for z_value in file_values
    ]
    assert len(by_file) > 10 and z_values == sorted(z_values)


def test_clustering_samples_only_split_partitions_and_counts_silver_once(spark, lake):
    records = [snapshot(f"v{n}", channel_id=f"c{n % 7}") for n in range(700)]
    records += [snapshot(None, channel_id=None, published_at=None)] * 300
    silver.overwrite_snapshots(lake, make_df(spark, schemas.SNAPSHOT, records))
    before = rows(lake.silver.read())
    curve = ZCurve.fit(lake.silver.read(), CLUSTER_COLUMNS)
    with rows_read(spark) as scans:
        assert cluster_silver(lake, rows_per_file=500) == 1_000
    # Four full scans are expected: file sizing, curve fitting, the rewrite and its verification.
    assert sorted(size for size in scans if size > 1) == [700] + [1_000] * 4
    assert rows(lake.silver.read()) == before and silver_curve(lake) == curve
    assert cluster_silver(lake) == 0


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_clustering_splits_hot_z_value_evenly_across_tasks(spark, lake, partition_by):
    df = spark.range(60_000).withColumns(
        {
            "x": F.when(F.col("id") % 3 == 0, F.col("id")),
            "part": F.when(F.col("id") % 5 == 0, F.col("id") % 7),
        }
    )
    table = lake.table("silver", "crowded", df.schema, partition_by)
    table.swap_in(df)
    assert layout.cluster(table, ZCurve.fit(df, ["x"]), rows_per_file=10_000) == 60_000
    task_id = F.regexp_extract("_file", r"clustered-(\d+)", 1)
    sizes = [
        size for _, size in table.read_with_files().groupBy(task_id).count().collect()
    ]
    assert len(sizes) == 6 and max(sizes) < 11_000


def test_valid_rewrite_is_committed_despite_double_counted_task(
    fragmented, monkeypatch
):
    overcounted = Fingerprint(3_300, 0)
    monkeypatch.setattr(
        layout, "observe_fingerprint", lambda df, _: (df, lambda: overcounted)
    )
    before = rows(fragmented.read())
    assert layout.compact(fragmented) == 3_000
    assert rows(fragmented.read()) == before


def test_clustering_that_drops_rows_in_shuffle_is_not_committed(
    fragmented, monkeypatch
):
    monkeypatch.setattr(layout, "_split_at", lambda df, *_: df.dropna(subset="y"))
    before = list_data_files(fragmented)
    with pytest.raises(DataIntegrityError):
        layout.cluster(fragmented, ZCurve.fit(fragmented.read(), ["x"]))
    assert list_data_files(fragmented) == before


def test_compaction_skips_already_compacted_partitions(spark, fragmented):
    layout.compact(fragmented)
    compacted_files = {
        path for path in list_data_files(fragmented) if path.parent.name == "part=1"
    }
    fragmented.append(make_df(spark, "x STRING, y BIGINT, part INT", [("", 0, None)]))
    assert layout.compact(fragmented) == 101
    assert (
        compacted_files < list_data_files(fragmented)
        and len(list_data_files(fragmented)) == 2
    )


def test_incremental_maintenance_clusters_only_new_rows(spark, lake):
    def make_snapshots(count, batch_date):
        records = [
            snapshot(f"v{n}", batch_date, channel_id=f"c{n % 7}") for n in range(count)
        ]
        return make_df(spark, schemas.SNAPSHOT, records)

    silver.overwrite_snapshots(lake, make_snapshots(1_000, "2024-03-01"))
    publish_gold(lake)
    gold_files = list_data_files(lake.gold("gold_top_channels"))
    maintain_layout(lake, rows_per_file=300)
    clustered_files = list_data_files(lake.silver)
    curve = silver_curve(lake)

    silver.upsert_snapshots(lake, make_snapshots(10, "2024-03-02"))
    assert maintain_layout(lake, rows_per_file=300).verified_rows["silver_videos"] == 10
    assert len(clustered_files) == 4 and clustered_files < list_data_files(lake.silver)
    assert all(
        path.name.startswith("clustered") for path in list_data_files(lake.silver)
    )
    assert silver_curve(lake) == curve
    assert list_data_files(lake.gold("gold_top_channels")) == gold_files

    assert maintain_layout(lake, full=True).verified_rows["silver_videos"] == 1_010
    assert len(list_data_files(lake.silver)) == 1 and silver_curve(lake) != curve


def test_repartition_by_batch_splits_large_batch_and_preserves_null_keys_and_duplicates(
    spark,
):
    schema = "part INT, _batch_date STRING, n INT"
    records = [(1, "2024-03-02", n) for n in range(900)]
    records += [
        (part, day, 0) for part in (None, 1, 2) for day in (None, "2024-03-03")
    ] * 2
    repartitioned = repartition_by_batch(make_df(spark, schema, records), ["part"], 250)
    assert Counter(rows(repartitioned)) == Counter(records)
    sizes = [
        size
        for _, size in repartitioned.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 4 and max(sizes) < 300
    assert repartition_by_batch(make_df(spark, schema, []), ["part"], 250).isEmpty()


def test_large_batch_is_written_by_multiple_tasks_with_one_date_per_file(spark, lake):
    day = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 20 + 1).cast("string")
    table = lake.gold("daily")
    table.swap_in(
        layout.repartition_by_batch_date(
            spark.range(3_000).withColumn("_batch_date", day), 200
        )
    )
    row_counts = (
        table.read_with_files().groupBy("_file", "_batch_date").count().collect()
    )
    assert len({row._file for row in row_counts}) == len(row_counts)
    files_per_date = Counter(row._batch_date for row in row_counts)
    assert files_per_date == {"0": 5} | {str(n + 1): 1 for n in range(20)}


def test_buckets_follow_ranks_when_curve_is_fitted_on_sample(spark):
    skewed = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 > 0, F.pow("id", 3))
    df = spark.range(400_000).select(skewed.alias("v"))
    assert_buckets_follow_ranks(rows(ZCurve.fit(df, ["v"]).locate(df), "v", "v_bucket"))


@pytest.mark.parametrize("awkward", [False, True])
def test_zorder_silver_reports_consistent_z_values(
    spark, sample_dir, tmp_path, awkward
):
    data_dir = write_edge_case_dataset(tmp_path) if awkward else sample_dir
    result = queries.zorder_silver(spark, data_dir)
    assert_matches_sql(
        result.select("video_id", "_batch_date", "channel_id", "published_date"),
        """SELECT video_id, _batch_date, channel_id, published_at::DATE AS published_date
        FROM video_snapshots""",
        data_dir,
    )
    bucket_columns = ["channel_bucket", "video_bucket", "date_bucket"]
    for column, bucket_column in zip(
        ["channel_id", "video_id", "published_date"], bucket_columns
    ):
        assert_buckets_follow_ranks(rows(result, column, bucket_column))
    for z_value, *buckets in rows(result, "z_value", *bucket_columns):
        bits = zip(*(f"{bucket:08b}" for bucket in buckets))
        assert z_value == int("".join(map("".join, bits)), 2)
    with_month = result.withColumn("month", F.trunc("published_date", "month"))
    for previous, current in pairwise(rows(with_month, "month", "file_no", "z_value")):
        assert previous[0] != current[0] or previous[2] <= current[2]


def test_silver_compaction_preserves_rows_in_one_file_per_partition(spark, sample_dir):
    result = queries.compact_small_files(spark, sample_dir)
    month_sql = "year(published_at)::INT published_year, month(published_at)::INT published_month"
    assert_matches_sql(
        result.drop("files_before"),
        f"""SELECT {month_sql}, count(*) AS row_count, count(DISTINCT video_id) AS video_count,
            sum(view_count)::BIGINT AS total_views, 1::BIGINT AS files_after
        FROM video_snapshots GROUP BY ALL""",
        sample_dir,
    )
    sql = f"SELECT {month_sql}, count(DISTINCT _batch_date) AS n FROM video_snapshots GROUP BY ALL"
    before = rows(result, "published_year", "published_month", "files_before")
    assert all(map(operator.ge, before, sorted_rows(run_sql(sql, sample_dir))))


def test_count_files_per_lookup_matches_brute_force(fragmented):
    layout.cluster(
        fragmented, ZCurve.fit(fragmented.read(), ["x", "y"]), rows_per_file=200
    )
    ranges = (
        fragmented.read_with_files()
        .groupBy("_file")
        .agg(F.min("x"), F.max("x"))
        .collect()
    )
    values = rows(fragmented.read(), "x")
    files_read = [
        sum(low <= value <= high for _, low, high in ranges) for (value,) in values
    ]
    row = count_files_per_lookup(fragmented, ["x"]).first()
    assert (row.files, row.lookups, row.max_files_read) == (
        len(ranges),
        3_000,
        max(files_read),
    )
    assert row.avg_files_read == pytest.approx(sum(files_read) / 3_000)


def test_clustering_improves_data_skipping_for_channel_and_video_lookups(
    spark, sample_dir
):
    report = queries.data_skipping_report(
        spark, sample_dir, rows_per_file=160
    ).collect()
    files_read = {(row.layout, row.lookup_column): row.avg_files_read for row in report}
    assert len(files_read) == 6
    for column in ("channel_id", "video_id"):
        assert files_read["clustered", column] < 0.7 * files_read["load_order", column]
