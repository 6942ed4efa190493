"""Tests for table writes, merges, catalog registration and recovery from failed writes."""

import shutil
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlake.errors import LakeError
from chartlake.sources import files
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    get_shared_folder,
)
from chartlake.sources.tables import Table
from tests.builders import list_data_files, make_df, local_path
from tests.comparison import rows

SCHEMA = "k STRING, v INT, year INT, month INT"
STORED = [
    ("a", 1, 2023, 12),
    ("b", 1, 2024, 1),
    ("c", 1, 2024, 1),
    ("d", 1, None, None),
]


@pytest.fixture
def table(spark, lake):
    seeded_table = lake.table("silver", "things", SCHEMA, ("year", "month"))
    seeded_table.merge(make_df(spark, SCHEMA, STORED), ["k"])
    return seeded_table


def merge(table, *source_rows):
    return table.merge(make_df(table.spark, SCHEMA, list(source_rows)), ["k"])


def fail_staged_file_moves(monkeypatch):
    original_move = files.move

    def failing_move(spark, source, target):
        if ".staging-" in source:
            raise OSError("made-up failure")
        original_move(spark, source, target)

    monkeypatch.setattr(files, "move", failing_move)


def test_merge_rewrites_only_partitions_with_updated_rows(table):
    files_before = list_data_files(table)
    result = merge(table, ("b", 0, 2024, 1), ("e", 5, 2023, 12))
    assert (result.rows, result.replaced_rows) == (2, 1)
    assert result.partitions == {(2024, 1), (2023, 12)}
    assert {path.parent.name for path in files_before - list_data_files(table)} == {
        "month=1"
    }
    assert rows(table.read_registered(), "k", "v") == list(
        zip("abcde", [1, 0, 1, 1, 5])
    )


def test_merge_of_new_and_unchanged_rows_preserves_existing_files(table):
    files_before = list_data_files(table)
    result = merge(table, *STORED, ("e", 5, 2024, 1))
    assert (result.rows, result.replaced_rows, result.partitions) == (5, 4, {(2024, 1)})
    assert files_before < list_data_files(table)
    assert rows(table.read_registered()) == [*STORED, ("e", 5, 2024, 1)]


def test_merge_rewrites_only_file_containing_updated_row(table):
    files_before = list_data_files(table)
    merge(table, ("e", 5, 2024, 1), ("f", 5, 2024, 1))
    [affected_file] = list_data_files(table) - files_before
    merge(table, ("b", 1, 2024, 1), ("e", 6, 2024, 1))
    assert files_before < list_data_files(table) and not affected_file.exists()
    assert rows(table.read_registered()) == [
        *STORED,
        ("e", 6, 2024, 1),
        ("f", 5, 2024, 1),
    ]


def test_append_registers_only_written_partitions(spark, table):
    table.with_schema(SCHEMA).append(
        make_df(spark, SCHEMA, [("unannounced", 1, 1999, 1)])
    )
    table.append(make_df(spark, SCHEMA, [("e", 1, 2025, None)]))
    assert rows(table.read_registered()) == [*STORED, ("e", 1, 2025, None)]
    table.register()
    assert table.read_registered().count() == 6


def test_repeated_merge_skips_write_but_registers_table(spark, lake, table):
    source_rows = [("a", 2, 2024, 2), ("b", 0, 2024, 1), ("e", 5, 2024, 1)]
    merge(table, *source_rows)
    files_before = list_data_files(table)
    empty_catalog_lake = Lake(spark, lake.root, f"{lake.database.name}_anew")
    reopened_table = empty_catalog_lake.table(
        "silver", table.name, SCHEMA, table.partition_by
    )
    assert merge(reopened_table, *source_rows).partitions == set()
    assert list_data_files(table) == files_before
    assert reopened_table.read_registered().count() == 5


def test_overwrite_partitions_keeps_rewritten_stale_partition_despite_type_mismatch(
    spark, table
):
    replacement_df = make_df(spark, SCHEMA, [("z", 1, 2024, 1)])
    table.overwrite_partitions(replacement_df, stale=[("2024", "1"), ("2023", "12")])
    assert rows(table.read_registered(), "k") == [("d",), ("z",)]


def test_merge_detects_change_when_value_and_null_swap_columns(spark, lake):
    table = lake.table("silver", "pairs", "k INT, x STRING, y STRING")
    for row in [(1, "text", None), (1, None, "text")]:
        table.merge(make_df(spark, table.schema, [row]), ["k"])
        assert rows(table.read()) == [row]


def test_merge_drops_partitions_emptied_by_moved_rows(spark, table):
    merge(table, ("a", 2, 2024, 2), ("d", 2, 2024, 1))
    expected = [("a", 2, 2024, 2), *STORED[1:3], ("d", 2, 2024, 1)]
    assert rows(table.read()) == rows(table.read_registered()) == expected
    partitions_df = spark.sql(f"SHOW PARTITIONS {table.database.full_name(table.name)}")
    assert rows(partitions_df) == [("year=2024/month=1",), ("year=2024/month=2",)]


def test_interrupted_merge_leaves_table_unchanged_and_succeeds_on_retry(
    table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_staged_file_moves(patch)
        merge(table, ("a", 2, 2024, 2))
    assert rows(table.read()) == STORED
    merge(table, ("a", 2, 2024, 2))
    assert rows(table.read()) == [("a", 2, 2024, 2), *STORED[1:]]


def test_partition_rewrite_preserves_existing_null_key_rows(table):
    merge(table, (None, 7, 2024, 1))
    merge(table, (None, 8, 2024, 1), ("b", 9, 2024, 1))
    assert rows(table.read([(2024, 1)]), "k", "v") == [
        ("b", 9),
        ("c", 1),
        (None, 7),
        (None, 8),
    ]


VALUES = st.tuples(st.integers(0, 1), st.just(2024), st.sampled_from([1, 2, None]))
BATCHES = st.dictionaries(st.sampled_from("abcde"), VALUES)


@given(batches=st.lists(BATCHES, min_size=3, max_size=3))
def test_merge_sequence_matches_dict_update_semantics(spark, batches):
    table = Lake.fresh(spark).table("silver", "things", SCHEMA, ("year", "month"))
    expected = {}
    for batch in batches:
        merge(table, *[(key, *values) for key, values in batch.items()])
        expected |= batch
    assert rows(table.read_registered()) == [
        (key, *expected[key]) for key in sorted(expected)
    ]


def test_merge_deletes_rows_failing_keep_condition(spark, table):
    source_df = make_df(
        spark, SCHEMA, [("a", 0, 2023, 12), ("b", 9, 2024, 1), ("z", 0, 2024, 1)]
    )
    table.merge(source_df, ["k"], keep=F.col("v") > 0)
    assert rows(table.read(), "k", "v") == [("b", 9), ("c", 1), ("d", 1)]


def test_merge_upserts_into_unpartitioned_table(lake):
    table = lake.table("gold", "flat", SCHEMA)
    merge(table, *STORED)
    merge(table, ("a", 2, 0, 0), ("e", 2, 0, 0))
    merge(table, ("f", 3, 0, 0))
    assert rows(table.read_registered(), "k", "v") == list(
        zip("abcdef", [2, 1, 1, 1, 2, 3])
    )


def test_append_does_not_commit_orphaned_task_output(spark, table):
    orphan_dir = (
        local_path(table.path) / "_temporary/0/task_1_0001_m_000000/year=2024/month=1"
    )
    data_file = min(list_data_files(table))
    orphan_dir.mkdir(parents=True)
    shutil.copy(data_file, orphan_dir / "orphan.parquet")
    table.append(make_df(spark, SCHEMA, [("e", 1, 2024, 1)]))
    assert rows(table.read(), "k") == [(key,) for key in "abcde"]


@pytest.mark.parametrize(
    "write", [Table.overwrite, Table.overwrite_partitions, Table.append]
)
def test_failed_write_leaves_table_unchanged(table, write):
    files_before = list_data_files(table)
    failing_df = table.read().withColumn(
        "v", F.raise_error("made-up failure").cast("int")
    )
    with pytest.raises(Exception, match="made-up failure"):
        write(table, failing_df)
    assert list_data_files(table) == files_before
    assert [path.name for path in local_path(table.path).parent.iterdir()] == ["things"]


def test_failed_folder_swap_restores_original_files(table, monkeypatch):
    fail_staged_file_moves(monkeypatch)
    with pytest.raises(OSError):
        table.overwrite(table.read().limit(1))
    assert rows(table.read()) == STORED


def test_overwrite_retains_old_files_and_inventory_marks_them_not_live(lake, table):
    table.overwrite(table.read().filter("k = 'a'"))
    assert rows(table.read_registered()) == STORED[:1]
    file_counts_df = lake.inventory().groupBy("layer", "table_name", "is_live").count()
    assert rows(file_counts_df) == [
        ("silver", "things", False, 3),
        ("silver", "things", True, 1),
    ]


def test_register_is_idempotent_and_rejects_conflicting_location(spark, lake, table):
    table.register()
    assert rows(table.read_registered()) == STORED
    other_lake = Lake(spark, f"{lake.root}-other", lake.database.name)
    with pytest.raises(LakeError, match="not an external table over"):
        other_lake.table("silver", "things", SCHEMA).register()


def test_lake_root_supports_special_characters(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "Ann's lake (é)"), "oddly_placed")
    table = lake.table("silver", "things", SCHEMA, ("year", "month"))
    merge(table, *STORED)
    merge(table, ("a", 2, 2024, 1))
    assert rows(table.read_registered()) == [("a", 2, 2024, 1), *STORED[1:]]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        [data_file] = map(
            local_path, materialize(spark.range(3).coalesce(1)).inputFiles()
        )
        assert data_file.exists() and data_file.is_relative_to(
            local_path(get_shared_folder(spark))
        )
    assert not data_file.exists()


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].groupBy().count()

    assert rows(materialize_with_cleanup(spark, compute)) == [(3,)]
    assert not any(
        local_path(path).exists() for path in intermediate_dfs[0].inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
