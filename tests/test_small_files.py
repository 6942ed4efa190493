"""Tests for a raw zone with many small files. All files, including corrupt ones, are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartlake.sources import schemas
from chartlake.sources.raw_zone import RawZone
from tests.builders import make_df, item, land, response
from tests.comparison import physical_plan, rows

DAY = "2024-03-01"
ETAG_SCHEMA = "etag STRING, _batch_date STRING"


def read_file_contents(root, pattern="*"):
    file_paths = [path for path in root.rglob(pattern) if path.is_file()]
    return sorted((path.parent.name, path.read_bytes()) for path in file_paths)


def test_land_matches_spark_json_writer_without_extra_files(spark, tmp_path):
    records = [
        response(1, [item("a", title=' "ü"\n'), None]),
        response(2, None, "2024-03-02"),
    ]
    records += [response(3, [], _batch_date=None), records[0]]
    responses_df = make_df(spark, schemas.BRONZE_RESPONSE, records).withColumn(
        "a.b", F.lit(1)
    )
    RawZone(spark, str(tmp_path / "raw zone")).land(responses_df)
    writer = responses_df.write.partitionBy("_batch_date").option(
        "maxRecordsPerFile", 1
    )
    writer.json(str(tmp_path / "plain"))
    assert read_file_contents(tmp_path / "raw zone") == read_file_contents(
        tmp_path / "plain", "*.json"
    )


def test_land_overwrites_date_partition_only_on_success(spark, tmp_path):
    raw_zone = RawZone(spark, str(tmp_path / "raw"))
    raw_zone.land(make_df(spark, ETAG_SCHEMA, [("old", DAY)]))
    contents_before = read_file_contents(tmp_path / "raw")
    with pytest.raises(PySparkException, match="too long"):
        raw_zone.land(make_df(spark, ETAG_SCHEMA, [("new", DAY), ("new", "x" * 300)]))
    assert (
        read_file_contents(tmp_path / "raw" / f"_batch_date={DAY}") == contents_before
    )
    raw_zone.land(make_df(spark, ETAG_SCHEMA, [("new", DAY)]))
    assert rows(raw_zone.read([DAY]), "etag") == [("new",)]
    assert read_file_contents(tmp_path / "raw.retired") == contents_before


def test_mounted_reader_matches_spark_reader(spark, tmp_path, monkeypatch):
    raw_zone = RawZone(spark, str(tmp_path))
    for folder in ("", "a b%41#?+é\xa0", "_feed=7", "_temporary", ".hidden"):
        land(raw_zone, f"{DAY}/{folder}", {"etag": folder}, "", "\ufeff{}\r\n")
    for filename in ("_SUCCESS", ".0.json.swp", "9.json._COPYING_", "bytes.txt"):
        (tmp_path / DAY / filename).write_bytes(b"no \xff JSON")
    mounted_df = raw_zone.read([DAY])
    monkeypatch.setattr(
        "chartlake.sources.mounted.local_path", lambda spark, path: None
    )
    native_df = raw_zone.read([DAY])
    assert "Scan text" in physical_plan(native_df) and "Scan text" not in physical_plan(
        mounted_df
    )
    columns = [
        "_source_file",
        "_landed_at",
        "_batch_date",
        "etag",
        F.hex("_corrupt_record"),
    ]
    actual = rows(mounted_df.select(columns))
    assert len(actual) == 7 and actual == rows(native_df.select(columns))


def test_read_decompresses_gzip_files(spark, tmp_path):
    raw_zone = RawZone(spark, str(tmp_path))
    land(raw_zone, DAY, {"etag": "plain"})
    (tmp_path / DAY / "1.json.gz").write_bytes(gzip.compress(b'{"etag": "packed"}'))
    assert rows(raw_zone.read([DAY]), "etag") == [("packed",), ("plain",)]


def test_read_returns_no_records_for_empty_folder(spark, tmp_path):
    (tmp_path / DAY).mkdir()
    assert RawZone(spark, str(tmp_path)).read([DAY]).isEmpty()
