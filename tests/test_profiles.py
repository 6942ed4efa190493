"""Tests that profiling memory usage does not grow with input size. All data is synthetic."""

import json

from chartlake.quality import profiles
from tests.builders import make_df
from tests.comparison import rows
from tests.stages import task_counts

FIRST_DAY = "2024-03-01"


def test_schema_drift_detection_uses_small_arrow_batches(spark, monkeypatch, configure):
    def check_batch_size(batches):
        for batch in batches:
            if batch.nbytes > 3_000_000:
                raise MemoryError(batch.nbytes)
            yield batch

    count = profiles._count_json_values
    monkeypatch.setattr(
        profiles,
        "_count_json_values",
        lambda df: count(df.mapInArrow(check_batch_size, df.schema)),
    )
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    bodies = [(FIRST_DAY, json.dumps({"etag": "x" * 40_000}))] * 300
    landed = make_df(spark, "batch_date STRING, body STRING", bodies).coalesce(1)
    assert rows(profiles.detect_schema_drift(landed)) == [
        (FIRST_DAY, "etag", "string", 300, True)
    ]
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "64m"


def test_profiling_task_count_scales_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(profiles, "CELLS_PER_TASK", 20)
    num_tasks = spark.sparkContext.defaultParallelism + 9
    num_rows = num_tasks * 10
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    records = [(FIRST_DAY, row_id, "hd") for row_id in range(num_rows)]
    df = make_df(spark, "_batch_date STRING, id INT, kind STRING", records).coalesce(1)
    with task_counts(spark) as counts:
        actual = rows(profiles.profile_columns(df, ["id", "kind"]))
    assert actual == [
        (FIRST_DAY, "id", num_rows, 0, num_rows, 1, 0.0, None),
        (FIRST_DAY, "kind", num_rows, 0, 1, num_rows, 0.0, None),
    ]
    assert counts.count(num_tasks) >= 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
