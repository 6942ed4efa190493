"""Context managers that capture Spark stage metrics in tests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkStageInfo
from pyspark.sql import SparkSession


@contextmanager
def task_counts(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, populated on exit with the task count of each stage run in the block."""
    counts = []
    with _capture_stages(spark) as stages:
        yield counts
    counts += [stage.numTasks for stage in stages]


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, populated on exit with the number of rows each stage read from files."""
    counts = []
    with _capture_stages(spark) as stages:
        yield counts
    status_store = spark.sparkContext._jsc.sc().statusStore()
    counts += [
        status_store.lastStageAttempt(stage.stageId).inputRecords() for stage in stages
    ]


@contextmanager
def _capture_stages(spark: SparkSession) -> Iterator[list[SparkStageInfo]]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    executed_stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield executed_stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    executed_stages += [stage for stage in stages if stage and stage.numCompletedTasks]
