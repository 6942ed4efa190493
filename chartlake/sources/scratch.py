"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chartlake.errors import LakeError
from chartlake.session import session_setting
from chartlake.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise LakeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartlake-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, rather than at session end."""
    with files.staging_folder(spark, _scratch_prefix(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, it also gives the planner
    accurate size statistics and allows column pruning downstream.
    """
    return _write_and_read_back(df, _new_table_path(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate files.

    Each step's shuffle files are deleted once its output is written, and the scratch tables once
    the final result is written. Peak disk usage is that of the largest step, not of all steps.
    """
    path = _new_table_path(spark)
    with scratch_scope(spark), session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        return _write_and_read_back(build_df(), path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with aggregate metrics collected in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def _new_table_path(spark: SparkSession) -> str:
    folder = _scope_folder.get() or files.create_temp_folder(
        spark, _scratch_prefix(spark)
    )
    return f"{folder}/{uuid.uuid4().hex}"


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _scratch_prefix(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/chartlake-scratch-"
