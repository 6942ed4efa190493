"""Replay historical data through a streaming job to backfill its tables or test a change."""

import math
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.times import utc_date
from chartlake.operators.batches import collect_distinct_dates
from chartlake.sources.lake import Lake
from chartlake.sources.tables import Table
from chartlake.streaming.sinks import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay(
    job_factory: Callable[..., StreamJob],
    lake: Lake,
    *sources: tuple[DataFrame, str],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Run ``job_factory(lake, *streams)`` over (DataFrame, arrival time column) pairs.

    Each source is split into ``num_batches`` batches of similar size.
    """
    batches_by_source = [
        split_by_arrival(df, arrival_column, num_batches)
        for df, arrival_column in sources
    ]
    return replay_batches(job_factory, lake, list(zip(*batches_by_source)))


def replay_batches(
    job_factory: Callable[..., StreamJob],
    lake: Lake,
    batches: Sequence[Sequence[DataFrame]],
) -> DataFrame:
    """Replay batches in order through file sources. Each batch has one DataFrame per input stream.

    The job is stopped and recreated between batches, so all of its state must be recovered from
    its checkpoint and tables.
    """
    input_tables = [
        Table(lake.spark, f"{lake.root}/_inbox/{index}", df.schema)
        for index, df in enumerate(batches[0])
    ]
    for batch in batches:
        for table, batch_df in zip(input_tables, batch):
            batch_df.write.mode("append").parquet(table.path)
        job = job_factory(lake, *[table.read_stream() for table in input_tables])
        job.catch_up()
    return job.result()


def split_by_day(df: DataFrame, arrival_column: str) -> list[DataFrame]:
    """Return one DataFrame per UTC arrival date, in order, using filters that support pushdown."""
    day_starts = [
        datetime.combine(day, time(), UTC)
        for day in collect_distinct_dates(df, utc_date(arrival_column))
    ]
    arrival_time = F.col(arrival_column)
    return [
        df.filter((arrival_time >= start) & (arrival_time < start + timedelta(1)))
        for start in day_starts
    ]


def split_by_arrival(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive batches of similar size, keeping equal arrival times together."""
    arrival_seconds = F.zeroifnull(
        F.unix_seconds(F.col(arrival_column).cast("timestamp"))
    )
    quantiles = [i / num_batches for i in range(num_batches)]
    batch_starts = (
        df.agg(F.percentile_approx(arrival_seconds, quantiles, 100)).first()[0]
        or [0] * num_batches
    )
    boundaries = [-math.inf, *batch_starts[1:], math.inf]
    return [
        df.filter((arrival_seconds >= start) & (arrival_seconds < end))
        for start, end in pairwise(boundaries)
    ]
