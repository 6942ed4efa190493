"""Streaming jobs that match failed runs to their causes and group failures into bursts.

Late data is never dropped, which rules out watermarks and therefore Spark's stream-stream outer
joins and session windows. Instead, the low-volume failure events are written to a journal, and
each micro-batch recomputes only the daily output partitions that it can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.times import add_minutes, time_bucket, utc_date
from chartlake.monitoring.alerts import FAILED_RUNS
from chartlake.operators.batches import collect_distinct_dates
from chartlake.operators.joins import salted_join
from chartlake.sources.lake import Lake
from chartlake.streaming.sinks import DAY, Journal, StreamJob, with_day

MINUTES_BEFORE_SIGNAL = 15
MINUTES_AFTER_SIGNAL = 5
BURST_GAP_MINUTES = 30

_SIGNAL_COLUMNS = ["feed_id", "signal_ts"]
_CAUSE_COLUMNS = ["activity_run_id", "run_id", "activity", "error_code"]


def failed_steps(activities: DataFrame) -> DataFrame:
    """Return the failed steps that have an end time, aliased as ``at``."""
    failed_df = activities.filter(
        (F.col("status") == "Failed") & F.isnotnull("ended_at")
    )
    return failed_df.select("feed_id", F.col("ended_at").alias("at"), *_CAUSE_COLUMNS)


def get_failure_signals(points: DataFrame) -> DataFrame:
    """Return (feed_id, at) for each metric point that reports a failed run."""
    failed_df = points.filter(
        (F.col("metric") == FAILED_RUNS.metric) & (F.col("value") > 0)
    )
    return failed_df.select("feed_id", F.col("ts").alias("at"))


def match_causes(signals_df: DataFrame, steps_df: DataFrame) -> DataFrame:
    """Left-join each distinct signal to the steps in its feed that failed around the same time.

    The join key is feed and time bucket, which spreads a busy feed across tasks and compares each
    signal only with steps near its own bucket. Skewed buckets, as in an outage, are salted.
    """
    bucket_minutes = MINUTES_BEFORE_SIGNAL + MINUTES_AFTER_SIGNAL
    min_signal_ts = add_minutes("at", -MINUTES_AFTER_SIGNAL)
    max_signal_ts = add_minutes("at", MINUTES_BEFORE_SIGNAL)
    buckets = F.sequence(
        time_bucket(min_signal_ts, bucket_minutes),
        time_bucket(max_signal_ts, bucket_minutes),
    )
    bucketed_steps_df = steps_df.distinct().withColumn("slot", F.explode(buckets))
    distinct_signals_df = signals_df.select(
        "feed_id", F.col("at").alias("signal_ts")
    ).distinct()
    bucketed_signals_df = distinct_signals_df.withColumn(
        "slot", time_bucket("signal_ts", bucket_minutes)
    )
    candidates_df = salted_join(
        bucketed_steps_df, bucketed_signals_df, ["feed_id", "slot"]
    )
    matched_df = candidates_df.filter(
        F.col("signal_ts").between(min_signal_ts, max_signal_ts)
    ).select(*_SIGNAL_COLUMNS, *_CAUSE_COLUMNS)
    unmatched_df = distinct_signals_df.join(
        matched_df.select(_SIGNAL_COLUMNS).distinct(), _SIGNAL_COLUMNS, "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def group_bursts(
    steps_df: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Sessionize each feed's failures into bursts separated by more than ``gap_minutes``.

    Failures in the same time bucket of that length always belong to the same burst, so the window
    runs over buckets (a few dozen per feed per day) rather than individual failures.
    """
    bucketed_steps_df = steps_df.distinct().withColumn(
        "slot", time_bucket("at", gap_minutes)
    )
    bucket_ranges_df = bucketed_steps_df.groupBy("feed_id", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    feed_window = Window.partitionBy("feed_id").orderBy("slot")
    is_new_burst = F.col("first") > add_minutes(
        F.lag("last").over(feed_window), gap_minutes
    )
    burst_ids_df = bucket_ranges_df.withColumn("after_quiet", is_new_burst).select(
        "feed_id", "slot", F.count_if("after_quiet").over(feed_window).alias("burst")
    )
    return (
        salted_join(bucketed_steps_df, burst_ids_df, ["feed_id", "slot"])
        .groupBy("feed_id", "burst")
        .agg(
            F.min("at").alias("burst_start"),
            F.max("at").alias("burst_end"),
            F.count("*").alias("failures"),
            F.count_distinct("run_id").alias("runs"),
        )
        .drop("burst")
    )


def explain_failures(lake: Lake, points: DataFrame, activities: DataFrame) -> StreamJob:
    """Maintain a table of ``match_causes`` results over both streams, in any arrival order."""
    events_df = failed_steps(activities).unionByName(
        get_failure_signals(points), allowMissingColumns=True
    )
    journal = Journal(lake, "failure_events", with_day(events_df, "at").schema)

    def compute_causes(history_df: DataFrame) -> DataFrame:
        is_signal = F.isnull("activity_run_id")
        return with_day(
            match_causes(history_df.filter(is_signal), history_df.filter(~is_signal)),
            "signal_ts",
        )

    causes_table = lake.table(
        "streams", "failure_causes", compute_causes(journal.before(0)).schema, (DAY,)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal.record(with_day(batch_df.distinct(), "at"), batch_id)
        minute_offsets = (-MINUTES_AFTER_SIGNAL, MINUTES_BEFORE_SIGNAL)
        signal_days = F.array(
            *[utc_date(add_minutes("at", minutes)) for minutes in minute_offsets]
        )
        affected_days = collect_distinct_dates(
            journal.of(batch_id), F.explode(signal_days)
        )
        days_to_read = {
            day + timedelta(days=offset)
            for day in affected_days
            for offset in (-1, 0, 1)
        }
        history_df = journal.through(batch_id).filter(F.col(DAY).isin(days_to_read))
        causes_table.overwrite_partitions(
            compute_causes(history_df).filter(F.col(DAY).isin(affected_days))
        )

    return StreamJob(lake, "explain_failures", events_df, process_batch, causes_table)


def track_bursts(lake: Lake, activities: DataFrame) -> StreamJob:
    """Maintain a table of ``group_bursts`` results. A late failure can merge two bursts."""
    steps_df = failed_steps(activities)
    journal = Journal(lake, "failed_steps", with_day(steps_df, "at").schema)
    schema = with_day(group_bursts(journal.before(0)), "burst_start").schema
    bursts_table = lake.table("streams", "failure_bursts", schema, (DAY,))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not journal.record(with_day(batch_df.distinct(), "at"), batch_id):
            return
        new_steps_df = journal.of(batch_id)
        cutoff = new_steps_df.agg(add_minutes(F.min("at"), -BURST_GAP_MINUTES)).scalar()
        affected_bursts_df = bursts_table.read().filter(F.col("burst_end") >= cutoff)
        affected_days = collect_distinct_dates(
            affected_bursts_df.select(DAY).union(new_steps_df.select(DAY)), DAY
        )
        # Look back one day to identify early failures that belong to an older, unchanged burst.
        history_df = journal.through(batch_id).filter(
            F.col(DAY) >= affected_days[0] - timedelta(days=1)
        )
        recomputed_df = with_day(group_bursts(history_df), "burst_start").filter(
            F.col(DAY).isin(affected_days)
        )
        bursts_table.overwrite_partitions(
            recomputed_df, stale=[(day,) for day in affected_days]
        )

    return StreamJob(lake, "track_bursts", steps_df, process_batch, bursts_table)
