"""Reliability and duration reports for pipeline runs and their activities."""

from collections.abc import Mapping
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.constants import lookup_value
from chartlake.functions.times import at_utc_time, seconds_between
from chartlake.operators.graphs import trace_roots
from chartlake.operators.joins import LookupTable, null_safe_join
from chartlake.operators.quantiles import exact_quantiles
from chartlake.operators.running import running
from chartlake.sources.scratch import materialize

DELIVERY_DEADLINE = time(6, 30)

# Timeout in seconds for each Spark step of a run.
STEP_TIMEOUT_SECONDS = {"bronze": 600, "silver": 900, "gold": 600, "optimize": 600}

_BOUNDARY_EVENT_TYPE = "struct<at: timestamp, starts: boolean, change: int>"


def build_delivery_report(
    runs: DataFrame, deadline: time = DELIVERY_DEADLINE
) -> DataFrame:
    """Report each feed's on-time, late and missed days against the UTC ``deadline``, and its run time.

    Every feed is expected on every date in the whole table's date range. A date counts as
    delivered when its first successful run ends.
    """
    expected_days = runs.agg(
        F.datediff(F.max("batch_date"), F.min("batch_date")) + 1
    ).scalar()
    delay_minutes = (
        seconds_between(at_utc_time("batch_date", deadline), F.min(_succeeded_at()))
        / 60
    )
    daily_stats = runs.groupBy("feed_id", "batch_date").agg(
        delay_minutes.alias("delay"),
        F.count(_succeeded_at()).alias("successes"),
        F.sum(seconds_between("started_at", _succeeded_at())).alias("seconds"),
    )
    is_late = F.col("delay") > 0
    return daily_stats.groupBy("feed_id").agg(
        F.count_if(~is_late).alias("on_time_days"),
        F.count_if(is_late).alias("late_days"),
        (expected_days - F.count("delay")).alias("missed_days"),
        F.max(F.when(is_late, F.col("delay"))).alias("worst_delay_minutes"),
        (F.try_divide(F.sum("seconds"), F.sum("successes")) / 60).alias(
            "avg_run_minutes"
        ),
    )


def activity_reliability(activities: DataFrame, runs: DataFrame) -> DataFrame:
    """Report attempts, failures, top error and exact duration quantiles per batch date and activity.

    Activities with no matching run are reported under a null date.
    """
    group_cols = ["batch_date", "activity"]
    is_failed = F.col("status") == "Failed"
    deduplicated = activities.select(
        "activity_run_id",
        "run_id",
        "activity",
        is_failed.alias("failed"),
        F.when(is_failed, F.col("error_code")).alias("error_code"),
        seconds_between("started_at", _succeeded_at()).alias("seconds"),
    ).distinct()
    joined = LookupTable(runs.select("run_id", "batch_date"), ["run_id"]).join_to(
        deduplicated, "left"
    )
    attempts = materialize(joined.drop("activity_run_id", "run_id"))

    counts_by_error = attempts.groupBy(*group_cols, "error_code").agg(
        F.count("*").alias("attempts"), F.count_if("failed").alias("failures")
    )
    error_sort_key = F.when(
        F.isnotnull("error_code"), F.struct(-F.col("failures"), "error_code")
    )
    stats = counts_by_error.groupBy(group_cols).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        F.min_by("error_code", error_sort_key).alias("top_error_code"),
    )
    quantiles = {"median_seconds": 0.5, "p95_seconds": 0.95}
    return null_safe_join(
        stats, exact_quantiles(attempts, group_cols, "seconds", quantiles), group_cols
    )


def compute_timeout_headroom(
    activities: DataFrame,
    timeouts: Mapping[str, int] = STEP_TIMEOUT_SECONDS,
    warn_ratio: float = 0.8,
) -> DataFrame:
    """Compute how close finished attempts came to timing out, per feed and activity with a timeout.

    ``near_limit`` counts attempts that used more than ``warn_ratio`` of the timeout, including any
    that exceeded it. ``headroom`` is the fraction of the timeout left unused by the slowest attempt.
    """
    timeout = F.col("limit_seconds")
    duration = F.col("seconds")
    finished = activities.select(
        "activity_run_id",
        "feed_id",
        "activity",
        lookup_value("activity", timeouts).alias("limit_seconds"),
        seconds_between("started_at", "ended_at").alias("seconds"),
    ).dropna()
    return (
        finished.distinct()
        .groupBy("feed_id", "activity", "limit_seconds")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(duration > warn_ratio * timeout).alias("near_limit"),
            F.max(duration).alias("worst_seconds"),
            (1 - F.max(duration) / timeout).alias("headroom"),
        )
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return runs that started while others of the same feed were active, with a count of those.

    Tables support one writer at a time, so consider reloading these runs' dates. A sweep line
    avoids pairwise comparison: a running count adds 1 at each start and subtracts 1 at each end.

    End times are exclusive, and ties on start time are broken by ascending run id. A zero-duration
    run can start during other runs, but never counts as active itself.
    """
    has_duration = F.isnull("ended_at") | (F.col("ended_at") > F.col("started_at"))
    boundaries = F.array(
        F.struct("started_at", F.lit(True), has_duration.cast("int")).cast(
            _BOUNDARY_EVENT_TYPE
        ),
        F.struct(F.when(has_duration, F.col("ended_at")), F.lit(False), F.lit(-1)).cast(
            _BOUNDARY_EVENT_TYPE
        ),
    )
    events = runs.select(
        "run_id", "feed_id", "batch_date", F.inline(boundaries)
    ).dropna(subset="at")
    active_counts = running(
        events, ["at", "starts", "run_id"], ["feed_id"], sums={"going": "change"}
    )
    other_runs = F.col("going") - F.col("change")
    return active_counts.filter(F.col("starts") & (other_runs > 0)).select(
        "run_id",
        "feed_id",
        "batch_date",
        F.col("at").alias("started_at"),
        other_runs.alias("other_runs"),
    )


def rerun_chains(runs: DataFrame) -> DataFrame:
    """Return each run's root run and attempt number, and its chain's size and first success time.

    These are null for a run whose ``rerun_of`` links lead to a cycle.
    """
    lineage = trace_roots(
        runs.select("run_id", "rerun_of").toDF("node", "parent")
    ).select(
        F.col("node").alias("run_id"),
        F.col("root").alias("root_run_id"),
        (F.col("depth") + 1).cast("int").alias("attempt"),
    )
    success_times = runs.select("run_id", _succeeded_at().alias("succeeded_at"))
    runs_with_root = materialize(success_times.join(lineage, "run_id", "left"))
    chain_stats = (
        runs_with_root.dropna(subset="root_run_id")
        .groupBy("root_run_id")
        .agg(
            F.count("*").alias("chain_runs"),
            F.min("succeeded_at").alias("recovered_at"),
        )
    )
    return LookupTable(chain_stats, ["root_run_id"]).join_to(
        runs_with_root.drop("succeeded_at"), "left"
    )


def _succeeded_at() -> Column:
    return F.when(F.col("status") == "Succeeded", F.col("ended_at"))
