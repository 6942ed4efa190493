"""Streaming jobs for alerting on metric points and detecting late data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.times import add_minutes
from chartlake.monitoring.alerts import (
    ALERT_COLUMNS,
    BUILT_IN_RULES,
    AlertRule,
    evaluate_windows,
)
from chartlake.operators.running import running
from chartlake.sources.lake import Lake
from chartlake.streaming.sinks import DAY, Journal, StreamJob, with_day

LATENESS_MINUTES = 10
_MINUTES_BEFORE_1970 = 1970 * 366 * 24 * 60
# Without this, Spark filters late rows with an older watermark than the one that closes windows.
_SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def raise_alerts(
    lake: Lake,
    points: DataFrame,
    rules: Sequence[AlertRule] = BUILT_IN_RULES,
    allowed_lateness: str | None = None,
) -> StreamJob:
    """Maintain a table of firing alert windows. A late point can also clear a mean-based alert.

    By default, late points are never dropped and every window stays in the state store.
    An ``allowed_lateness`` such as '10 minutes' sets a watermark that finalizes older windows.
    """
    if allowed_lateness:
        points = points.withWatermark("ts", allowed_lateness)
    evaluated_df = evaluate_windows(points, rules).select(*ALERT_COLUMNS, "firing")
    windows_df = with_day(evaluated_df, "window_start")
    alerts_table = lake.table(
        "streams", "alerts", windows_df.drop("firing").schema, (DAY,)
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        alerts_table.merge(
            updates_df, [DAY, "feed_id", "metric", "window_start"], keep=F.col("firing")
        )

    return StreamJob(
        lake,
        "raise_alerts",
        windows_df,
        process_batch,
        alerts_table,
        output_mode="update",
    )


def send_final_alerts(
    lake: Lake,
    points: DataFrame,
    rules: Sequence[AlertRule] = BUILT_IN_RULES,
    lateness_minutes: int = LATENESS_MINUTES,
) -> StreamJob:
    """Append each alert once, when the watermark reaches its window end, and never update it.

    The watermark trails the maximum ``ts`` that the rules saw in earlier micro-batches. A late
    point is excluded only from windows the watermark has passed, whose state is evicted. Send the
    point from ``build_watermark_sentinel`` to flush the remaining windows at the end of the stream.
    """
    is_monitored = F.col("metric").isin([rule.metric for rule in rules]) & F.isnotnull(
        "value"
    )
    # Spark initializes the watermark to the Unix epoch, so shift all timestamps past 1970.
    slide_lcm = math.lcm(*[rule.slide_minutes for rule in rules])
    shift_minutes = math.ceil(_MINUTES_BEFORE_1970 / slide_lcm) * slide_lcm
    shifted_df = points.filter(is_monitored).withColumn(
        "ts", add_minutes("ts", shift_minutes)
    )
    windows_df = evaluate_windows(
        shifted_df.withWatermark("ts", f"{lateness_minutes} minutes"), rules
    )
    restored_bounds = {
        bound: add_minutes(bound, -shift_minutes)
        for bound in ("window_start", "window_end")
    }
    alerts_df = (
        windows_df.filter("firing").withColumns(restored_bounds).select(ALERT_COLUMNS)
    )
    journal = Journal(lake, "final_alerts", alerts_df.schema)
    return StreamJob(
        lake,
        "send_final_alerts",
        alerts_df,
        journal.record,
        journal.table,
        settings=_SINGLE_WATERMARK_CONF,
        bounded_state=True,
    )


def build_watermark_sentinel(
    points: DataFrame,
    rules: Sequence[AlertRule] = BUILT_IN_RULES,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataFrame:
    """Build a sentinel point that closes all windows of ``points``. Its own windows stay open."""
    margin_minutes = max(rule.window_minutes for rule in rules) + lateness_minutes
    sentinel_ts = add_minutes(F.max("ts"), margin_minutes)
    sentinel_df = points.agg(
        F.min("feed_id"),
        sentinel_ts,
        F.lit(rules[0].metric),
        F.lit(0).cast("long"),
        sentinel_ts,
    )
    return sentinel_df.toDF("feed_id", "ts", "metric", "value", "received_at").dropna()


def divert_late_points(
    lake: Lake, points: DataFrame, tolerance_minutes: int = 10
) -> StreamJob:
    """Write late points to a separate table. The stream must be in arrival order.

    Lateness is measured against each feed's high-water mark, its maximum ``ts`` so far. Spark's
    watermark is unsuitable because it is shared by all feeds and only advances between batches.
    """
    high_water_journal = Journal(
        lake, "feed_clocks", points.select("feed_id", "ts").schema
    )
    late_journal = Journal(
        lake, "late_points", _with_feed_clock(points, F.col("ts")).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        high_water_df = high_water_journal.of(batch_id - 1)
        late_journal.record(
            late_points(batch_df, high_water_df, tolerance_minutes), batch_id
        )
        event_times_df = high_water_df.unionByName(
            batch_df.select(high_water_df.columns)
        )
        high_water_journal.record(
            event_times_df.groupBy("feed_id").agg(F.max("ts").alias("ts")), batch_id
        )

    return StreamJob(
        lake, "divert_late_points", points, process_batch, late_journal.table
    )


def late_points(
    points: DataFrame, high_water_df: DataFrame, tolerance_minutes: int
) -> DataFrame:
    """Return the late ``points``, given each feed's previous high-water mark as (feed_id, ts).

    High-water marks have no arrival time, so they sort first. Points with the same arrival time
    are ordered by ``ts`` so that they cannot make each other late. A unique row ID allows large
    numbers of identical points to be split across tasks.
    """
    timeline_df = points.withColumn(
        "copy", F.monotonically_increasing_id()
    ).unionByName(high_water_df, allowMissingColumns=True)
    running_max_df = running(
        timeline_df, ["received_at", "ts", "copy"], ["feed_id"], maxima={"clock": "ts"}
    )
    late_df = running_max_df.filter(
        add_minutes("ts", tolerance_minutes) < F.col("clock")
    )
    return _with_feed_clock(late_df, F.col("clock"))


def _with_feed_clock(points: DataFrame, high_water_mark: Column) -> DataFrame:
    point_columns = ["feed_id", "metric", "ts", "value", "received_at"]
    return points.select(*point_columns, high_water_mark.alias("feed_clock"))
