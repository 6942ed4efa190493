"""Detect when a video first reaches a view count milestone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.sources.lake import Lake
from chartlake.streaming.sinks import Journal, StreamJob

MILESTONES = (100_000, 1_000_000, 10_000_000, 100_000_000)


def detect_milestones(
    snapshots: DataFrame, milestones: Sequence[int] = MILESTONES
) -> DataFrame:
    """Return each video's first snapshot at or above each milestone, from a table or a stream.

    Streaming state has a fixed size per video: its first-seen date and one snapshot per milestone.
    ``is_new`` marks milestones first reached in the latest micro-batch containing that video.
    """
    batch_date = F.to_date("_batch_date")
    processing_time = F.col("delivered")
    milestone_aggs = []
    for milestone in milestones:
        is_reached = F.col("view_count") >= milestone
        reached_date = F.when(is_reached, batch_date)
        milestone_aggs.append(
            F.struct(
                F.lit(milestone).cast("long").alias("milestone"),
                F.min(reached_date).alias("reached_date"),
                F.min_by("view_count", reached_date).alias("view_count"),
                F.datediff(F.min(reached_date), F.min(batch_date)).alias(
                    "days_since_debut"
                ),
                (
                    F.min(F.when(is_reached, processing_time)) == F.max(processing_time)
                ).alias("is_new"),
            )
        )
    # current_timestamp() is constant within a micro-batch and unchanged if that batch is replayed.
    timestamped_df = snapshots.withColumn("delivered", F.current_timestamp())
    videos_df = timestamped_df.groupBy("video_id").agg(
        F.array(*milestone_aggs).alias("crossings")
    )
    return videos_df.select("video_id", F.inline("crossings")).dropna(
        subset="reached_date"
    )


def announce_milestones(lake: Lake, snapshots: DataFrame) -> StreamJob:
    """Append each ``detect_milestones`` result once. The stream must be in batch date order.

    New milestones are identified from streaming state, so earlier output is never read.
    """
    new_milestones_df = detect_milestones(snapshots).filter("is_new").drop("is_new")
    journal = Journal(lake, "view_milestones", new_milestones_df.schema)
    return StreamJob(
        lake,
        "announce_milestones",
        new_milestones_df,
        journal.record,
        journal.table,
        "update",
    )
