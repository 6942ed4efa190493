"""Per-video trending history.

Silver has at most one row per video and date, so each video's window partition is bounded by the
number of dates.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartlake.functions.measures import latest_known
from chartlake.operators.batches import number_batches
from chartlake.operators.ranking import first_per_group


def video_history_window() -> WindowSpec:
    """Return a window partitioned by video and ordered by ascending batch date."""
    return Window.partitionBy("video_id").orderBy("_batch_date")


def get_first_snapshots(silver: DataFrame) -> DataFrame:
    """Return the earliest snapshot of each video."""
    return first_per_group(silver, ["video_id"], ["_batch_date"])


def get_latest_snapshots(silver: DataFrame) -> DataFrame:
    """Return the latest snapshot of each video."""
    return first_per_group(silver, ["video_id"], [F.desc("_batch_date")])


def build_video_dimension(silver: DataFrame) -> DataFrame:
    """Build one row per video with its latest non-null attributes and trending statistics."""
    return silver.groupBy("video_id").agg(
        *map(
            latest_known, ["channel_id", "video_title", "category_id", "published_at"]
        ),
        F.min("_batch_date").cast("date").alias("first_date"),
        F.max("_batch_date").cast("date").alias("last_date"),
        F.count("*").alias("days_trending"),
        F.max_by("view_count", "_batch_date").alias("latest_views"),
        F.max("view_count").alias("peak_views"),
        F.count_distinct("video_title").alias("title_count"),
    )


def compute_daily_growth(silver: DataFrame) -> DataFrame:
    """Compute view and like deltas since each video's previous snapshot (null for the first)."""
    window = video_history_window()
    growth = silver.select(
        "video_id",
        "_batch_date",
        F.datediff("_batch_date", F.lag("_batch_date").over(window)).alias("gap_days"),
        (F.col("view_count") - F.lag("view_count").over(window)).alias("views_gained"),
        (F.col("like_count") - F.lag("like_count").over(window)).alias("likes_gained"),
    )
    return growth.withColumn("views_per_day", F.try_divide("views_gained", "gap_days"))


def find_trending_streaks(silver: DataFrame) -> DataFrame:
    """Find each video's streaks of consecutive batches. Dates never loaded do not count as gaps."""
    batches_missed = F.col("batch_no") - F.row_number().over(video_history_window())
    views_gained = F.max_by("view_count", "batch_no") - F.min_by(
        "view_count", "batch_no"
    )
    streaks = (
        number_batches(silver)
        .withColumns(
            {"batches_missed": batches_missed, "day": F.to_date("_batch_date")}
        )
        .groupBy("video_id", "batches_missed")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.count("*").alias("batches"),
            views_gained.alias("views_gained"),
        )
    )
    streak_no = F.row_number().over(
        Window.partitionBy("video_id").orderBy("start_date")
    )
    return streaks.select(
        "video_id",
        streak_no.alias("streak_no"),
        "start_date",
        "end_date",
        "batches",
        "views_gained",
    )
