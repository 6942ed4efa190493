"""Chart turnover, cohort retention and rank changes across batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.analytics.videos import video_history_window
from chartlake.functions.measures import total
from chartlake.functions.times import week_start
from chartlake.operators.batches import number_batches, previous_day_value
from chartlake.operators.ranking import first_per_group
from chartlake.sources.scratch import materialize


def compute_chart_turnover(silver: DataFrame) -> DataFrame:
    """Count new, retained, returning and dropped videos in each batch versus the previous one."""
    missed_batches = (
        F.col("batch_no") - F.lag("batch_no").over(video_history_window()) - 1
    )
    batch_counts = (
        number_batches(silver)
        .withColumn("absence", missed_batches)
        .groupBy("_batch_date")
        .agg(
            F.count("*").alias("videos"),
            F.count_if(F.isnull("absence")).alias("debuts"),
            F.count_if(F.col("absence") == 0).alias("stayed"),
            F.count_if(F.col("absence") > 0).alias("returned"),
        )
    )
    # The unpartitioned window is safe because the aggregation leaves one row per date.
    previous_videos = F.lag("videos", default=0).over(Window.orderBy("_batch_date"))
    return batch_counts.withColumn("dropped", previous_videos - F.col("stayed"))


def retention(silver: DataFrame) -> DataFrame:
    """Compute the share of videos on the chart by first-seen cohort week and age in days.

    A video is counted at a given age only if a batch was loaded on that day.
    """
    batch_date = F.to_date("_batch_date")
    first_seen_date = F.min(batch_date).over(Window.partitionBy("video_id"))
    # At most one row per pair of dates, regardless of the number of videos.
    retained_counts = materialize(
        silver.select(first_seen_date.alias("debut"), batch_date.alias("day"))
        .groupBy("debut", "day")
        .agg(F.count("*").alias("retained"))
    )
    loaded_dates = retained_counts.agg(F.collect_set("day")).scalar()
    cohort_spine = (
        retained_counts.filter(F.col("day") == F.col("debut"))
        .select(
            "debut",
            F.col("retained").alias("observable"),
            F.explode(loaded_dates).alias("day"),
        )
        .filter(F.col("day") >= F.col("debut"))
    )
    age_days = F.datediff("day", "debut")
    return (
        cohort_spine.join(retained_counts, ["debut", "day"], "left")
        .groupBy(week_start("debut").alias("cohort_week"), age_days.alias("age_days"))
        .agg(
            F.sum("observable").alias("observable"), total("retained").alias("retained")
        )
        .withColumn("retention", F.col("retained") / F.col("observable"))
    )


def compute_rank_changes(bronze: DataFrame) -> DataFrame:
    """Compute each video's daily rank per feed and its change from the previous calendar day.

    Ranks come from the item order of the feed's latest non-empty response on each date.
    """
    chart_keys = ["feed_id", "_batch_date"]
    responses = bronze.select(
        *chart_keys, "response_id", "_ingested_at", F.col("items.id").alias("ids")
    )
    valid_responses = responses.filter(
        F.isnotnull("feed_id") & (F.array_size("ids") > 0)
    )
    positions = (
        first_per_group(
            valid_responses, chart_keys, [F.desc("response_id"), F.desc("_ingested_at")]
        )
        .select(*chart_keys, F.posexplode("ids").alias("index", "video_id"))
        .dropna(subset="video_id")
        .groupBy(*chart_keys, "video_id")
        .agg((F.min("index") + 1).alias("chart_position"))
    )
    with_previous = positions.withColumn(
        "previous_position",
        previous_day_value("chart_position", ["feed_id", "video_id"]),
    )
    return with_previous.withColumn(
        "places_gained", F.col("previous_position") - F.col("chart_position")
    )
