"""Reports on tags, a nested field available only in bronze."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import fold_label
from chartlake.operators.batches import previous_day_value
from chartlake.operators.ranking import top_per_group
from chartlake.operators.shaping import explode_fields

# A frequent-items sketch with m entries over n items has a count error of at most factor * n / m.
_SKETCH_ERROR_FACTOR = 3.5
# Partial sketches are first merged into this many buckets so no single task receives them all.
_MERGE_BUCKETS = 256


def extract_tag_uses(bronze: DataFrame) -> DataFrame:
    """Explode items into (_batch_date, video_id, tag) rows of non-empty, lowercased tags."""
    fields = {"video_id": "id", "tags": "snippet.tags"}
    items = explode_fields(bronze, "items", fields, keep=["_batch_date"])
    exploded_tags = items.select(
        "_batch_date", "video_id", F.explode("tags").alias("tag")
    )
    return exploded_tags.filter(F.trim("tag") != "").withColumn(
        "tag", fold_label("tag")
    )


def tag_trends(bronze: DataFrame, k: int = 20) -> DataFrame:
    """Return the daily top ``k`` tags by distinct video count, with the previous day's counts."""
    daily_counts = (
        extract_tag_uses(bronze)
        .dropna(subset="video_id")
        .groupBy("_batch_date", "tag")
        .agg(F.count_distinct("video_id").alias("videos"))
        .withColumn(
            "previous_videos",
            F.coalesce(previous_day_value("videos", ["tag"]), F.lit(0)),
        )
    )
    top_tags = top_per_group(
        daily_counts, ["_batch_date"], [F.desc("videos"), "tag"], k
    )
    return top_tags.select("_batch_date", "place", "tag", "videos", "previous_videos")


def find_frequent_tags(
    bronze: DataFrame, min_share: float = 0.003, error: float = 0.001
) -> DataFrame:
    """Return every tag with at least ``min_share`` of all uses and none below ``min_share - error``.

    Each task builds a fixed-size frequent-items sketch, so the long tail of rare tags is never
    shuffled. The count error is at most ``error / 2`` times the total number of uses.
    """
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / (error / 2))
    max_results = math.ceil(1 / (min_share - error))
    bucket_sketches = (
        extract_tag_uses(bronze)
        .groupBy(F.spark_partition_id() % _MERGE_BUCKETS)
        .agg(
            F.expr(f"approx_top_k_accumulate(tag, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("uses"),
        )
    )
    # Spark cannot combine zero sketches, so group by a constant to return no rows for empty input.
    merged = bucket_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("uses").alias("total_uses"),
    )
    top_tags = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_results})"))
    estimates = merged.select(top_tags.alias("tag", "estimated_uses"), "total_uses")
    return estimates.filter(
        F.col("estimated_uses") >= (min_share - error / 2) * F.col("total_uses")
    )
