"""Entry points for training the models on a dataset.

Holdout scores are appended to the ``model_scores`` table in ``lake``, which defaults to a new lake.
"""

from pyspark.sql import DataFrame, SparkSession

from chartlake.models import next_day, segments, titles
from chartlake.sources.datasets import load
from chartlake.sources.lake import Lake

# Default start date (inclusive) of the holdout period.
HOLDOUT_FROM = "2024-02-15"


def predict_still_trending(
    spark: SparkSession,
    data_dir: str,
    holdout_from: str = HOLDOUT_FROM,
    lake: Lake | None = None,
) -> DataFrame:
    """Return each holdout snapshot's next-day trending probability and actual outcome."""
    silver = load(spark, data_dir, "video_snapshots")
    result = next_day.predict_still_trending(silver, holdout_from)
    return result.reported(lake or Lake.fresh(spark), "predict_still_trending")


def forecast_view_gain(
    spark: SparkSession,
    data_dir: str,
    holdout_from: str = HOLDOUT_FROM,
    lake: Lake | None = None,
) -> DataFrame:
    """Return each holdout snapshot's predicted and actual next-day view gain."""
    silver = load(spark, data_dir, "video_snapshots")
    result = next_day.forecast_view_gain(silver, holdout_from)
    return result.reported(lake or Lake.fresh(spark), "forecast_view_gain")


def classify_category(
    spark: SparkSession,
    data_dir: str,
    holdout_from: str = HOLDOUT_FROM,
    lake: Lake | None = None,
) -> DataFrame:
    """Predict a category for every recent or uncategorised video.

    Predictions can be used to fill in missing categories or flag possibly miscategorised videos.
    """
    silver = load(spark, data_dir, "video_snapshots")
    result = titles.classify_category(silver, holdout_from)
    return result.reported(lake or Lake.fresh(spark), "classify_category")


def channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into six segments so each can be compared with similar channels."""
    return segments.segment_channels(load(spark, data_dir, "video_snapshots"))


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from video titles and track their share over time.

    Returns one row per date and topic. Topics are learnt from title words only and labelled with
    keywords.
    """
    return titles.compute_title_topics(load(spark, data_dir, "video_snapshots"))
