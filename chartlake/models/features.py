"""Features for next-day models. They are point-in-time: none uses data after its snapshot date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.analytics.engagement import FETCH_TIME
from chartlake.analytics.videos import video_history_window
from chartlake.functions.times import SECONDS_PER_DAY, at_utc_time, seconds_between


def build_snapshot_examples(silver: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return one example per snapshot and the feature names. Features are finite and non-null.

    In addition to the key and features, each row has ``next_day_gain``: the change in views by the
    next calendar day, or null if the video is not on that day's chart.
    """
    history_window = video_history_window()
    features = _feature_columns()
    is_next_day = (
        F.datediff(F.lead("_batch_date").over(history_window), "_batch_date") == 1
    )
    gain = F.when(
        is_next_day, F.lead("view_count").over(history_window) - F.col("view_count")
    )
    examples = silver.select(
        "video_id",
        "_batch_date",
        gain.alias("next_day_gain"),
        *[
            F.zeroifnull(value.cast("double")).alias(name)
            for name, value in features.items()
        ],
    )
    return examples, list(features)


def _feature_columns() -> dict[str, Column]:
    history_window = video_history_window()
    cumulative_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    views = F.col("view_count").cast("double")
    gap_days = F.datediff("_batch_date", F.lag("_batch_date").over(history_window))
    prev_views = F.lag(views).over(history_window)
    # A view count of 0 means it was hidden, so a change to or from 0 is not a real gain.
    gain = F.when(
        (views > prev_views) & (prev_views > 0), (views - prev_views) / gap_days
    )
    peak_views = F.max(views).over(cumulative_window)
    fetched_at = at_utc_time("_batch_date", FETCH_TIME)
    age_days = seconds_between("published_at", fetched_at) / SECONDS_PER_DAY
    days_trending = F.row_number().over(history_window)
    return {
        "log_views": _clamped_log1p(peak_views),
        "views_hidden": views == 0,
        "log_gain": _clamped_log1p(gain),
        "gain_known": gain.isNotNull(),
        "log_views_if_no_gain": F.when(gain.isNull(), _clamped_log1p(peak_views)),
        "growth": F.try_divide(gain, peak_views),
        "log_like_rate": _clamped_log1p(
            F.try_divide(1000.0 * F.col("like_count"), peak_views)
        ),
        "log_comment_rate": _clamped_log1p(
            F.try_divide(1000.0 * F.col("comment_count"), peak_views)
        ),
        "log_age": _clamped_log1p(age_days),
        "log_days_trending": _clamped_log1p(days_trending),
        "is_debut": days_trending == 1,
        "has_returned": gap_days > 1,
    }


def _clamped_log1p(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)))
