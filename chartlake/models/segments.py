"""Channel segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.sources.scratch import materialize_with_metrics

FEATURES = ("presence", "audience", "liking", "talking")

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def build_channel_features(silver: DataFrame) -> DataFrame:
    """Compute log-scaled snapshot count, mean views, like rate and comment rate per channel."""
    valid_snapshots = silver.filter(
        F.isnotnull("channel_id") & (F.col("view_count") > 0)
    )
    return valid_snapshots.groupBy("channel_id").agg(
        F.log(F.count("*")).alias("presence"),
        F.log(F.avg("view_count")).alias("audience"),
        _log_per_thousand_views("like_count").alias("liking"),
        _log_per_thousand_views("comment_count").alias("talking"),
    )


def segment_channels(
    silver: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return ``build_channel_features`` plus a k-means segment fitted on standardised features."""
    channels, stats = materialize_with_metrics(
        build_channel_features(silver),
        **{f"mean_{name}": F.avg(name) for name in FEATURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in FEATURES},
    )
    scaled_features = [
        (F.col(name) - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
        for name in FEATURES
        if (stats[f"spread_{name}"] or 0) > _MIN_STDDEV
    ]
    if not scaled_features:
        return channels.withColumn("segment", F.lit(0))
    vectorized = channels.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, maxIter=50, tol=0.005, seed=seed, predictionCol="segment"
    )
    return kmeans.fit(vectorized).transform(vectorized).drop("features")


def _log_per_thousand_views(column: str) -> Column:
    return F.log1p(1000.0 * F.greatest(F.sum(column), F.lit(0)) / F.sum("view_count"))
