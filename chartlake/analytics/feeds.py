"""Detect redundant feeds whose videos are mostly contained in a broader feed.

A feed is broader if it has more videos, with ties going to the higher id. Videos are weighted by
inverse document frequency (IDF), so those that appear on every chart do not link unrelated feeds.

The search is exact but avoids an all-pairs comparison. Feeds with identical video sets are
deduplicated first. Prefix filtering then probes only each feed's rarest videos: a match must
contain at least one of them, because the remaining weight is below the overlap threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.graphs import trace_roots
from chartlake.operators.joins import LookupTable
from chartlake.operators.ranking import first_per_group
from chartlake.operators.running import running
from chartlake.plans.silver import extract_item_fields
from chartlake.sources.scratch import materialize

_FEED_PAIR_KEYS = ["feed_id", "broader_feed_id"]


def find_feed_communities(bronze: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Extend ``compute_feed_overlaps`` with ``community_id`` and its size, ``community_feeds``.

    Each feed belongs to the same community as its broader feed. The community id is the id of its
    broadest feed, which is the most useful one to fetch.
    """
    overlaps = materialize(compute_feed_overlaps(bronze, min_overlap))
    roots = trace_roots(overlaps.select(_FEED_PAIR_KEYS).toDF("node", "parent"))
    members = roots.select("node", "root").toDF("feed_id", "community_id")
    community_sizes = members.groupBy("community_id").agg(
        F.count("*").alias("community_feeds")
    )
    return (
        LookupTable(community_sizes, ["community_id"])
        .join_to(members)
        .join(overlaps, "feed_id")
    )


def compute_feed_overlaps(bronze: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Return each non-empty feed's video counts and the broader feed with the highest overlap.

    ``exclusive_videos`` counts the feed's ``videos`` that appear in no other feed. ``overlap`` is
    the weighted share of its videos also found in ``broader_feed_id``, with ties going to the
    broadest feed. These two columns are null if no broader feed reaches ``min_overlap``.
    """
    feed_videos = _get_weighted_feed_videos(bronze)
    feeds = _group_identical_feeds(feed_videos)
    canonical = LookupTable(
        feeds.filter(F.col("feed_id") == F.col("twin")).drop("twin"), ["feed_id"]
    )
    matches = _find_closest_feeds(
        materialize(canonical.join_to(feed_videos)), min_overlap
    )
    joined = LookupTable(
        matches.withColumnRenamed("feed_id", "twin"), ["twin"]
    ).join_to(feeds, "left")
    # A duplicate matches its canonical feed (``twin``) unless a broader feed also fully contains it.
    use_canonical = (F.col("feed_id") != F.col("twin")) & (F.zeroifnull("overlap") < 1)
    return joined.select(
        "feed_id",
        F.when(use_canonical, F.col("twin"))
        .otherwise(F.col("broader_feed_id"))
        .alias("broader_feed_id"),
        F.when(use_canonical, 1.0).otherwise(F.col("overlap")).alias("overlap"),
        "videos",
        "exclusive_videos",
    )


def _get_weighted_feed_videos(bronze: DataFrame) -> DataFrame:
    """Return distinct (feed_id, video_id) pairs with each video's feed count and IDF weight."""
    items = extract_item_fields(bronze, ["video_id"], keep=["feed_id"])
    feed_videos = materialize(items.select("feed_id", "video_id").dropna().distinct())
    feed_counts = feed_videos.groupBy("video_id").agg(F.count("*").alias("feeds"))
    # Integer weights make sums independent of row order, so tie-breaking is deterministic.
    idf = F.log(
        (feed_videos.agg(F.count_distinct("feed_id")).scalar() + 1) / F.col("feeds")
    )
    weights = LookupTable(
        feed_counts.withColumn("weight", F.ceil(1000 * idf)), ["video_id"]
    )
    return materialize(weights.join_to(feed_videos))


def _group_identical_feeds(feed_videos: DataFrame) -> DataFrame:
    """Return each feed's totals and canonical feed (``twin``).

    The canonical feed has the highest id among the feeds with an identical video set.
    """
    hash_cols = ["digest_0", "digest_1"]
    totals = materialize(
        feed_videos.groupBy("feed_id").agg(
            F.sum("weight").alias("feed_weight"),
            F.count("*").alias("videos"),
            F.count_if(F.col("feeds") == 1).alias("exclusive_videos"),
            *[
                F.bit_xor(F.xxhash64(F.lit(name), "video_id")).alias(name)
                for name in hash_cols
            ],
        )
    )
    canonical = LookupTable(
        totals.groupBy(hash_cols).agg(F.max("feed_id").alias("twin")), hash_cols
    )
    return canonical.join_to(totals).drop(*hash_cols)


def _find_closest_feeds(feed_videos: DataFrame, min_overlap: float) -> DataFrame:
    """Return each feed's best (feed_id, broader_feed_id, overlap) that reaches ``min_overlap``."""
    cumulative = running(
        feed_videos, ["weight", "video_id"], ["feed_id"], sums={"so_far": "weight"}
    )
    is_rare = F.col("so_far") / F.col("feed_weight") >= min_overlap
    probes = cumulative.filter(is_rare & (F.col("feeds") > 1))
    other_feeds = feed_videos.select("feed_id", "videos", "video_id").toDF(
        _FEED_PAIR_KEYS[1], "breadth", "video_id"
    )
    candidates = (
        LookupTable(probes.select("feed_id", "videos", "video_id"), ["video_id"])
        .join_to(other_feeds)
        .filter(F.array("breadth", "broader_feed_id") > F.array("videos", "feed_id"))
    )
    overlaps = (
        LookupTable(candidates.select(_FEED_PAIR_KEYS).distinct(), ["feed_id"])
        .join_to(feed_videos)
        .join(other_feeds, ["broader_feed_id", "video_id"])
        .groupBy(*_FEED_PAIR_KEYS, "breadth")
        .agg((F.sum("weight") / F.max("feed_weight")).alias("overlap"))
        .filter(F.col("overlap") >= min_overlap)
    )
    order = [F.desc("overlap"), F.desc("breadth"), F.desc("broader_feed_id")]
    return first_per_group(overlaps, ["feed_id"], order).drop("breadth")
