"""Co-occurrence graph of channels that appear in the same responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.cooccurrence import Cooccurrence
from chartlake.operators.ranking import top_per_group
from chartlake.plans.silver import extract_item_fields


def related_channels(bronze: DataFrame, k: int = 5) -> DataFrame:
    """Return each channel's ``k`` most similar channels with at least two co-occurrences."""
    order = [F.desc("similarity"), F.desc("shared"), "partner"]
    top_pairs = top_per_group(
        _build_channel_network(bronze).repeated_partners(), ["member"], order, k
    )
    return top_pairs.select(
        F.col("member").alias("channel_id"),
        "place",
        F.col("partner").alias("related_channel_id"),
        F.col("shared").alias("shared_responses"),
        "similarity",
    )


def channel_influence(
    bronze: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each channel's degree and weighted PageRank. The scores sum to 1."""
    network = _build_channel_network(bronze)
    scored = network.neighbour_counts().join(
        network.page_rank(iterations, damping), "member"
    )
    return scored.withColumnRenamed("member", "channel_id")


def _build_channel_network(bronze: DataFrame) -> Cooccurrence:
    occurrences = extract_item_fields(bronze, ["channel_id"], keep=["response_id"])
    return Cooccurrence(occurrences, group="response_id", member="channel_id")
