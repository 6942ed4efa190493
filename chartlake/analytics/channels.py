"""Channel title history, leaderboard and alias groups, all accounting for channel renames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.analytics.videos import get_latest_snapshots
from chartlake.functions.measures import total
from chartlake.functions.text import fold_label
from chartlake.operators.graphs import connected_components
from chartlake.operators.joins import LookupTable
from chartlake.operators.ranking import first_per_group
from chartlake.operators.running import running
from chartlake.sources.scratch import materialize


def build_title_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension of channel titles, each valid until the next version starts.

    A channel's title on a date is the most frequent one in its snapshots. Aggregating first limits
    the window to one row per channel and date, regardless of how many videos the channel has.
    """
    daily_titles = first_per_group(
        silver.dropna(subset=["channel_id", "channel_title"])
        .groupBy(
            "channel_id", F.to_date("_batch_date").alias("valid_from"), "channel_title"
        )
        .count(),
        ["channel_id", "valid_from"],
        [F.desc("count"), "channel_title"],
    )
    history_window = Window.partitionBy("channel_id").orderBy("valid_from")
    is_unchanged = F.equal_null(
        "channel_title", F.lag("channel_title").over(history_window)
    )
    versions = daily_titles.withColumn("unchanged", is_unchanged).filter(
        ~F.col("unchanged")
    )
    return versions.select(
        "channel_id",
        F.row_number().over(history_window).alias("version_no"),
        "channel_title",
        "valid_from",
        F.lead("valid_from").over(history_window).alias("valid_to"),
    ).withColumn("is_current", F.isnull("valid_to"))


def build_leaderboard(silver: DataFrame) -> DataFrame:
    """Rank channels by the sum of their videos' latest views, with cumulative view share."""
    date_desc_key = -F.unix_date(F.to_date("_batch_date"))
    title_sort_key = F.when(
        F.isnotnull("channel_title"), F.struct(date_desc_key, "channel_title")
    )
    channel_totals = (
        get_latest_snapshots(silver)
        .dropna(subset="channel_id")
        .groupBy("channel_id")
        .agg(
            F.min_by("channel_title", title_sort_key).alias("channel_title"),
            F.count("*").alias("videos"),
            F.sum("view_count").alias("total_views"),
            F.sum("like_count").alias("total_likes"),
        )
    )
    ranked = running(
        channel_totals,
        order=[F.desc("total_views"), "channel_id"],
        sums={"place": F.lit(1), "views_so_far": "total_views"},
    )
    grand_total_views = ranked.agg(F.sum("total_views")).scalar()
    cumulative_share = F.try_divide("views_so_far", grand_total_views)
    return ranked.withColumn("cumulative_share", cumulative_share).drop("views_so_far")


def find_alias_groups(silver: DataFrame) -> DataFrame:
    """Group channels into connected components by shared current or historical titles.

    Each channel is linked only to the title's owner (the lowest ``channel_id`` that has used it),
    which avoids generating an edge for every pair.
    """
    titles = (
        silver.select("channel_id", "channel_title")
        .dropna(subset="channel_id")
        .distinct()
    )
    aliases = materialize(
        titles.select("channel_id", fold_label("channel_title").alias("title"))
    )
    owners = LookupTable(
        aliases.dropna().groupBy("title").agg(F.min("channel_id").alias("owner")),
        ["title"],
    )
    components = connected_components(
        owners.join_to(aliases).select("channel_id", "owner")
    )

    # Attribute each title only to its owner to avoid double counting within a group.
    owned_titles = owners.rows.select(
        F.col("owner").alias("channel_id"), F.lit(1).alias("titles")
    )
    memberships = (
        aliases.select("channel_id")
        .unionByName(owned_titles, allowMissingColumns=True)
        .groupBy("channel_id")
        .agg(total("titles").alias("titles"))
        .join(components.withColumnRenamed("node", "channel_id"), "channel_id", "left")
        .select(
            "channel_id",
            F.coalesce("component", "channel_id").alias("group_id"),
            "titles",
        )
    )
    group_totals = memberships.groupBy("group_id").agg(
        F.count("*").alias("group_channels"), F.sum("titles").alias("group_titles")
    )
    return LookupTable(group_totals, ["group_id"]).join_to(memberships.drop("titles"))
