"""Co-occurrence graph of members that share groups, such as channels on the same charts.

The graph is stored as group memberships rather than an edge list, so its size is linear in the
input. All results are exact: members, groups and partners are never capped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import (
    LookupTable,
    explode_salts,
    assign_salt,
    salt_count,
)
from chartlake.sources.scratch import materialize

MEMBERS_PER_BLOCK = 256
_ITERATIONS_PER_JOB = 4
_POOL_KEYS = ("member", "pool")


class Cooccurrence:
    """A co-occurrence graph built from (group, member) rows. Nulls and duplicates are dropped.

    ``members`` has one row per member, with its group count (``groups``), weighted degree
    (``strength``, its total number of co-occurrences) and largest group (``home``).
    """

    def __init__(self, df: DataFrame, group: str, member: str) -> None:
        deduped = materialize(
            df.select(group, member).toDF("group", "member").dropna().distinct()
        )
        sizes = LookupTable(
            deduped.groupBy("group").agg(F.count("*").alias("size")), ["group"]
        )
        with_group_size = sizes.join_to(deduped)
        member_stats = LookupTable(
            with_group_size.groupBy("member").agg(
                F.count("*").alias("groups"),
                F.sum(F.col("size") - 1).alias("strength"),
                F.max_by("group", "size").alias("home"),
                F.max("size").alias("home_size"),
            ),
            ["member"],
            members=F.count("*"),
            isolated=F.count_if(F.col("strength") == 0),
        )
        self.members = member_stats.rows
        self._member_count = member_stats.measures["members"]
        self._isolated_count = member_stats.measures["isolated"]
        self._memberships = materialize(member_stats.join_to(with_group_size))

    def repeated_partners(self) -> DataFrame:
        """Return (member, partner, shared, similarity) for pairs sharing at least two groups.

        Each pair appears in both directions. ``similarity`` is the Jaccard index of their groups.
        """
        pairs = _find_cooccurring_pairs(self._memberships.filter(F.col("groups") > 1))
        union_size = F.col("groups") + F.col("partner_groups") - F.col("shared")
        return pairs.filter(F.col("shared") > 1).select(
            "member",
            "partner",
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )

    def neighbour_counts(self) -> DataFrame:
        """Return (member, neighbours): the number of other members each one shares a group with."""
        in_home = self.members.select(
            "member", (F.col("home_size") - 1).alias("neighbours")
        )
        outside_home = _find_cooccurring_pairs(self._memberships).filter(
            F.col("in_home") == 0
        )
        counts = in_home.union(outside_home.select("member", F.lit(1)))
        return counts.groupBy("member").agg(F.sum("neighbours").alias("neighbours"))

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute PageRank as (member, score), with edges weighted by the number of shared groups.

        Scores are initialized uniformly. Isolated members (dangling nodes) redistribute their score
        to all members. Their score always equals the base score, so it is tracked as one scalar.
        """
        uniform_score = 1 / max(self._member_count, 1)
        # Pool edges are static, so cache one copy per join, partitioned by that join's keys.
        edges = materialize(self._pools())
        by_member, by_pool = (
            edges.repartition(key, f"{key}_salt").persist() for key in _POOL_KEYS
        )
        scores = self.members.filter(F.col("strength") > 0).select(
            "member",
            "strength",
            salt_count(F.col("groups")).alias("member_salts"),
            F.lit(uniform_score).alias("score"),
        )
        base_score = uniform_score
        for iteration in range(1, iterations + 1):
            base_score = (
                1 - damping + damping * self._isolated_count * base_score
            ) * uniform_score
            propagated = _propagate_scores(scores, by_member, by_pool)
            scores = propagated.withColumn(
                "score", base_score + damping * F.col("score")
            )
            if iteration % _ITERATIONS_PER_JOB == 0 or iteration == iterations:
                scores = materialize(scores)
        by_member.unpersist()
        by_pool.unpersist()
        isolated = self.members.filter(F.col("strength") == 0).select(
            "member", F.lit(base_score)
        )
        return scores.select("member", "score").union(isolated)

    def _pools(self) -> DataFrame:
        """Build the bipartite member-pool edges used to propagate scores, salted on both keys.

        Each group has a pool that sums its members' contributions. That sum includes a member's
        own contribution, so each member also has a private pool whose negative weight cancels it.
        """
        group_edges = self._memberships.withColumns(
            {"pool": F.concat(F.lit("g"), "group"), "weight": F.lit(1)}
        )
        self_edges = self.members.withColumns(
            {
                "pool": F.concat(F.lit("m"), "member"),
                "weight": -F.col("groups"),
                "size": F.lit(1),
            }
        )
        edges = (
            group_edges.drop("group")
            .unionByName(self_edges)
            .filter(F.col("strength") > 0)
        )
        member_salts = salt_count(F.col("groups"))
        pool_salts = salt_count(F.col("size"))
        return edges.select(
            "member",
            "strength",
            member_salts.alias("member_salts"),
            assign_salt(member_salts, "pool").alias("member_salt"),
            "pool",
            "weight",
            pool_salts.alias("pool_salts"),
            assign_salt(pool_salts, "member").alias("pool_salt"),
        )


def _propagate_scores(
    scores: DataFrame, by_member: DataFrame, by_pool: DataFrame
) -> DataFrame:
    """Replace each member's score with the sum of its neighbours' contributions."""
    contributions = scores.select(
        "member",
        explode_salts("member_salts").alias("member_salt"),
        (F.col("score") / F.col("strength")).alias("payment"),
    )
    pool_totals = (
        by_member.join(contributions, ["member", "member_salt"])
        .groupBy("pool", "pool_salts")
        .agg(F.sum("payment").alias("paid_in"))
        .select("pool", explode_salts("pool_salts").alias("pool_salt"), "paid_in")
    )
    return (
        by_pool.join(pool_totals, ["pool", "pool_salt"])
        .groupBy("member", "strength", "member_salts")
        .agg(F.sum(F.col("weight") * F.col("paid_in")).alias("score"))
    )


def _find_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Find pairs that co-occur outside the member's home group, and count all their shared groups.

    A member's home (largest) group is never expanded into pairs, only probed for partners found in
    other groups. This still finds every pair with at least two shared groups, while the cost of a
    very large group that is home to all its members stays linear. The other groups are split into
    blocks to spread them across tasks.
    """
    num_blocks = salt_count(F.col("size"), MEMBERS_PER_BLOCK)
    partner = F.struct(
        F.col("member").alias("partner"), F.col("groups").alias("partner_groups")
    )
    blocks = memberships.groupBy(
        "group", assign_salt(num_blocks, "member").alias("block")
    ).agg(F.collect_list(partner).alias("roster"))
    non_home_memberships = memberships.filter(F.col("group") != F.col("home")).select(
        "member", "groups", "home", "group", explode_salts(num_blocks).alias("block")
    )
    non_home_pairs = (
        non_home_memberships.join(blocks, ["group", "block"])
        .select("member", "groups", "home", F.inline("roster"))
        .filter(F.col("member") != F.col("partner"))
        .groupBy("member", "groups", "home", "partner", "partner_groups")
        .agg(F.count("*").alias("outside"))
    )
    home_lookup = memberships.select("group", "member", F.lit(1)).toDF(
        "home", "partner", "in_home"
    )
    pairs = non_home_pairs.join(home_lookup, ["home", "partner"], "left").fillna(
        0, "in_home"
    )
    return pairs.withColumn("shared", F.col("outside") + F.col("in_home"))
