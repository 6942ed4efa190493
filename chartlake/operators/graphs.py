"""Graph traversal in a number of iterations that grows logarithmically with path length.

Each iteration is materialized before the next and joins through ``LookupTable``, so neither a long
chain nor a high-degree node (even one with a third of all edges) ends up in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import LookupTable
from chartlake.sources.scratch import materialize


def trace_roots(edges: DataFrame) -> DataFrame:
    """Resolve (node, parent) edges to (node, root, depth) by pointer doubling.

    A node is a root if its parent is null or is not a known node. Nodes that lead into a cycle
    have no root and are omitted.
    """
    known_nodes = LookupTable(edges.select(F.col("node").alias("parent")), ["parent"])
    children = known_nodes.join_to(edges.dropna(subset="parent"), "left_semi")
    pointers = children.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(False).alias("arrived"),
    )
    prev_unresolved_count = None
    while True:
        lookup = LookupTable(
            pointers, ["node"], travelling=F.count_if(~F.col("arrived"))
        )
        # Every iteration resolves at least one node, unless all remaining nodes lead into cycles.
        if lookup.measures["travelling"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = lookup.measures["travelling"]
        pointers = lookup.rows.filter("arrived").unionByName(_jump_pointers(lookup))
    roots = edges.join(lookup.rows, "node", "left_anti")
    return (
        lookup.rows.filter("arrived")
        .drop("arrived")
        .unionByName(
            roots.select("node", F.col("node").alias("root"), F.lit(0).alias("depth"))
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component), labelling each non-isolated node with its component's minimum node.

    ``edges`` has two columns, the endpoints of undirected edges. Alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    while True:
        edges = materialize(edges.distinct())
        neighbourhoods = (
            edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
            .groupBy("node")
            .agg(F.min("low").alias("component"), F.count("*").alias("degree"))
        )
        not_in_star = (F.col("component") != F.col("node")) & (F.col("degree") > 1)
        nodes = LookupTable(neighbourhoods, ["node"], unsettled=F.count_if(not_in_star))
        if not nodes.measures["unsettled"]:
            return nodes.rows.select("node", "component")
        large_star = nodes.join_to(edges.withColumnRenamed("low", "node"))
        edges = _small_star(large_star.select("high", F.col("component").alias("low")))


def _jump_pointers(pointers: LookupTable) -> DataFrame:
    """Advance each unresolved node's pointer to its ancestor's pointer. Only roots have none."""
    unresolved = pointers.rows.filter(~F.col("arrived")).select(
        F.col("node").alias("start"),
        F.col("root").alias("node"),
        F.col("depth").alias("so_far"),
    )
    return pointers.join_to(unresolved, "left").select(
        F.col("start").alias("node"),
        F.coalesce("root", "node").alias("root"),
        (F.col("so_far") + F.zeroifnull("depth")).alias("depth"),
        F.coalesce("arrived", F.lit(True)).alias("arrived"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = LookupTable(
        edges.groupBy("high").agg(F.min("low").alias("least")), ["high"]
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return min_neighbours.join_to(edges).select(
        new_high.alias("high"), F.col("least").alias("low")
    )
