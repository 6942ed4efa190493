"""Exact Jaccard similarity join on word shingles, using pigeonhole filtering of parity sketches.

1. Sketch every document, and collapse identical shingle sets into one *node*.
2. Prune nodes with more unique cells than a matching pair can differ in, as they cannot match.
3. Use each remaining node's rarest cells as *probes* (prefix filtering). Two matching nodes always
   share a probe.
4. Verify each node against its *leader*: the node with the highest mean cell frequency among those
   it shares a probe with. Nodes that match the same leader form a *family* that needs no internal
   comparisons, so a large near-duplicate cluster costs one verification per node. Nodes that do
   not match that leader form an unresolved family.
5. Compare nodes within unresolved families, and across families that share a probe, in blocks of
   bounded size: first by Hamming distance, then exactly. Each comparison emits a spanning forest
   rather than all matching pairs.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.chunks import map_texts
from chartlake.llm.corpus import KEY_COLUMNS, document_key, pack_row
from chartlake.llm.parity import (
    Threshold,
    find_hamming_candidates,
    build_shingle_sets,
    build_wide_sketches,
)
from chartlake.operators.graphs import connected_components
from chartlake.operators.joins import explode_salts, assign_salt, salted_join
from chartlake.operators.ranking import first_per_group
from chartlake.sources.scratch import materialize, materialize_with_cleanup

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCK_SHINGLES = 65_536
_NODES_PER_SALT = 20_000
_SKETCHED = """position bigint, variant int, doc_id bigint, digest binary, n_shingles bigint,
    sketches array<struct<slack: int, cells: array<bigint>>>"""
_FOREST = pa.schema([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    count_links: bool = False,
) -> DataFrame:
    """Find connected components of documents whose shingle sets meet a Jaccard threshold.

    A-Z are lowercased, and a text shorter than a shingle counts as one shingle. Returns one row per
    input row: ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its component.
    ``count_links`` adds ``n_links``, the number of other rows it matches directly. This verifies
    every link, which is quadratic in the size of a near-duplicate group, though spread over tasks.

    Null and blank texts match nothing. ``component_id`` is null only if all ids in the component
    are null. Duplicate rows match like any identical texts, and different texts with the same id
    are compared independently. Other columns are ignored. Empty input returns an empty result.
    """
    groups = _SimilarityJoin(shingle_words, Threshold.of(similarity), count_links).run(
        docs
    )
    component_id = F.col("first.doc_id").alias("component_id")
    return groups.select(
        "doc_id", "n_shingles", component_id, *["n_links"] if count_links else []
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group, preserving all columns."""
    groups = _SimilarityJoin(
        shingle_words, Threshold.of(similarity), count_links=False
    ).run(docs)
    representatives = groups.filter(F.struct(*KEY_COLUMNS, "doc_id") == F.col("first"))
    retained = docs.select(*document_key(), pack_row()).join(
        representatives, KEY_COLUMNS, "left_semi"
    )
    return first_per_group(retained, KEY_COLUMNS, KEY_COLUMNS).select("row.*")


@dataclass(frozen=True)
class _SimilarityJoin:
    shingle_words: int
    threshold: Threshold
    count_links: bool

    def run(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, id, shingle and link counts, and its component's ``first`` row."""
        if self.shingle_words < 1:
            raise ValueError("a shingle has at least one word")
        texts = docs.select(*document_key(), F.col("doc_id").cast("long"), "text")
        return materialize_with_cleanup(docs.sparkSession, lambda: self._steps(texts))

    def _steps(self, texts: DataFrame) -> DataFrame:
        sketched = self._sketch(texts, keep_shingles=False)
        sketched = materialize(
            sketched.withColumn("node", F.monotonically_increasing_id())
        )
        nodes = materialize(
            sketched.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(
                F.min("node").alias("node"),
                F.count("*").alias("copies"),
                F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first"),
            )
        )
        # Shingle sets are larger than the texts, so recompute them for the few remaining nodes.
        candidate_nodes = materialize(_filter_candidate_nodes(sketched, nodes))
        candidate_texts = first_per_group(
            texts.join(candidate_nodes, KEY_COLUMNS), KEY_COLUMNS, KEY_COLUMNS
        )
        shingle_sets = materialize(self._sketch(candidate_texts, keep_shingles=True))

        probes = materialize(_select_prefix_cells(shingle_sets))
        members = materialize(self._families(probes, shingle_sets))
        forests = materialize(
            self._compare(_family_pairs(probes, members), members, shingle_sets)
        )
        edges = (
            members.filter("linked")
            .select("node", "leader")
            .union(forests.drop("links"))
        )
        return _label_rows(sketched, nodes, connected_components(edges), forests)

    def _sketch(self, texts: DataFrame, keep_shingles: bool) -> DataFrame:
        def sketch_batch(batch: pa.RecordBatch) -> dict:
            shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
            return {
                **dict(zip(batch.column_names, batch.columns)),
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "sketches": [
                    build_wide_sketches(shingles, self.threshold)
                    for shingles in shingle_sets
                ],
                "shingles": shingle_sets,
            }

        extra_fields = (
            ", node bigint, copies bigint, shingles array<bigint>"
            if keep_shingles
            else ""
        )
        return map_texts(texts, sketch_batch, _SKETCHED + extra_fields)

    def _families(self, probes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Assign each node that shares a probe a leader, verify the pair and derive its family."""
        rank = F.struct("typicality", F.col("node").alias("leader"))
        buckets = probes.groupBy("cell").agg(
            F.max(rank).alias("best"), F.count("*").alias("nodes")
        )
        assignments = (
            salted_join(probes, buckets.filter(F.col("nodes") > 1), ["cell"])
            .groupBy("node")
            .agg(F.max("best")["leader"].alias("leader"))
        )
        leaders = shingle_sets.select(
            F.col("node").alias("leader"), F.col("shingles").alias("theirs")
        )
        pairs = salted_join(
            materialize(assignments), leaders, ["leader"], rows_per_salt=_NODES_PER_SALT
        ).join(shingle_sets, "node")
        overlap = F.size(F.array_intersect("shingles", "theirs")).cast("long")
        is_match = self.threshold.is_met(overlap, F.col("n_shingles"), F.size("theirs"))
        # Counting links requires every comparison, so treat all families as unresolved.
        verified = pairs.withColumn(
            "linked", F.lit(False) if self.count_links else is_match
        )
        family_id = (F.col("leader") * 2 + F.col("linked").cast("long")).alias("family")
        return verified.select("node", "n_shingles", "leader", "linked", family_id)

    def _compare(
        self, family_pairs: DataFrame, members: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Split families into blocks and compare all block pairs for each pair of families."""
        block_counts = materialize(
            members.groupBy("family").agg(
                F.ceil(F.sum(F.col("n_shingles") + 64) / BLOCK_SHINGLES).alias("parts")
            )
        )
        other_block_counts = block_counts.toDF("other", "other_parts")
        block_pairs = materialize(
            family_pairs.join(block_counts, "family")
            .join(other_block_counts, "other")
            .withColumn("part", explode_salts("parts"))
            .repartition("family", "part", "other")
            .select(
                "family",
                "part",
                "other",
                explode_salts("other_parts").alias("other_part"),
            )
            .filter(
                (F.col("family") != F.col("other"))
                | (F.col("part") <= F.col("other_part"))
            )
        )
        paired_families = block_pairs.select(
            F.explode(F.array("family", "other")).alias("family")
        )
        blocks = (
            salted_join(
                members.select("node", "family"),
                block_counts.join(paired_families.distinct(), "family"),
                ["family"],
            )
            .join(shingle_sets, "node")
            .groupBy("family", assign_salt("parts", "node").alias("part"))
            .agg(F.collect_list(F.struct("node", "copies", "shingles")).alias("left"))
        )
        other_blocks = blocks.toDF("other", "other_part", "right")
        joined = block_pairs.join(blocks, ["family", "part"])
        joined = joined.join(other_blocks, ["other", "other_part"]).select(
            "left", "right"
        )
        return joined.mapInArrow(
            self._span_blocks, "node bigint, root bigint, links bigint"
        )

    def _span_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["left"], batch["right"])
            rows = [
                row
                for left, right in pairs
                for row in self._span(left.values, right.values)
            ]
            yield pa.RecordBatch.from_pylist(rows, _FOREST)

    def _span(self, left: pa.StructArray, right: pa.StructArray) -> list[dict]:
        """Compare two blocks and return each matched node's union-find root and row match count."""
        (left_nodes, left_counts, left_sets), (
            right_nodes,
            right_counts,
            right_sets,
        ) = (
            [list(field.to_numpy(zero_copy_only=False)) for field in block.flatten()]
            for block in (left, right)
        )
        same_block = min(left_nodes) == min(right_nodes)
        parents, link_counts = {}, Counter()

        def find_root(node: int) -> int:
            while (parent := parents.get(node, node)) != node:
                parents[node], node = parents.get(parent, parent), parent
            return node

        for i, j in find_hamming_candidates(left_sets, right_sets, self.threshold):
            left_node = left_nodes[i]
            right_node = right_nodes[j]
            already_connected = not self.count_links and find_root(
                left_node
            ) == find_root(right_node)
            if already_connected or (same_block and left_node >= right_node):
                continue
            overlap = len(
                np.intersect1d(left_sets[i], right_sets[j], assume_unique=True)
            )
            if self.threshold.is_met(overlap, len(left_sets[i]), len(right_sets[j])):
                parents[find_root(left_node)] = find_root(right_node)
                link_counts.update(
                    {left_node: right_counts[j], right_node: left_counts[i]}
                )
        return [
            {"node": node, "root": find_root(node), "links": n}
            for node, n in link_counts.items()
        ]


def _explode_sketches(df: DataFrame) -> DataFrame:
    """Return one row per sketch. A node has at most two, so ``node * 2 + pos`` is a unique id."""
    exploded = df.select("node", F.posexplode("sketches"))
    return exploded.select(
        "node", (F.col("node") * 2 + F.col("pos")).alias("sketch"), "col.*"
    )


def _filter_candidate_nodes(sketched: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep nodes that have a sketch with at most ``slack`` cells unique to that node."""
    # A cell is unique to a node if it occurs once per duplicate of that node and nowhere else.
    unique_cell_counts = (
        _explode_sketches(sketched)
        .select("sketch", F.explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(F.min("sketch").alias("sketch"), F.count("*").alias("copies"))
        .groupBy("sketch", "copies")
        .agg(F.count("*").alias("own_cells"))
    )
    return (
        nodes.join(_explode_sketches(sketched).drop("cells"), "node")
        .join(unique_cell_counts, ["sketch", "copies"], "left")
        .filter(F.zeroifnull("own_cells") <= F.col("slack"))
        .select("first.position", "first.variant", "node", "copies")
        .distinct()
    )


def _select_prefix_cells(shingle_sets: DataFrame) -> DataFrame:
    """Select the shared cells among each sketch's ``slack + 1`` rarest cells (its prefix).

    All sketches use the same cell order, so two that differ in at most ``slack`` cells share a
    prefix cell. ``typicality`` is the mean frequency of the node's cells.
    """
    cells = _explode_sketches(shingle_sets).select(
        "node", "sketch", "slack", F.explode("cells").alias("cell")
    )
    shared_cells = (
        cells.groupBy("cell")
        .agg(F.count("*").alias("nodes"))
        .filter(F.col("nodes") > 1)
    )
    cells_with_counts = salted_join(cells, shared_cells, ["cell"], "left").fillna(
        1, "nodes"
    )
    frequency_window = Window.partitionBy("node", "sketch").orderBy("nodes", "cell")
    return (
        cells_with_counts.withColumn(
            "typicality", F.avg("nodes").over(Window.partitionBy("node"))
        )
        .withColumn("place", F.row_number().over(frequency_window))
        .filter((F.col("place") <= F.col("slack") + 1) & (F.col("nodes") > 1))
        .select("node", "cell", "typicality")
    )


def _family_pairs(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Return the (family, other) pairs that may contain undiscovered matches."""
    family_cells = (
        probes.join(members, "node")
        .groupBy("cell", "family")
        .agg((F.count_if(~F.col("linked")) > 1).alias("unsettled"))
    )
    other_cells = family_cells.toDF("cell", "other", "other_unsettled")
    needs_self_join = (
        (F.col("family") == F.col("other"))
        & F.col("unsettled")
        & F.col("other_unsettled")
    )
    pairs = family_cells.join(other_cells, "cell").filter(
        (F.col("family") < F.col("other")) | needs_self_join
    )
    return pairs.select("family", "other").distinct()


def _label_rows(
    sketched: DataFrame, nodes: DataFrame, components: DataFrame, forests: DataFrame
) -> DataFrame:
    """Label each row with its component's first document and its link count."""
    linked_nodes = materialize(nodes.join(components, "node"))
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first").alias("first")
    )
    isolated_duplicates = nodes.filter(F.col("copies") > 1).join(
        components, "node", "left_anti"
    )
    labels = (
        salted_join(linked_nodes.drop("first"), representatives, ["component"])
        .drop("component")
        .unionByName(isolated_duplicates)
        .join(
            forests.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .select(
            "digest",
            "first",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    rows = sketched.select(*KEY_COLUMNS, "doc_id", "n_shingles", "digest", "node")
    return salted_join(rows, labels, ["digest"], "left").select(
        *KEY_COLUMNS,
        "doc_id",
        "n_shingles",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("first", F.struct(*KEY_COLUMNS, "doc_id")).alias("first"),
    )
