"""Document fingerprints as three-level Merkle trees: paragraphs, sections and a root.

A paragraph is a line including its line feed. A section ends after a blank line, or after a
paragraph whose hash meets the boundary condition (about one in eight). With this content-defined
chunking, inserting a paragraph changes one section and leaves all other section hashes unchanged.
Equal roots imply equal texts, and a comparison only descends into the sections that differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.columns import let, null_to_empty, prefix_sums


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text's ``root`` hash and its ``sections`` for each input row.

    A null text is treated as empty, with a root but no sections. Rows are fingerprinted
    independently, so null and duplicate ids have no effect. Other columns are ignored. Empty input
    returns an empty result.
    """
    return docs.select("doc_id", tree("text").alias("tree")).select("doc_id", "tree.*")


def compare_texts(df: DataFrame, other_columns: list[str]) -> DataFrame:
    """Compare each row's ``text`` with the texts in its ``other_columns``.

    Returns one row per input row: ``row`` (a struct of all input columns), ``root`` and
    ``versions``. For each other text, ``versions`` holds its ``root``, its similarity to ``text``
    (``likeness``), and the ``removed`` and ``added`` paragraphs as (start, end) code point offsets.
    Similarity is the fraction of both texts covered by shared paragraphs: 1 for equal or reordered
    texts, including empty ones. Null texts are treated as empty. Empty input returns an empty result.
    """
    texts = F.array(*[null_to_empty(name) for name in ("text", *other_columns)])
    trees = df.select(
        F.struct("*").alias("row"), F.transform(texts, tree).alias("trees")
    )
    base_tree = F.col("trees")[0]
    versions = F.transform(
        F.slice("trees", 2, len(other_columns)),
        lambda other: diff_trees(base_tree, other),
    )
    return trees.select(
        "row", base_tree["root"].alias("root"), versions.alias("versions")
    )


def tree(text: Column | str) -> Column:
    """Build a text's Merkle tree: ``root``, ``length``, and ``sections`` (hash and paragraphs)."""

    def build_root(sections: Column) -> Column:
        return F.struct(
            _hash_node("document", F.array_join(sections["hash"], "")).alias("root"),
            F.length(null_to_empty(text)).alias("length"),
            sections.alias("sections"),
        )

    lines = F.regexp_extract_all(null_to_empty(text), F.lit(r"[^\n]+\n?|\n"), 0)
    return let(
        let(let(lines, _build_paragraph_nodes), _build_section_nodes), build_root
    )


def diff_trees(old: Column, new: Column) -> Column:
    """Compute the diff between two Merkle trees. See ``compare_texts`` for the output fields."""

    def get_unmatched_spans(leaves: Column, other_leaves: Column) -> Column:
        unmatched = _multiset_difference(leaves, other_leaves)
        spans = F.transform(
            unmatched,
            lambda leaf: F.struct(
                leaf["start"].alias("start"), leaf["end"].alias("end")
            ),
        )
        return F.sort_array(spans)

    def get_candidate_paragraphs(base: Column, other: Column) -> Column:
        empty_if_equal = F.when(
            base["root"] == other["root"], F.slice(base["sections"], 1, 0)
        )
        return F.flatten(
            empty_if_equal.otherwise(
                _multiset_difference(base["sections"], other["sections"])
            )["paragraphs"]
        )

    def build_diff(removed: Column, added: Column) -> Column:
        changed_chars = F.aggregate(
            F.concat(removed, added),
            F.lit(0.0),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        similarity = 1 - changed_chars / F.greatest(
            old["length"].cast("long") + new["length"], F.lit(1)
        )
        return F.struct(
            new["root"].alias("root"),
            similarity.alias("likeness"),
            removed.alias("removed"),
            added.alias("added"),
        )

    def diff_paragraphs(sides: Column) -> Column:
        spans = F.transform(
            sides, lambda side, i: get_unmatched_spans(side, sides[1 - i])
        )
        return let(spans, lambda pair: build_diff(pair[0], pair[1]))

    def diff_sections(trees: Column) -> Column:
        return F.transform(
            trees, lambda base, i: get_candidate_paragraphs(base, trees[1 - i])
        )

    return let(let(F.array(old, new), diff_sections), diff_paragraphs)


def _build_paragraph_nodes(lines: Column) -> Column:
    def build_leaf(line: Column, start: Column) -> Column:
        return F.struct(
            _hash_node("paragraph", line).alias("hash"),
            start.alias("start"),
            (start + F.length(line)).alias("end"),
            line.rlike(r"^\s*\z").alias("blank"),
        )

    start_offsets = F.slice(prefix_sums(F.transform(lines, F.length)), 1, F.size(lines))
    return F.zip_with(lines, start_offsets, build_leaf)


def _build_section_nodes(paragraphs: Column) -> Column:
    def build_section(leaves: Column) -> Column:
        digest = _hash_node("section", F.array_join(leaves["hash"], ""))
        return F.struct(digest.alias("hash"), leaves.alias("paragraphs"))

    boundary_flags = F.transform(
        paragraphs, lambda leaf: leaf["blank"] | (leaf["hash"] < "2")
    )
    return F.transform(_split_after(paragraphs, boundary_flags), build_section)


def _multiset_difference(nodes: Column, other_nodes: Column) -> Column:
    """Remove one node per matching hash in ``other_nodes``, using a sort to group equal hashes."""

    def build_entry(node: Column, i: Column) -> Column:
        return F.struct(node["hash"].alias("hash"), i.alias("i"))

    def drop_matched(group: Column) -> Column:
        other_count = F.size(F.filter(group["i"], lambda i: i < 0))
        return F.slice(group["i"], 2 * other_count + 1, F.size(group))

    def get_unmatched_indices(merged: Column) -> Column:
        boundary_flags = F.transform(
            merged, lambda entry, i: entry["hash"] != F.get(merged, i + 1)["hash"]
        )
        return F.flatten(
            F.transform(_split_after(merged, boundary_flags), drop_matched)
        )

    other_entries = F.transform(other_nodes, lambda node: build_entry(node, F.lit(-1)))
    indices = let(
        F.sort_array(F.concat(F.transform(nodes, build_entry), other_entries)),
        get_unmatched_indices,
    )
    return F.transform(indices, lambda i: nodes[i])


def _split_after(items: Column, boundary_flags: Column) -> Column:
    """Split an array into chunks, each ending at a flagged item or at the last item."""
    last_index = F.size(items) - 1
    end_indices = F.array_compact(
        F.transform(boundary_flags, lambda flag, i: F.when(flag | (i == last_index), i))
    )

    def build_chunks(end_indices: Column) -> Column:
        def build_chunk(end: Column, chunk_index: Column) -> Column:
            start = F.coalesce(F.get(end_indices, chunk_index - 1) + 1, F.lit(0))
            return F.transform(F.sequence(start, end), lambda i: items[i])

        return F.transform(end_indices, build_chunk)

    return let(end_indices, build_chunks)


def _hash_node(level: str, content: Column) -> Column:
    """Hash with a level prefix so a paragraph made of hashes cannot collide with a section."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)
