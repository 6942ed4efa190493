"""Tests for Merkle fingerprints, validated against a hashlib reference implementation."""

import hashlib
import random
from collections import Counter
from io import StringIO

import pytest
from pyspark.sql import functions as F

from chartlake.llm import merkle
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    row_counts,
    documents,
)

LINES = [f"paragraph {index}\n" for index in range(600)]


def paragraphs(text):
    return StringIO(text or "", newline="\n").readlines()


def root_of(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in paragraphs(text):
        sections[-1] += hash_node("paragraph", line)
        if not line.encode().strip() or hash_node("paragraph", line)[0] in "01":
            sections.append("")
    return hash_node(
        "document",
        "".join(hash_node("section", section) for section in sections if section),
    )


def compare_versions(spark, pairs):
    rows = [(index, *pair) for index, pair in enumerate(pairs)]
    df = spark.createDataFrame(rows, "number int, text string, other string")
    clashing_df = df.withColumns(
        {name: F.lit(0) for name in ("row", "root", "trees", "versions")}
    )
    results = merkle.compare_texts(clashing_df, ["other"]).collect()
    return [row.versions[0] for row in sorted(results, key=lambda row: row.row.number)]


def test_root_hashes_match_iff_texts_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one\n",
        "one\n\n",
        "o\nne",
        "a\nb\n",
        "b\na\n",
        "".join(LINES * 30),
    ]
    rows = [*enumerate(texts), (None, "one"), (3, "one")]
    fingerprints_df = merkle.fingerprint_documents(documents(spark, rows))
    assert row_counts(fingerprints_df, "doc_id", "root") == Counter(
        (doc_id, root_of(text)) for doc_id, text in rows
    )
    assert len(set(map(root_of, texts))) == len({text or "" for text in texts})
    assert_no_python_udfs(fingerprints_df)


def test_inserting_paragraph_preserves_other_section_hashes(spark):
    texts = ["".join(LINES), "".join([*LINES[:5], "new\n", *LINES[5:]])]
    trees = merkle.fingerprint_documents(documents(spark, enumerate(texts))).collect()
    hashes_a, hashes_b = ({section.hash for section in tree.sections} for tree in trees)
    assert len(hashes_a) > 40 and len(hashes_a ^ hashes_b) <= 3


def test_diff_offsets_are_in_code_points(spark):
    pairs = [
        ("😀\nold\nend", "😀\nnewer\nend"),
        ("a\n", "a\na\n"),
        (None, ""),
        ("a", None),
    ]
    actual = [
        (list(map(tuple, diff.removed)), list(map(tuple, diff.added)), diff.likeness)
        for diff in compare_versions(spark, pairs)
    ]
    assert actual == [
        ([(2, 6)], [(2, 8)], 0.5),
        ([], [(2, 4)], pytest.approx(2 / 3)),
        ([], [], 1.0),
        ([(0, 1)], [], 0.0),
    ]


def test_tree_diff_matches_brute_force_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = []
    for _ in range(60):
        lines = rng.choices([*LINES[:40], "\n"], k=rng.randrange(300))
        edited_lines = [
            rng.choice(LINES[:50]) if rng.random() < 0.05 else line for line in lines
        ]
        pairs.append(("".join(lines), "".join(edited_lines[rng.randrange(3) :])))
    for (old, new), diff in zip(pairs, compare_versions(spark, pairs)):
        old_counts = Counter(paragraphs(old))
        new_counts = Counter(paragraphs(new))
        assert (
            Counter(old[start:end] for start, end in diff.removed)
            == old_counts - new_counts
        )
        assert (
            Counter(new[start:end] for start, end in diff.added)
            == new_counts - old_counts
        )


def test_empty_input(spark):
    assert merkle.fingerprint_documents(documents(spark, [])).collect() == []
