"""Tests for the parity-sketch Jaccard join, validated against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from chartlake.llm import jaccard, queries, queries_sql
from chartlake.llm.parity import Threshold, find_hamming_candidates, build_wide_sketches
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    random_words,
    sql_row_counts,
)


def brute_force_clusters(rows, shingle_words, similarity):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    components, degrees = {doc_id: doc_id for doc_id in shingles}, Counter()
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and len(a & b) >= Fraction(str(similarity)) * (
            len(a) + len(b) - len(a & b)
        ):
            degrees.update([id_a, id_b])
            low, high = sorted([components[id_a], components[id_b]])
            components = {
                key: low if label == high else label
                for key, label in components.items()
            }
    return [
        (key, len(shingles[key]), components[key], degrees[key]) for key in shingles
    ]


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_words(
            rng.random(), rng.randrange(2)
        )
    return words


@pytest.fixture(scope="module")
def tangled():
    """Build short and long texts, a transitive chain, a near-threshold cluster and shared boilerplate."""
    rng = random.Random(0)
    texts = [
        random_words("long", 20_000),
        apply_random_edits(random_words("long", 20_000), rng, 200),
    ]
    for length in [*range(1, 40), 150, 400]:
        base = random_words(length, length)
        texts += [
            base,
            base + ["more"],
            apply_random_edits(base, rng, 1 + length // 40),
        ]
    texts += [
        random_words("chain", 300)[start : start + 100] for start in range(0, 200, 4)
    ]
    texts += [
        apply_random_edits(random_words("crowd", 120), rng, rng.randrange(7))
        for _ in range(150)
    ]
    texts += [
        random_words("boilerplate", 60) + random_words(suffix_len, suffix_len)
        for suffix_len in range(40)
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Éa",
        "éa",
    ]
    return list(zip(rng.sample(range(-999, 999), len(texts)), texts))


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9, 0.97])
def test_sets_exactly_at_threshold_pass_both_filters(similarity):
    threshold = Threshold.of(similarity)
    rng = np.random.default_rng(0)
    for size in range(1, 400):
        if slack := threshold.slack(size):
            superset = rng.integers(-(2**63), 2**63, size + slack)
            [subset_sketch, *_] = build_wide_sketches(superset[:size], threshold)
            superset_cells = [
                sketch["cells"] for sketch in build_wide_sketches(superset, threshold)
            ]
            assert (
                len(
                    np.setdiff1d(subset_sketch["cells"], np.concatenate(superset_cells))
                )
                <= subset_sketch["slack"]
            )
            assert list(
                find_hamming_candidates([superset[:size]], [superset], threshold)
            ) == [(0, 0)]


def test_components_match_brute_force(spark, monkeypatch, at_scale, tangled):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 4000)
    groups_df = jaccard.find_near_duplicate_groups(
        documents(spark, tangled), shingle_words=3, similarity=0.9
    )
    assert row_counts(groups_df) == Counter(
        row[:3] for row in brute_force_clusters(tangled, 3, 0.9)
    )


def test_link_counts_match_brute_force(spark, monkeypatch, tangled):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 4000)
    groups_df = jaccard.find_near_duplicate_groups(
        documents(spark, tangled), count_links=True
    )
    assert row_counts(groups_df) == Counter(brute_force_clusters(tangled, 5, 0.8))


def test_large_near_duplicate_cluster_skips_block_comparisons(spark, monkeypatch):
    original_family_pairs = jaccard._family_pairs
    pair_counts = []

    def spy_family_pairs(probes, members):
        pair_counts.append(original_family_pairs(probes, members).count())
        return original_family_pairs(probes, members)

    monkeypatch.setattr(jaccard, "_family_pairs", spy_family_pairs)
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(apply_random_edits(random_words("page", 200), rng, 1)))
        for doc_id in range(600)
    ]
    assert row_counts(
        jaccard.find_near_duplicate_groups(documents(spark, rows)), "component_id"
    ) == {(0,): 600}
    assert pair_counts == [0]


def test_keeps_one_full_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (" ".join(random_words(seed, 80)) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a + " x"),
        (5, text_a + " x"),
        (6, text_a),
        (5, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (8, None), (9, None)]
    docs_df = documents(spark, rows)
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(5, text_a + " x"), (5, text_b), (None, text_c), (8, None), (9, None)]
    assert row_counts(deduped_df, "doc_id", "text") == Counter(expected)


def test_empty_input(spark):
    assert jaccard.find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_jaccard_join_query_matches_reference_sql(spark, sample_dir):
    actual = row_counts(queries.jaccard_join(spark, sample_dir))
    assert actual == sql_row_counts(queries_sql.JACCARD_JOIN, sample_dir)
