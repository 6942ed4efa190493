"""Test substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from chartlake.llm import queries, queries_sql
from chartlake.llm.substrings import (
    DIFFERENCE_COVERS,
    DifferenceCover,
    remove_duplicate_substrings,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    random_words,
    split,
    sql_row_counts,
)


def brute_force_substring_dedup(rows, window):
    seen, expected = set(), Counter()
    for doc_id, text in sorted(rows):
        words, removed_positions = split(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return expected


def outcome(df):
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split(r.text))) for r in df.collect()
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    residues = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in residues for b in residues} == set(range(period))


def test_20_word_window_uses_period_13_and_8_word_anchors():
    assert (DifferenceCover(20).period, DifferenceCover(20).anchor_words) == (13, 8)


def test_removes_only_full_window_duplicates_at_every_alignment(spark):
    rows = []
    for first_offset in range(13):
        for second_offset in range(13):
            for length in (19, 20):
                passage = random_words((first_offset, second_offset, length), length)
                for offset in (first_offset, second_offset):
                    rows.append(
                        (len(rows), " ".join(random_words(len(rows), offset) + passage))
                    )
    actual = outcome(remove_duplicate_substrings(documents(spark, rows)))
    assert actual == brute_force_substring_dedup(rows, 20)
    assert sum(n_removed for _, _, n_removed, _ in actual) == 13 * 13 * 20


@pytest.mark.parametrize("window", [1, 12, 20, 50])
def test_overlapping_and_edge_case_texts_match_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr("chartlake.llm.chunks.CHUNK_BYTES", 2000)
    rng = random.Random(window)
    shared_words = random_words("stock", 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 70,
        "Ha " * 19,
        " ".join(random_words("long", 30_000) + shared_words),
    ]
    for seed in range(90):
        starts = [rng.randrange(400) for _ in range(4)]
        words = [
            word
            for start in starts
            for word in shared_words[start : start + rng.randrange(70)]
        ]
        texts.append(
            rng.choice(" \n\t").join(words + random_words(seed, 60, vocabulary=2))
        )
    texts += [texts[-1]] * 50
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert outcome(
        remove_duplicate_substrings(documents(spark, rows), window)
    ) == brute_force_substring_dedup(rows, window)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, " x\n\na b c\ty  a b c")])
    row = remove_duplicate_substrings(docs_df, window=3).filter("doc_id = 2").first()
    assert (row.text, list(map(tuple, row.removed))) == (" x\n\ny  ", [(1, 4), (5, 8)])


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = " ".join(random_words(1, 25))
    other_text = " ".join(random_words(2, 25))
    rows = [
        (None, text),
        *[(7, text)] * 4,
        (7, other_text),
        (9, other_text),
        (9, other_text),
    ]
    deduped_df = remove_duplicate_substrings(documents(spark, rows, partitions=2))
    assert row_counts(deduped_df, "doc_id", "n_removed") == {
        (None, 25): 1,
        (7, 0): 5,
        (9, 25): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_substring_dedup_matches_sql_reference(spark, sample_dir):
    actual = row_counts(queries.substring_dedup(spark, sample_dir))
    assert actual == sql_row_counts(queries_sql.SUBSTRING_DEDUP, sample_dir)
