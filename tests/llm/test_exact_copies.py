"""Tests for exact deduplication, covering both the heavy-hitter and regular code paths."""

from collections import Counter

import pytest

from chartlake.llm import exact_copies, queries, queries_sql
from tests.llm.samples import (
    assert_no_python_udfs,
    row_counts,
    documents,
    sql_row_counts,
)

LONG_TEXT = "long " * 200_000
ROWS = [
    *[(1, "a b"), (2, "a\t\x0bb"), (3, " ab "), (None, "a  b"), (4, "a b"), (5, "A b")],
    *[
        (6, None),
        (7, ""),
        (8, "\n"),
        (None, "alone"),
        (9, LONG_TEXT),
        (10, LONG_TEXT + " "),
    ],
    *[(11, "twice")] * 2,
    *[(20, "hot")] * 3,
    *[(doc_id, "hot") for doc_id in range(100, 400)],
    *[(doc_id, f"cold {doc_id}") for doc_id in range(400, 1000)],
]
EXPECTED_ROWS = [
    *[(1, 2, 4, False), (2, 2, 4, True), (3, 2, 4, False), (None, 2, 4, False)],
    *[
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 8, 3, False),
        (7, 8, 3, False),
        (8, 8, 3, True),
    ],
    *[(None, None, 1, True), (9, 10, 2, False), (10, 10, 2, True)],
    *[(11, 11, 2, True), (11, 11, 2, False), (20, 20, 303, True)],
    *[(doc_id, 20, 303, False) for doc_id in (20, 20, *range(100, 400))],
    *[(doc_id, doc_id, 1, True) for doc_id in range(400, 1000)],
]


@pytest.mark.parametrize("counters", [16, exact_copies.COUNTERS])
def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark, counters):
    docs_df = documents(spark, ROWS)
    marked_df = exact_copies.mark_duplicates(docs_df, counters)
    assert row_counts(marked_df, "doc_id", "keep_id", "group_size", "kept") == Counter(
        EXPECTED_ROWS
    )
    deduped_df = exact_copies.drop_duplicates(docs_df, counters)
    assert deduped_df.columns == docs_df.columns
    assert row_counts(deduped_df, "doc_id") == Counter(
        row[:1] for row in EXPECTED_ROWS if row[3]
    )
    assert_no_python_udfs(deduped_df)


def test_finds_heavy_hitter_with_exact_count_using_few_counters(spark):
    candidates_df = exact_copies._materialize_candidates(documents(spark, ROWS))
    group_sizes = [
        row.group_size
        for row in exact_copies.find_heavy_hitters(candidates_df, 16).collect()
    ]
    assert 303 in group_sizes and len(group_sizes) <= 16


def test_empty_input(spark):
    assert exact_copies.mark_duplicates(documents(spark, [])).count() == 0


def test_exact_dedup_query_matches_reference_sql(spark, sample_dir):
    actual = row_counts(queries.exact_dedup(spark, sample_dir))
    assert actual == sql_row_counts(queries_sql.EXACT_DEDUP, sample_dir)
