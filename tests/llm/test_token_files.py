"""Test the document separator scan against a sequential read of each token file."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.llm.token_files import count_tokens, list_token_files
from tests.llm.samples import row_counts

END_TOKEN_ID = 256


def brute_force_document_spans(file_name, token_ids):
    ends = [pos for pos, token in enumerate(token_ids) if token == END_TOKEN_ID]
    if token_ids and token_ids[-1] != END_TOKEN_ID:
        ends.append(len(token_ids))
    starts = [0] + [end + 1 for end in ends]
    spans = enumerate(zip(starts, ends))
    return [
        (file_name, n, start, end - start, end < len(token_ids))
        for n, (start, end) in spans
    ]


def row_counts_by_file_name(counts_df):
    return row_counts(
        counts_df.withColumn("path", F.url_decode(F.substring_index("path", "/", -1)))
    )


@pytest.mark.parametrize(("width", "block_tokens"), [(2, 7), (4, 64), (2, 10**6)])
def test_merges_document_spans_across_block_boundaries(
    spark, tmp_path, width, block_tokens
):
    rng = random.Random(0)
    tokens_by_file = {
        # The bytes of adjacent tokens 0 and 1 match the separator at an unaligned (odd) offset.
        "mixed.bin": rng.choices([0, 1, 9, END_TOKEN_ID], [5, 5, 5, 1], k=1000),
        "one long document.bin": [9] * 700 + [END_TOKEN_ID],
        "100%.bin": [END_TOKEN_ID] * 15,
        "unterminated.bin": [9] * 6 + [END_TOKEN_ID] + [9] * 121,
        "empty.bin": [],
    }
    for name, token_ids in tokens_by_file.items():
        (tmp_path / name).write_bytes(
            np.array(token_ids, f"<u{width}").tobytes() + b"\x00"
        )
    (tmp_path / "notes.txt").write_text("not tokens")
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), END_TOKEN_ID, width, block_tokens
    )
    expected = [
        row
        for name, token_ids in tokens_by_file.items()
        for row in brute_force_document_spans(name, token_ids)
    ]
    assert row_counts_by_file_name(counts_df) == Counter(expected)


def test_ignores_null_and_duplicate_file_entries(spark, tmp_path):
    path = tmp_path / "a.bin"
    path.write_bytes(np.array([9, 9, END_TOKEN_ID], "<u2").tobytes())
    rows = [
        (path.as_uri(), 6),
        (path.as_uri(), 6),
        (None, 6),
        ("file:/missing.bin", None),
    ]
    files_df = spark.createDataFrame(rows, "path string, length bigint")
    conflicting_cols_df = files_df.withColumns(
        {name: F.lit("x") for name in ("tokens", "block", "ends")}
    )
    assert row_counts_by_file_name(count_tokens(conflicting_cols_df, END_TOKEN_ID)) == {
        ("a.bin", 0, 0, 2, True): 1
    }


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(list_token_files(spark, str(tmp_path)), END_TOKEN_ID).count() == 0
    )


def test_rejects_separator_exceeding_token_width(spark, tmp_path):
    with pytest.raises(ValueError):
        count_tokens(list_token_files(spark, str(tmp_path)), 70_000, width=2)
