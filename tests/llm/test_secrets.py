"""Tests for secret detection. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest

from chartlake.llm import queries
from chartlake.llm.secrets import ENCODINGS, find_secrets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    row_counts,
    documents,
    sql_row_counts,
)

KINDS = ("assign", "access", "hex")
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
NAME_PARTS = """get set user name file path buffer reader stream table index value count handler
    request response factory service config manager item list node parent window""".split()


def find_regex_spans(text):
    assignments = [
        m for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A) if len(m[2]) >= 6
    ]
    access_keys = [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    hex_strings = [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    spans = [
        (m.start(), n, m.end())
        for n, matches in enumerate([assignments, access_keys, hex_strings])
        for m in matches
    ]
    return [(KINDS[n], start, end) for start, n, end in sorted(spans)]


def detect_spans(spark, texts):
    spans_by_doc = dict(find_secrets(documents(spark, enumerate(texts))).collect())
    return [list(map(tuple, spans_by_doc[doc_id])) for doc_id in range(len(texts))]


def test_known_patterns_match_regex_reference(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "ſecret",
        "Passwd",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
    ]
    parts += ["AKIA", "EXAMPLE0", "0123456789ab", "abcde", "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        "secret:token:abcdefgh",
        "é😀 " + "0f" * 12,
        "token=abcdef " * 3000,
    ]
    texts += ["".join(rng.choices(parts, k=300)) for _ in range(200)]
    actual = [
        [span for span in spans if span[0] in KINDS]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == [find_regex_spans(text or "") for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(KINDS)


def test_flags_random_strings_but_not_identifiers(spark):
    rng = random.Random(1)
    alphabets = ["".join(char_classes) for char_classes in ENCODINGS.values()]
    lengths = [22, 32, 40, 64, 200] * 20
    keys = [
        "".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in lengths
    ]
    identifiers = []
    for i in range(200):
        parts = rng.sample(NAME_PARTS, 6)
        identifiers += [
            "".join(map(str.title, parts)),
            "_".join(parts),
            f"{'/'.join(parts)}/v{i}",
        ]
    flagged = [
        bool(spans)
        for spans in detect_spans(spark, [f"see {s} here" for s in keys + identifiers])
    ]
    assert sum(flagged[: len(keys)]) >= 0.94 * len(keys)
    assert sum(flagged[len(keys) :]) <= 0.03 * len(identifiers)


def test_randomness_checks_add_spans_only_outside_known_patterns(spark):
    key = "q7Zr2LxV9mTb4KcW1nHs8YdG3pFj"
    texts = [
        f"token={key} {key}",
        "ab12" * 20,
        "Ab1" * 100_000,
        "1234567890-0987654321",
    ]
    assert detect_spans(spark, texts) == [
        [("assign", 0, 34), ("random", 35, 63)],
        [("hex", 0, 80)],
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("before", "key", "after"),
    [
        ("😀 example.com/web_hooks/", "cjnwjv1Swet7TFXZ0DHul9n8c70sCDysHxXgCwgx", ""),
        ("example.com/web_hooks/", "q7Zr2LxV9m-Tb4KcW1nHs_8YdG3pFj", "/status"),
        ("backup_signing-", "q7Zr2LxV9m/Tb4KcW1nHs+8YdG3pFj", " here"),
        (
            "example.com/services/incoming/messages/channel/general/",
            "q7Zr2LxV9mTb4KcW1nHs",
            "",
        ),
        ("the seed is ", "K5QZ2WMD7HXA3RTF", "."),
    ],
)
def test_detects_full_span_of_short_keys_and_keys_in_paths(spark, before, key, after):
    actual = detect_spans(
        spark, [before + key + after, before + "response_handler/v2" + after]
    )
    assert actual == [[("random", len(before), len(before + key))], []]


def test_overlapping_matches_produce_one_span(spark):
    rng = random.Random(2)
    keys = ["".join(rng.choices("".join(ENCODINGS["base62"]), k=30)) for _ in range(6)]
    overlapping = "{}/{}_{}".format(*keys)
    assignment = "token=" + "/web_hooks/".join(keys)
    assert detect_spans(spark, [overlapping, assignment]) == [
        [("random", 0, len(overlapping))],
        [("assign", 0, len(assignment))],
    ]


def test_preserves_rows_with_null_or_duplicate_ids(spark):
    result_df = find_secrets(
        documents(spark, [(None, "token=abcdef"), (1, None), (1, None)])
    )
    assert row_counts(result_df.selectExpr("doc_id", "size(spans)")) == {
        (None, 1): 1,
        (1, 0): 2,
    }
    assert_no_python_udfs(result_df)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_secret_scan_counts_and_hashes_known_pattern_spans(spark, sample_dir):
    expected = Counter()
    for doc_id, text in sql_row_counts(
        "SELECT doc_id, text FROM documents", sample_dir
    ):
        spans = find_regex_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected[doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()] += 1
    assert row_counts(queries.secret_scan(spark, sample_dir).drop("spans")) == expected
