"""Tests for byte-level BPE, validated against tiktoken and by lossless round trips."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlake.llm import bpe, queries
from tests.llm.samples import EDGE_CASE_TEXTS, row_counts, documents, sql_row_counts

SYMBOLS = "aaeht sn'lrv\n\t1 2.é字😀 \u0085 \x1c\x00́٣Ⅷ"


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.mark.parametrize("shared_word_bytes", [0, 300, 10**6])
def test_token_ids_match_tiktoken_on_every_encoding_path(
    spark, vocabulary, expected_ids, shared_word_bytes
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "it's they'LL   go  \n\n",
        "the cat " * 50_000,
    ]
    texts += ["a" * length for length in (255, 256, 257, 20_000)]
    texts += ["".join(rng.choices(SYMBOLS, k=60)) for _ in range(100)]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "another")]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, shared_word_bytes)
    actual = encoded_df.withColumn("decoded", vocabulary.decode("ids")).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in actual
    ) == Counter(
        (doc_id, tuple(expected_ids(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert all(row.packed == np.array(row.ids, "<u4").tobytes() for row in actual)


@settings(max_examples=500)
@given(st.lists(st.text(SYMBOLS + "    ", max_size=12), min_size=1, max_size=4))
def test_pretokenize_matches_regex_split(texts):
    words, word_indices = bpe._pretokenize(
        pa.array(["skipped", *texts]).slice(1), bpe.SPLIT_PATTERN
    )
    actual = [words.take(indices.values).to_pylist() for indices in word_indices]
    assert actual == [regex.findall(bpe.SPLIT_PATTERN, text) for text in texts]


def test_heap_merge_matches_tiktoken(vocabulary, expected_ids):
    rng = random.Random(1)
    for length in range(1, 600, 7):
        word = "".join(rng.choices("aaehtnéß", k=length))
        assert bpe.merge_by_heap(word.encode(), vocabulary.ranks) == expected_ids(word)


def test_ties_merge_leftmost_first_and_in_vocabulary_words_skip_merging(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 258}
    small_vocab = bpe.Vocabulary(ranks)
    encoded = F.transform(F.lit(["aaa", "xyz", "xyzz"]), small_vocab.encode_word)
    token_ids, decoded = (
        spark.range(1)
        .select(encoded, small_vocab.decode(F.lit([256, 257, 999, 255])))
        .first()
    )
    assert token_ids == [[256, 97], [258], [120, 121, 122, 122]]
    assert decoded == b"aa\xff"


def test_packs_token_ids_as_little_endian_uint32(spark, vocabulary):
    token_ids = [0, 1, 255, 256, 65_535, 65_536, 0x3F80FF, 2**31 - 1]
    [packed] = spark.range(1).select(vocabulary.pack(F.lit([*token_ids, None]))).first()
    assert packed == np.array(token_ids, "<u4").tobytes()


def test_explain_output_omits_vocabulary(spark, capsys):
    queries.tokenize(documents(spark, [(1, "a short text")])).explain("formatted")
    assert len(capsys.readouterr().out) < 20_000


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError):
        bpe.Vocabulary({b"a": 0})


def test_empty_input(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_round_trip_query_hashes_token_ids_and_decoded_text(
    spark, sample_dir, expected_ids
):
    expected = Counter()
    for doc_id, text in sql_row_counts(
        "SELECT doc_id, text FROM documents", sample_dir
    ):
        token_ids = np.array(expected_ids(text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (token_ids.tobytes(), text.encode())
        ]
        expected[doc_id, len(token_ids), *digests] += 1
    assert row_counts(queries.bpe_round_trip(spark, sample_dir)) == expected
