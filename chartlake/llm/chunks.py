"""Helpers for processing text in Arrow tasks, in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 * 1024 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping[str, Any]], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of rows containing about ``CHUNK_BYTES`` of ``text`` each.

    ``func`` must return the columns of ``schema`` keyed by name. A text is never split across
    chunks, regardless of its length.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks containing about ``size`` bytes of ``text`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(lengths, dtype=np.int64) // size, prepend=-1)
        )
        for start, end in pairwise([*starts, len(lengths)]):
            yield batch.slice(start, end - start)


class FlattenedWords:
    """Words from a batch of texts, flattened into arrays with one element per word.

    ``text`` is the index of the word's source text, ``index`` is its position in that text, and
    ``remaining`` is the number of words left in that text, including the word itself.
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        self.text = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        self.per_text = np.bincount(self.text, minlength=len(texts))
        self.remaining = np.cumsum(self.per_text)[self.text] - np.arange(len(self.text))
        self.index = self.per_text[self.text] - self.remaining

        encoded = tokens.filter(is_word).cast(pa.large_binary()).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_128_digest, distinct_words))
        self._halves = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        self._spelling = encoded.indices.to_numpy()

    def hash_runs(
        self, starts: np.ndarray, ngram_size: int, half: int = 0
    ) -> np.ndarray:
        """Compute 64-bit hashes of the word n-grams at ``starts``, truncated at text boundaries.

        ``half`` (0 or 1) selects one of two independent hashes that together form a 128-bit digest.
        """
        positions = np.arange(len(self.text)) + self.text * ngram_size
        padded = np.zeros(len(positions) + len(self.per_text) * ngram_size, np.uint64)
        padded[positions] = self._halves[self._spelling, half]
        padded_starts = positions[starts]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(ngram_size):
            hashes += padded[offset:][padded_starts]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return hashes.view(np.int64)
