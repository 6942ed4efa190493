"""Byte-level BPE implemented as Spark expressions over a literal rank map.

Texts are pre-tokenized into words with a regex. Each word is encoded by a fold over its bytes that
merges the lowest-ranked adjacent pair at each step. Word frequencies are counted first, and the
most frequent words, up to a byte budget, are encoded once and broadcast. The remaining words are
encoded inline. This avoids shuffling texts or exploding tokens into rows.
"""

import base64
import heapq
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.functions.constants import collection_literal
from chartlake.llm.chunks import iter_text_chunks
from chartlake.llm.columns import let, null_to_empty, hide_from_plan
from chartlake.sources.scratch import materialize, scratch_scope

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A word has at most one token id per byte, so the broadcast cache is at most 13 times this size.
WORD_CACHE_BYTES = 8 * 1024 * 1024
# The fold is quadratic in word length, so longer words use an equivalent heap-based merge.
MAX_FOLD_WORD_LENGTH = 256
_CHUNK_BYTES = 8 * 1024 * 1024
_WORD_LIST_TYPE = pa.list_(pa.string())
_START_BITS = 9
_NO_MERGE = 2 ** (31 - _START_BITS) - 1
_PIECES_PER_BUCKET = 4


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from byte-level tokens to merge ranks, which also serve as token ids.

    Any space in a match of ``pattern`` must start the match or be part of a whitespace run, as in
    standard pre-tokenization patterns.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a piece for each of the 256 bytes"
            )
        if self.size > _NO_MERGE:
            raise ValueError(f"ranks must stay below {_NO_MERGE}")

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def size(self) -> int:
        """The maximum token id plus one."""
        return max(self.ranks.values()) + 1

    def encode_word(self, word: Column) -> Column:
        """Encode a word of at most ``MAX_FOLD_WORD_LENGTH`` bytes as token ids.

        Each byte is represented as one Latin-1 character. The fold's accumulator holds one integer
        per part plus an end-of-word sentinel. The high bits store the rank of merging the part with
        the next, and the low bits store its start position, so the minimum identifies the leftmost
        lowest-ranked merge.
        """
        # Spark map lookups are linear scans, so split the map into small hash buckets.
        buckets = [{} for _ in range(len(self.ranks) // _PIECES_PER_BUCKET)]
        for token, rank in self.ranks.items():
            chars = token.decode("latin-1")
            buckets[zlib.crc32(chars.encode()) % len(buckets)][chars] = rank

        def apply_merges(rank_table: Column, chars: Column) -> Column:
            def lookup_rank(token: Column) -> Column:
                return rank_table[F.crc32(token.cast("binary")) % len(buckets)][token]

            def pack_part(start: Column, pair_bytes: Column) -> Column:
                rank = F.coalesce(
                    lookup_rank(chars.substr(start, pair_bytes)), F.lit(_NO_MERGE)
                )
                return F.shiftleft(rank, _START_BITS).bitwiseOR(start)

            def merge_pair(parts: Column, best: Column) -> Column:
                def update_rank(part: Column, i: Column) -> Column:
                    start = _unpack_start(parts[i])
                    updated = pack_part(
                        start, _unpack_start(F.get(parts, i + 3)) - start
                    )
                    is_affected = (parts[i] == best) | (parts[i + 1] == best)
                    return F.when(is_affected, updated).otherwise(part)

                merged_parts = F.transform(F.array_remove(parts, best), update_rank)
                return F.when(best < _NO_MERGE << _START_BITS, merged_parts).otherwise(
                    parts
                )

            def merge_best_pair(parts: Column, _: Column) -> Column:
                return let(F.array_min(parts), lambda best: merge_pair(parts, best))

            def to_ids(parts: Column) -> Column:
                def lookup_id(next_part: Column, i: Column) -> Column:
                    start = _unpack_start(parts[i])
                    return lookup_rank(
                        chars.substr(start, _unpack_start(next_part) - start)
                    )

                return F.transform(F.slice(parts, 2, MAX_FOLD_WORD_LENGTH), lookup_id)

            starts = F.sequence(F.lit(1), F.length(chars) + 1)
            byte_parts = F.transform(
                starts, lambda s: pack_part(s, F.when(s < F.length(chars), 2))
            )
            ids = let(
                byte_parts,
                lambda parts: F.aggregate(parts, parts, merge_best_pair, to_ids),
            )
            word_rank = lookup_rank(chars)
            return F.when(word_rank.isNotNull(), F.array(word_rank)).otherwise(ids)

        table = F.array(
            hide_from_plan(collection_literal(buckets, "array<map<string,int>>"))
        )
        return F.zip_with(
            table, F.array(F.decode(word.cast("binary"), "ISO-8859-1")), apply_merges
        )[0]

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, skipping unknown and null ids. Null input returns null."""
        tokens = [""] * self.size
        for token, rank in self.ranks.items():
            tokens[rank] = base64.b64encode(token).decode()

        def concatenate(table: Column) -> Column:
            return _join_bytes(F.transform(ids, lambda rank: F.get(table, rank)))

        return let(
            hide_from_plan(collection_literal(tokens, "array<binary>")), concatenate
        )

    def pack(self, ids: Column | str) -> Column:
        """Serialize token ids as little-endian uint32 values, the format trainers expect."""

        def to_little_endian(rank: Column) -> Column:
            swapped = F.lit(0).cast("long")
            for shift in (0, 8, 16, 24):
                swapped = swapped * 256 + F.shiftright(rank, shift).bitwiseAND(255)
            return F.unhex(F.lpad(F.hex(swapped), 8, "0"))

        return _join_bytes(F.transform(ids, to_little_endian))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, word_cache_bytes: int = WORD_CACHE_BYTES
) -> DataFrame:
    """Encode each text without special tokens.

    Returns one row per input row with ``doc_id``, ``ids`` and ``packed`` (see ``Vocabulary.pack``).
    ``word_cache_bytes`` only affects which words are cached, never the resulting ids.

    Null text is treated as empty and produces no tokens. Rows are encoded independently, so null
    and duplicate document ids have no effect. Other columns are ignored. Empty input returns no
    rows.
    """
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    pattern = vocabulary.pattern
    word_cache = _build_word_cache(texts, vocabulary, word_cache_bytes)
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        (word_cache, vocabulary.ranks)
    )

    def lookup_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, ranks = broadcast_cache.value
        cache = pa.concat_tables(
            pq.ParquetFile(pa.BufferReader(part)).read() for part in parts
        )
        cache = [column.combine_chunks() for column in cache.columns]
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            columns = _encode_cached_words(
                *_pretokenize(chunk["text"], pattern), *cache, ranks
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    def interleave(runs: str, uncached: Column) -> Column:
        return F.array_compact(
            F.flatten(F.zip_with(runs, uncached, lambda a, b: F.array(a, b)))
        )

    fields = StructType.fromDDL(
        "runs array<array<int>>, bytes array<binary>, rare array<string>"
    )
    partial_df = texts.mapInArrow(
        lookup_words, StructType([texts.schema["doc_id"], *fields])
    )
    encoded_df = partial_df.withColumn(
        "rare", F.transform("rare", vocabulary.encode_word)
    )
    packed = interleave("bytes", F.transform("rare", vocabulary.pack))
    return encoded_df.select(
        "doc_id",
        F.flatten(interleave("runs", F.col("rare"))).alias("ids"),
        _join_bytes(packed).alias("packed"),
    )


def merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word in O(n log n) time, producing the same ids as ``Vocabulary.encode_word``."""
    if word in ranks:
        return [ranks[word]]
    # Parts form a doubly linked list keyed by start offset.
    next_start = dict(enumerate(range(1, len(word) + 1)))
    prev_start = dict(zip(next_start.values(), next_start))
    heap = []

    def push_candidate(start: int | None) -> None:
        end = next_start.get(next_start.get(start))
        if end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word)):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if next_start.get(next_start.get(start)) == end:
            del next_start[next_start[start]]
            next_start[start], prev_start[end] = end, start
            push_candidate(start)
            push_candidate(prev_start.get(start))
    return [ranks[word[start:end]] for start, end in next_start.items()]


def _build_word_cache(
    texts: DataFrame, vocabulary: Vocabulary, budget_bytes: int
) -> list[bytes]:
    """Encode the most frequent words within a byte budget and return in-memory Parquet files."""
    spark = texts.sparkSession
    pattern = vocabulary.pattern

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words, word_indices = _pretokenize(chunk["text"], pattern)
            frequencies = np.bincount(word_indices.flatten(), minlength=len(words))
            yield pa.record_batch({"word": words, "uses": frequencies})

    with scratch_scope(spark):
        partial_counts = texts.mapInArrow(count_words, "word string, uses bigint")
        short_words = partial_counts.filter(
            F.octet_length("word") <= MAX_FOLD_WORD_LENGTH
        )
        counts = materialize(
            short_words.groupBy("word").agg(F.sum("uses").alias("uses"))
        )
        bucket = F.floor(F.log2("uses") * 4)
        buckets = (
            counts.groupBy(bucket.alias("level"))
            .agg(F.sum(F.octet_length("word")))
            .collect()
        )
        selected_buckets = []
        for bucket_id, size in sorted(buckets, reverse=True):
            if (budget_bytes := budget_bytes - size) >= 0:
                selected_buckets.append(bucket_id)
        cores = spark.sparkContext.defaultParallelism
        top_words = (
            counts.filter(bucket.isin(selected_buckets))
            .select("word")
            .repartition(cores)
        )
        cache_df = materialize(
            top_words.withColumn("ids", vocabulary.encode_word(F.col("word")))
        )
        parts = spark.read.format("binaryFile").load(
            list(map(unquote, cache_df.inputFiles()))
        )
        return [part.content for part in parts.select("content").toLocalIterator()]


def _pretokenize(texts: pa.Array, pattern: str) -> tuple[pa.Array, pa.ListArray]:
    """Split texts into words and return the distinct words and each text's indices into them.

    A word boundary always precedes a space that is adjacent to a visible ASCII character. Texts are
    split at those positions first, so the regex only has to run on the distinct segments.
    """
    text_offsets = _lengths_to_offsets(pc.binary_length(texts))
    data = pa.concat_arrays([texts]).buffers()[2]
    byte_values = np.frombuffer(data, np.uint8, text_offsets[-1])
    is_visible = (byte_values > 0x20) & (byte_values < 0x7F)
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[1:-2] = (byte_values[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    segments = segments.dictionary_encode()

    distinct = segments.dictionary.to_numpy(zero_copy_only=False)
    matches = pa.array(
        map(tuple, map(regex.compile(pattern).findall, distinct)), _WORD_LIST_TYPE
    )
    words = matches.flatten().dictionary_encode()
    word_indices = pa.ListArray.from_arrays(matches.offsets, words.indices).take(
        segments.indices
    )
    word_offsets = word_indices.offsets.take(np.searchsorted(boundaries, text_offsets))
    return words.dictionary, pa.ListArray.from_arrays(
        word_offsets, word_indices.flatten()
    )


def _encode_cached_words(
    words: pa.Array,
    word_indices: pa.ListArray,
    cached_words: pa.Array,
    cached_ids: pa.ListArray,
    ranks: Mapping[bytes, int],
) -> dict[str, pa.ListArray]:
    """Encode cached words by lookup and oversized words with ``merge_by_heap``.

    For each text, return the words still to be encoded (``rare``) and the token ids before, between
    and after them, both as arrays (``runs``) and as packed binary (``bytes``).
    """
    long_words = words.filter(pc.greater(pc.binary_length(words), MAX_FOLD_WORD_LENGTH))
    long_word_ids = pa.array(
        [merge_by_heap(w.encode(), ranks) for w in long_words.to_pylist()],
        cached_ids.type,
    )
    in_chunk = pc.is_in(cached_words, words)
    cached_words = cached_words.filter(in_chunk)
    cached_ids = cached_ids.filter(in_chunk)
    positions = pc.index_in(words, pa.concat_arrays([cached_words, long_words]))
    encoded = (
        pa.concat_arrays([cached_ids, long_word_ids])
        .take(positions)
        .take(word_indices.flatten())
    )

    misses = np.flatnonzero(encoded.is_null())
    word_offsets = word_indices.offsets.to_numpy()
    miss_offsets = np.searchsorted(misses, word_offsets)
    run_offsets = miss_offsets + np.arange(len(miss_offsets))
    id_offsets = encoded.offsets.to_numpy()[
        np.sort(np.concatenate([word_offsets, misses]))
    ]
    ids = encoded.flatten().to_numpy().astype("<i4", copy=False)
    buffers = [None, pa.py_buffer(id_offsets * 4), pa.py_buffer(ids)]
    packed = pa.Array.from_buffers(pa.binary(), len(id_offsets) - 1, buffers)
    return {
        "runs": pa.ListArray.from_arrays(
            run_offsets, pa.ListArray.from_arrays(id_offsets, ids)
        ),
        "bytes": pa.ListArray.from_arrays(run_offsets, packed),
        "rare": pa.ListArray.from_arrays(
            miss_offsets, words.take(word_indices.flatten().take(misses))
        ),
    }


def _unpack_start(part: Column) -> Column:
    return part.bitwiseAND(2**_START_BITS - 1)


def _lengths_to_offsets(lengths: pa.Array) -> np.ndarray:
    return np.cumulative_sum(lengths.to_numpy(), dtype=np.int32, include_initial=True)


def _join_bytes(parts: Column) -> Column:
    # Spark has no array_join for binary, but joining strings preserves bytes, even invalid UTF-8.
    return F.array_join(parts.cast("array<string>"), "").cast("binary")
