"""Substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period in which every residue is the difference of
two members. Wherever two equal windows start, some shift below the period therefore moves both
starts onto the cover. So it is enough to hash short *anchors* at the covered positions (4 in 13 for
windows of 20 words): every duplicate window contains an anchor that occurs twice. Only those
anchors are then extended to the full windows around them.

There is no pairwise comparison. Each occurrence is compared with the earliest one, and each task
resolves duplicates within its own chunk, so a passage found in every document does not cause skew.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.chunks import FlattenedWords, map_texts
from chartlake.llm.columns import null_to_empty, words_with_whitespace
from chartlake.llm.corpus import KEY_COLUMNS, document_key
from chartlake.sources.scratch import materialize_with_cleanup

WINDOW_WORDS = 20
# Perfect difference sets by period: the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors often match by chance, which costs time but does not affect the result.
_MIN_ANCHOR_WORDS = 8
_ANCHOR_SCHEMA = "settled boolean, position bigint, variant int, hash bigint, start int"
_WINDOW_SCHEMA = "settled boolean, position bigint, variant int, hash bigint, check bigint, start int"


@dataclass(frozen=True)
class DifferenceCover:
    """Defines the anchor positions in a text for a given window length."""

    window: int

    @property
    def period(self) -> int:
        return max(
            p
            for p in DIFFERENCE_COVERS
            if p == 1 or self.window - p + 1 >= _MIN_ANCHOR_WORDS
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Windows come from the original input and are compared by 128-bit digest. Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (word spans, end exclusive) and
    ``text``, the remaining text with its whitespace preserved.

    A null text is treated as empty, and a text shorter than the window is unchanged. Null ids sort
    last. Duplicate rows count as one document and get the same result; different texts with the
    same id are ordered deterministically. Other columns are ignored. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    cover = DifferenceCover(window)
    texts = docs.select(*document_key(), "doc_id", null_to_empty("text").alias("text"))
    anchors = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_shared_anchors(texts, cover)
    )
    duplicates = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_spans(texts, anchors, cover)
    )

    removed = F.coalesce(
        "removed", F.array().cast(duplicates.schema["removed"].dataType)
    )
    with_spans = texts.join(duplicates, KEY_COLUMNS, "left").select(
        "doc_id",
        "text",
        words_with_whitespace("text").alias("words"),
        removed.alias("removed"),
    )
    num_removed = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    remaining_text = F.when(
        F.size("removed") > 0, _remove_spans(F.col("words"), F.col("removed"))
    )
    return with_spans.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        num_removed.cast("long").alias("n_removed"),
        "removed",
        remaining_text.otherwise(F.col("text")).alias("text"),
    )


def _find_shared_anchors(texts: DataFrame, cover: DifferenceCover) -> DataFrame:
    """Return, per document, the start offsets of the anchors that also occur elsewhere."""
    anchors = map_texts(
        texts.drop("doc_id"), partial(_hash_anchors, cover), _ANCHOR_SCHEMA
    )
    occurrences = F.count("*").over(Window.partitionBy("hash"))
    shared = anchors.withColumn("shared", F.col("settled") | (occurrences > 1)).where(
        "shared"
    )
    return shared.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("start")).alias("anchors")
    )


def _find_duplicate_spans(
    texts: DataFrame, anchors: DataFrame, cover: DifferenceCover
) -> DataFrame:
    """Return, per document, the word spans covered by windows that have an earlier occurrence."""
    with_anchors = texts.drop("doc_id").join(anchors, KEY_COLUMNS)
    windows = map_texts(with_anchors, partial(_extend_anchors, cover), _WINDOW_SCHEMA)
    rank = F.rank().over(
        Window.partitionBy("hash", "check").orderBy(*KEY_COLUMNS, "start")
    )
    duplicates = windows.withColumn("later", F.col("settled") | (rank > 1)).where(
        "later"
    )
    starts = duplicates.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )
    return starts.select(
        *KEY_COLUMNS, _merge_windows(F.col("starts"), cover.window).alias("removed")
    )


def _hash_anchors(
    cover: DifferenceCover, chunk: pa.RecordBatch
) -> dict[str, np.ndarray]:
    words = FlattenedWords(chunk["text"])
    is_covered = np.isin(words.index % cover.period, DIFFERENCE_COVERS[cover.period])
    has_enough_words = (words.remaining >= cover.anchor_words) & (
        words.per_text[words.text] >= cover.window
    )
    starts = np.flatnonzero(is_covered & has_enough_words)
    hashes = pd.DataFrame({"hash": words.hash_runs(starts, cover.anchor_words)})
    return _build_occurrence_rows(
        chunk, words, starts, hashes, settled=hashes.duplicated(keep=False)
    )


def _extend_anchors(
    cover: DifferenceCover, chunk: pa.RecordBatch
) -> dict[str, np.ndarray]:
    """Hash each window that has a shared anchor within its first ``period`` words."""
    sorted_keys = (
        chunk.select(KEY_COLUMNS).to_pandas().drop_duplicates().sort_values(KEY_COLUMNS)
    )
    chunk = chunk.take(sorted_keys.index.to_numpy())
    words = FlattenedWords(chunk["text"])
    text_offsets = np.cumsum(words.per_text) - words.per_text
    anchors = chunk["anchors"].flatten().to_numpy()
    anchors = anchors + text_offsets[chunk["anchors"].value_parent_indices().to_numpy()]
    is_candidate = np.zeros(len(words.text), bool)
    for shift in range(cover.period):
        is_candidate[anchors[words.index[anchors] >= shift] - shift] = True
    starts = np.flatnonzero(is_candidate & (words.remaining >= cover.window))
    hashes = pd.DataFrame(
        {
            "hash": words.hash_runs(starts, cover.window),
            "check": words.hash_runs(starts, cover.window, half=1),
        }
    )
    return _build_occurrence_rows(
        chunk, words, starts, hashes, settled=hashes.duplicated()
    )


def _build_occurrence_rows(
    chunk: pa.RecordBatch,
    words: FlattenedWords,
    starts: np.ndarray,
    hashes: pd.DataFrame,
    settled: pd.Series,
) -> dict[str, np.ndarray]:
    """Build the rows to shuffle, salting all but the first occurrence of each hash in the chunk."""
    salt = np.where(hashes.duplicated(), starts, 0)
    return {
        **{name: chunk[name].to_numpy()[words.text[starts]] for name in KEY_COLUMNS},
        **{name: hashes[name].to_numpy() ^ salt for name in hashes},
        "start": words.index[starts].astype(np.int32),
        "settled": settled.to_numpy(),
    }


def _merge_windows(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be sorted."""
    first_starts = F.filter(
        starts, lambda s, i: (i == 0) | (s > F.get(starts, i - 1) + window)
    )
    last_index = F.size(starts) - 1
    last_starts = F.filter(
        starts, lambda s, i: (i == last_index) | (F.get(starts, i + 1) > s + window)
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda a, b: F.struct(a.alias("start"), (b + window).alias("end")),
    )


def _remove_spans(words: Column, spans: Column) -> Column:
    """Rebuild the text from the words outside ``spans``, which must be sorted and non-empty."""

    def get_words_after(span: Column, i: Column) -> Column:
        stop = F.coalesce(F.get(spans, i + 1)["start"], F.size(words))
        return F.slice(words, span["end"] + 1, stop - span["end"])

    head = F.slice(words, 1, spans[0]["start"])
    return F.array_join(
        F.concat(head, F.flatten(F.transform(spans, get_words_after))), ""
    )
