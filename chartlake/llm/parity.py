"""Shingle sets and parity sketches, computed within each task of the Jaccard join.

A parity sketch is a bit vector in which each shingle flips the bit indexed by its hash. Shared
shingles cancel, so the Hamming distance of two sketches is at most the symmetric difference of
their sets. Two forms are used. The wide sketch has a bit for every 64-bit hash and is split into
segments, each stored as one *cell*: the XOR of the indices of its set bits. The folded sketch has a
few bits per shingle and is compared bitwise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlake.llm.chunks import FlattenedWords

# Using more segments than can differ lets a set exclude its most frequent cells from the join.
_SEGMENTS_PER_DIFFERENCE = 1.4
_BAND_GROWTH = 1.5


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity as an exact fraction, with the bounds derived from it."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("a similarity is above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def is_met(self, overlap, size, other_size):
        """Check if sets sharing ``overlap`` elements match. Accepts scalars, arrays or columns."""
        return self.denominator * overlap >= self.numerator * (
            size + other_size - overlap
        )

    def slack(self, size: int) -> int:
        """Return the maximum symmetric difference between a set and a match at least as large."""
        return size * (self.denominator - self.numerator) // self.numerator

    def bands(self, size: int) -> list[int]:
        """Return the upper bounds of the size bands containing a set and all its smaller matches.

        Bands are wide enough that these are the set's own band and at most the one below.
        """
        lower, upper = 0, 1
        while upper < size:
            lower = upper
            upper = max(math.ceil(upper * _BAND_GROWTH), upper + self.slack(upper))
        return [upper, lower] if size <= lower + self.slack(lower) else [upper]


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, lowercasing A-Z.

    A text with fewer words yields a single shingle containing all of them.
    """
    words = FlattenedWords(pc.ascii_lower(texts))
    starts = np.flatnonzero((words.remaining >= width) | (words.index == 0))
    ends = np.cumsum(np.bincount(words.text[starts], minlength=len(texts)))
    return [
        _deduplicate_sorted(hashes)
        for hashes in np.split(words.hash_runs(starts, width), ends[:-1])
    ]


def build_wide_sketches(shingles: np.ndarray, threshold: Threshold) -> list[dict]:
    """Return a set's cells for each of its bands, with how many can differ from a matching set's.

    A matching set therefore shares at least one of any ``slack + 1`` cells.
    """
    sketches = []
    for band in threshold.bands(len(shingles)):
        if slack := threshold.slack(min(len(shingles), band)):
            num_segments = math.ceil(
                (threshold.slack(band) + 1) * _SEGMENTS_PER_DIFFERENCE
            )
            # Seed each cell with its band and segment index so that empty segments don't collide.
            cells = np.arange(num_segments) + (band << 32)
            np.bitwise_xor.at(cells, shingles % num_segments, shingles)
            sketches.append({"slack": slack, "cells": cells})
    return sketches


def find_hamming_candidates(
    left: list[np.ndarray], right: list[np.ndarray], threshold: Threshold
) -> Iterator[tuple[int, int]]:
    """Yield index pairs whose folded sketches are close enough that the sets could match."""
    num_bits = 64 * math.ceil(
        np.median([len(shingles) for shingles in left + right]) / 16
    )
    sketches = np.stack([_fold_sketch(shingles, num_bits) for shingles in right])
    sizes = np.array([len(shingles) for shingles in right])
    for left_index, shingles in enumerate(left):
        distance = np.bitwise_count(sketches ^ _fold_sketch(shingles, num_bits)).sum(
            axis=1, dtype=np.int64
        )
        distance = np.maximum(distance, abs(sizes - len(shingles)))
        max_overlap = (sizes + len(shingles) - distance) // 2
        for right_index in np.flatnonzero(
            threshold.is_met(max_overlap, sizes, len(shingles))
        ):
            yield left_index, right_index


def _fold_sketch(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    parities = np.bincount(shingles % num_bits, minlength=num_bits) % 2
    return np.packbits(parities).view(np.uint64)


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
