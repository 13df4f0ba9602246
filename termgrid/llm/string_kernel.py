"""Blended presence-bits string kernel for short texts (Ionescu, Popescu and Cahill, 2014).

The kernel counts the character n-grams of length 1 to 4 that two texts share, normalized so that identical texts
score 1. A long text contains nearly every n-gram of its script and would be similar to everything, so texts are
compared in bounded-length segments that together cover every n-gram.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from termgrid.llm.arrays import concat_ranges, run_bounds

MAX_NGRAM_LENGTH = 4
SEGMENT_CHARS = 1024

# An n-gram is identified by the upper 48 bits of a polynomial hash; the lower 16 bits store its segment index.
NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MAX_SEGMENTS = 2**16

NGRAMS_PER_BATCH = 4096


def split_into_segments(text: str) -> list[str]:
    """Lowercase the text, pad it with a space on each side and split it into evenly sized segments.

    Segments overlap just enough to preserve every n-gram. As with n-grams, only presence matters, so
    duplicate segments are dropped.
    """
    padded = f" {text.lower()} "
    num_segments = -(-len(padded) // SEGMENT_CHARS)
    bounds = pairwise(len(padded) * i // num_segments for i in range(num_segments + 1))
    return list(
        dict.fromkeys(
            padded[start : end + MAX_NGRAM_LENGTH - 1] for start, end in bounds
        )
    )


class Presence:
    """Sparse binary matrix recording which n-grams occur in each segment.

    ``grams`` holds the sorted n-gram hashes, and ``sizes`` the number of distinct n-grams per segment.
    """

    def __init__(self, segments: Sequence[str]):
        entries = np.sort(_entries(segments), axis=None)
        entries = entries[run_bounds(entries)[:-1]]
        grams = entries // MAX_SEGMENTS
        self._holders = entries.astype(np.uint16)
        self._offsets = run_bounds(grams)
        self.grams = grams[self._offsets[:-1]]
        self.sizes = np.bincount(self._holders)

    def kernel(self, other: "Presence") -> np.ndarray:
        """Compute the kernel matrix between these segments (rows) and those of ``other`` (columns)."""
        self_indices, other_indices = self._shared_with(other.grams)
        counts = np.zeros((len(self.sizes), len(other.sizes)))
        for batch in _batch_slices(len(self_indices)):
            counts += self._dense(self_indices[batch]).T @ other._dense(
                other_indices[batch]
            )
        return counts / np.sqrt(np.outer(self.sizes, other.sizes))

    def spread(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-segment (dual) coefficients to per-n-gram (primal) weights for ``grams``.

        With these weights, :meth:`times` returns the kernel against these segments multiplied by ``coefficients``.
        """
        scaled = coefficients / np.sqrt(self.sizes)[:, None]
        indices = np.arange(len(self.grams))
        return np.concatenate(
            [
                (self._dense(indices[batch]) @ scaled).astype(np.float32)
                for batch in _batch_slices(len(indices))
            ]
        )

    def times(self, grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Multiply the segments' L2-normalized presence vectors by ``weights``, which align with the sorted ``grams``."""
        self_indices, weight_indices = self._shared_with(grams)
        return (
            self._dense(self_indices).T
            @ weights.take(weight_indices, axis=0)
            / np.sqrt(self.sizes)[:, None]
        )

    def _shared_with(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.searchsorted(grams, self.grams).clip(max=len(grams) - 1)
        self_indices = np.flatnonzero(grams[positions] == self.grams)
        return self_indices, positions[self_indices]

    def _dense(self, gram_indices: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one row per selected n-gram and one column per segment."""
        starts = self._offsets[gram_indices]
        width = len(self.sizes)
        counts = self._offsets[gram_indices + 1] - starts
        matrix = np.zeros(len(gram_indices) * width, np.float32)
        matrix[
            np.repeat(np.arange(0, len(matrix), width), counts)
            + self._holders[concat_ranges(starts, counts)]
        ] = 1
        return matrix.reshape(-1, width)


def _entries(segments: Sequence[str]) -> np.ndarray:
    """Return the n-gram hash packed with its segment index, for each length (rows) and start position (columns)."""
    lengths = np.fromiter(map(len, segments), np.int64)
    code_points = np.frombuffer("".join(segments).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    entries = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.uint64)
    ends = lengths.cumsum()
    entries[0] = (code_points + 1) * NGRAM_HASH_MULTIPLIER
    for prefix_len in range(1, MAX_NGRAM_LENGTH):
        np.add(
            entries[prefix_len - 1, :-prefix_len],
            code_points[prefix_len:],
            out=entries[prefix_len, :-prefix_len],
        )
        entries[prefix_len] *= NGRAM_HASH_MULTIPLIER
        # Replace n-grams that would cross a segment boundary with a duplicate of their leading unigram.
        tail_positions = (ends[:, None] - np.arange(1, prefix_len + 1)).clip(min=0)
        entries[prefix_len, tail_positions] = entries[0, tail_positions]
    entries &= ~np.uint64(MAX_SEGMENTS - 1)
    entries |= np.repeat(np.arange(len(segments), dtype=np.uint64), lengths)
    return entries


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + NGRAMS_PER_BATCH)
        for start in range(0, count, NGRAMS_PER_BATCH)
    ]
