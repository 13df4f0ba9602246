"""A hierarchical index for Hamming distance search, based on Tang et al., EDBT 2015.

Fingerprints that are adjacent in Gray code order differ in few of their leading bits. A tree is built
over that order, and each node stores only the bits common to all its fingerprints that its parent does
not already store. A search accumulates the Hamming distance as it descends and prunes a subtree as
soon as the total exceeds the threshold.
"""

from collections.abc import Iterator

import numpy as np

from termgrid.llm.arrays import run_starts

FAN_OUT = 4

# Maximum number of (fingerprint, node) pairs evaluated per batch.
FRONTIER = 2**16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """An index of fingerprints, stored contiguously by group. Searches only match within the same group."""

    def __init__(self, groups: np.ndarray, fingerprints: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), groups))
        self.fingerprints = fingerprints[order]
        self._group_start = run_starts(groups[order])

        # Build the tree bottom-up. Each node has a bit pattern and a mask of the bits compared at that node.
        self._patterns, self._masks = [], []
        and_bits = or_bits = self.fingerprints
        while not self._masks or len(self._masks[-1]) > 1:
            shared_mask = ~(and_bits ^ or_bits)
            if self._masks:
                self._masks[-1] &= ~np.repeat(shared_mask, FAN_OUT)[
                    : len(self._masks[-1])
                ]
            self._patterns.append(and_bits)
            self._masks.append(shared_mask)
            offsets = np.arange(0, len(shared_mask), FAN_OUT)
            and_bits = np.bitwise_and.reduceat(and_bits, offsets)
            or_bits = np.bitwise_or.reduceat(or_bits, offsets)

    def neighbours(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (later, earlier) indices whose fingerprints differ in at most ``max_distance`` bits."""
        all_queries = np.flatnonzero(
            self._group_start < np.arange(len(self.fingerprints))
        )
        stack = [
            (
                len(self._masks) - 1,
                all_queries,
                np.zeros_like(all_queries),
                np.zeros(len(all_queries), np.uint8),
            )
        ]
        while stack:
            level, queries, nodes, distances = stack.pop()
            if len(queries) > FRONTIER:
                stack.append(
                    (level, queries[FRONTIER:], nodes[FRONTIER:], distances[FRONTIER:])
                )
                queries = queries[:FRONTIER]
                nodes = nodes[:FRONTIER]
                distances = distances[:FRONTIER]
            diff_bits = (
                self.fingerprints[queries] ^ self._patterns[level][nodes]
            ) & self._masks[level][nodes]
            distances = distances + np.bitwise_count(diff_bits)
            matches = np.flatnonzero(distances <= max_distance)
            queries = queries[matches]
            nodes = nodes[matches]
            distances = distances[matches]
            if level == 0:
                yield queries, nodes
            elif len(matches):
                children = nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)
                width = FAN_OUT ** (level - 1)
                first = self._group_start[queries] // width
                last = (queries - 1) // width
                parent_idx, child_idx = np.nonzero(
                    (children >= first[:, None]) & (children <= last[:, None])
                )
                stack.append(
                    (
                        level - 1,
                        queries[parent_idx],
                        children[parent_idx, child_idx],
                        distances[parent_idx],
                    )
                )

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a forest of fingerprint pairs with the same connected components as the full neighbour graph."""
        roots = np.arange(len(self.fingerprints))
        for later, earlier in self.neighbours(max_distance):
            while len(unmerged := np.flatnonzero(roots[later] != roots[earlier])):
                later = roots[later[unmerged]]
                earlier = roots[earlier[unmerged]]
                np.minimum.at(
                    roots, np.maximum(later, earlier), np.minimum(later, earlier)
                )
                while ((grandparents := roots[roots]) != roots).any():
                    roots = grandparents
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return self.fingerprints[non_roots], self.fingerprints[roots[non_roots]]
