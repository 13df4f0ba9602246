"""The in-memory part of a posting-list index, held by every task: centroids and their proximity graph."""

import math
from collections.abc import Callable
from functools import partial

import numpy as np

from termgrid.llm.arrays import run_starts

NUM_NEAREST_NEIGHBOURS = 16
LONG_LINKS = 6
BEAM_WIDTH = 16

# Target number of elements in a temporary matrix.
BLOCK_VALUES = 2**21


def squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances via a matrix product. Rounding error scales with the squared norms."""
    return (
        (rows * rows).sum(axis=1)[:, None]
        - 2 * rows @ columns.T
        + (columns * columns).sum(axis=1)
    )


def paired_distances(
    one: np.ndarray, one_idx: np.ndarray, other: np.ndarray, other_idx: np.ndarray
) -> np.ndarray:
    """Compute the Euclidean distance of each indexed pair of rows directly from their differences."""
    distances = np.empty(len(one_idx))
    block_size = max(2**16 // one.shape[1], 1)
    for start in range(0, len(distances), block_size):
        diffs = (
            one[one_idx[start : start + block_size]]
            - other[other_idx[start : start + block_size]]
        )
        distances[start : start + block_size] = np.sqrt((diffs * diffs).sum(axis=1))
    return distances


def find_nearest_rows(
    vectors: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Return the unordered indices of each vector's ``count`` nearest candidates, found by brute force."""
    block_size = max(BLOCK_VALUES // len(candidates), 1)
    results = []
    for start in range(0, len(vectors), block_size):
        sq_distances = squared_distances(
            vectors[start : start + block_size], candidates
        )
        nearest = (
            sq_distances.argmin(axis=1)[:, None]
            if count == 1
            else sq_distances.argpartition(count - 1, axis=1)
        )
        results.append(nearest[:, :count].copy())
    return np.concatenate(results)


def find_candidate_pairs(
    queries: np.ndarray, vectors: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that may be among each query's ``most`` nearest, allowing for matrix-product rounding error."""
    sq_distances = squared_distances(queries, vectors)
    kth = min(most, len(vectors)) - 1
    tolerance = 1e-12 * (
        (queries * queries).sum(axis=1) + (vectors * vectors).sum(axis=1).max()
    )
    return np.nonzero(
        sq_distances
        <= (np.partition(sq_distances, kth, axis=1)[:, kth] + tolerance)[:, None]
    )


def fit_balanced_centroids(
    sample: np.ndarray, num_lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids for clusters of roughly equal size, ordered so that related clusters are adjacent."""
    centroids = np.array(
        [
            sample[members].mean(axis=0)
            for members in split_into_balanced_clusters(sample, num_lists, rng)
        ]
    )
    for _ in range(3):
        assignments = find_nearest_rows(sample, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=num_lists)[:, None]
        np.add.at(sums, assignments, sample)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def split_into_balanced_clusters(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the row indices of equal-sized clusters, using bisecting k-means with size-constrained splits."""
    if num_clusters == 1:
        return [np.arange(len(points))]
    split_idx = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.standard_normal(points.shape[1])
    for _ in range(6):
        left, right = np.split(
            np.argpartition(points @ direction, split_idx), [split_idx]
        )
        direction = points[right].mean(axis=0) - points[left].mean(axis=0)
    sides = (left, num_clusters // 2), (right, num_clusters - num_clusters // 2)
    return [
        side[members]
        for side, count in sides
        for members in split_into_balanced_clusters(points[side], count, rng)
    ]


def exact_search(
    vectors: np.ndarray, centroids: np.ndarray, ratio: float, least: int, most: float
) -> tuple[np.ndarray, ...]:
    """Like :meth:`CentroidGraph.search`, but compare every vector with every centroid, so none is missed."""
    block_size = max(BLOCK_VALUES // len(centroids), 1)
    return _in_blocks(
        partial(_exact_search, centroids), vectors, block_size, ratio, least, most
    )


class CentroidGraph:
    """Proximity graph linking each centroid to its nearest neighbours and, for connectivity, to adjacent indices.

    Nearest-neighbour links never leave a large, well-separated cluster. Long-range links to the nearest among
    every 4th centroid, every 16th and so on let a search make progress at every scale. When clusters are all
    equidistant, no link guides the search; :meth:`add_entries` adds the missing entry points.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        node_ids = np.arange(len(centroids))
        links = [
            find_nearest_rows(
                centroids, centroids, min(NUM_NEAREST_NEIGHBOURS + 1, len(node_ids))
            )
        ]
        level_ids = node_ids[::4]
        while len(level_ids) > LONG_LINKS > 0:
            links.append(
                level_ids[
                    find_nearest_rows(centroids, centroids[level_ids], LONG_LINKS)
                ]
            )
            level_ids = level_ids[::4]
        self._links = np.column_stack(
            [*links, np.roll(node_ids, 1), np.roll(node_ids, -1)]
        )
        self._entries = node_ids[:: math.isqrt(len(node_ids))]
        self.rows_per_search = max(BLOCK_VALUES // self._links.size, 64)

    def search(
        self, vectors: np.ndarray, ratio: float, least: int, most: float = math.inf
    ) -> tuple[np.ndarray, ...]:
        """Return row indices of ``vectors`` paired with their selected centroids, sorted by row and then distance.

        A centroid is selected if its distance is at most ``ratio`` times that of the nearest one found,
        subject to a minimum of ``least`` and a maximum of ``most`` centroids per vector.
        """
        return _in_blocks(
            self._search, vectors, self.rows_per_search, ratio, least, most
        )

    def exact_search(
        self, vectors: np.ndarray, ratio: float, least: int, most: float = math.inf
    ) -> tuple[np.ndarray, ...]:
        """Compute by brute force the exact result that :meth:`search` approximates."""
        return exact_search(vectors, self.centroids, ratio, least, most)

    def add_entries(
        self, vectors: np.ndarray, ratio: float, least: int, most: float = math.inf
    ) -> bool:
        """Add each centroid that :meth:`search` misses as an entry point, and return whether any was new."""
        initial_count = len(self._entries)
        num_centroids = len(self.centroids)
        for start in range(0, len(vectors), self.rows_per_search):
            block = vectors[start : start + self.rows_per_search]
            exact_rows, exact_ids = self.exact_search(block, ratio, least, most)
            approx_rows, approx_ids = self.search(block, ratio, least, most)
            self._entries = np.union1d(
                self._entries,
                exact_ids[
                    ~np.isin(
                        exact_rows * num_centroids + exact_ids,
                        approx_rows * num_centroids + approx_ids,
                    )
                ],
            )
        return len(self._entries) > initial_count

    def _search(
        self, vectors: np.ndarray, ratio: float, least: int, most: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search for all vectors, expanding every centroid that is selected or in the beam."""
        num_nodes = len(self.centroids)
        visited = np.zeros(len(vectors) * num_nodes, bool)
        frontier = (
            np.arange(len(vectors))[:, None] * num_nodes + self._entries
        ).ravel()
        candidates, distances = frontier[:0], np.zeros(0)
        while len(frontier):
            visited[frontier] = True
            num_existing = len(candidates)
            candidates = np.concatenate([candidates, frontier])
            distances = np.concatenate(
                [
                    distances,
                    paired_distances(
                        vectors,
                        frontier // num_nodes,
                        self.centroids,
                        frontier % num_nodes,
                    ),
                ]
            )
            order = np.lexsort((distances, candidates // num_nodes))
            candidates = candidates[order]
            distances = distances[order]
            rank, is_selected = _select_candidates(
                candidates // num_nodes, distances, ratio, least, most
            )
            keep_mask = is_selected | (rank < BEAM_WIDTH)
            to_expand = candidates[keep_mask & (order >= num_existing)]
            candidates = candidates[keep_mask]
            distances = distances[keep_mask]
            is_selected = is_selected[keep_mask]
            neighbours = (
                (to_expand - to_expand % num_nodes)[:, None]
                + self._links[to_expand % num_nodes]
            ).ravel()
            neighbours = np.sort(neighbours[~visited[neighbours]])
            frontier = neighbours[np.diff(neighbours, prepend=-1) > 0]
        return np.divmod(candidates[is_selected], num_nodes)


def _exact_search(
    centroids: np.ndarray, vectors: np.ndarray, ratio: float, least: int, most: float
) -> tuple[np.ndarray, ...]:
    rows, centroid_ids = find_candidate_pairs(
        vectors, centroids, min(max(least, most), len(centroids))
    )
    distances = paired_distances(vectors, rows, centroids, centroid_ids)
    order = np.lexsort((distances, rows))
    _, is_selected = _select_candidates(
        rows[order], distances[order], ratio, least, most
    )
    return rows[order[is_selected]], centroid_ids[order[is_selected]]


def _in_blocks(
    search_fn: Callable, vectors: np.ndarray, block_size: int, *choice: float
) -> tuple[np.ndarray, ...]:
    rows, centroid_ids = [], []
    for start in range(0, len(vectors), block_size):
        block_rows, block_centroid_ids = search_fn(
            vectors[start : start + block_size], *choice
        )
        rows.append(start + block_rows)
        centroid_ids.append(block_centroid_ids)
    return np.concatenate(rows), np.concatenate(centroid_ids)


def _select_candidates(
    rows: np.ndarray, far: np.ndarray, ratio: float, least: int, most: float
) -> tuple[np.ndarray, ...]:
    """Return per-row ranks and a selection mask for candidates sorted by row and then distance (``far``)."""
    nearest_idx = run_starts(rows)
    rank = np.arange(len(rows)) - nearest_idx
    return rank, (rank < least) | (rank < most) & (far / ratio <= far[nearest_idx])
