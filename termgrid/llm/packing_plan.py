"""Plan which chunk lengths to pack into the same sequence, using only the histogram of lengths.

Follows Krell et al., Efficient sequence packing without cross-contamination, 2021. The running time
and the size of the plan depend on the window, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many buckets for the solver, which keeps its matrix at a few megabytes.
NUM_LENGTH_BUCKETS = 256


class PackingStrategy(NamedTuple):
    """A sequence layout repeated ``sequences`` times. ``pieces`` holds its (chunk length, count) pairs."""

    pieces: tuple[tuple[int, int], ...]
    sequences: int

    @property
    def filled(self) -> int:
        return sum(length * count for length, count in self.pieces)


def plan_packing(
    histogram: Mapping[int, int], window: int, depth: int
) -> list[PackingStrategy]:
    """Return packing strategies that use every chunk in the histogram exactly once without exceeding the window."""
    remaining = Counter(histogram)
    strategies = (
        [PackingStrategy(((window, 1),), remaining.pop(window))]
        if remaining[window]
        else []
    )

    bucket_width = -(-window // NUM_LENGTH_BUCKETS)
    num_buckets = window // bucket_width
    bucket_lengths = defaultdict(list)
    for length in sorted(remaining, reverse=True):
        bucket_lengths[-(-length // bucket_width)].append(length)
    bucket_counts = np.array(
        [
            sum(remaining[length] for length in bucket_lengths[bucket])
            for bucket in range(1, num_buckets + 1)
        ],
        float,
    )

    combinations = list(integer_partitions(num_buckets, depth, num_buckets))
    packing_matrix = np.array(
        [
            np.bincount(combination, minlength=num_buckets + 1)[1:]
            for combination in combinations
        ]
    ).T
    # Leftover short chunks fit anywhere, so their residuals get a lower weight.
    weights = np.arange(1, num_buckets + 1) / num_buckets
    repeats = np.rint(
        nonnegative_least_squares(
            packing_matrix * weights[:, None], bucket_counts * weights
        )
    ).astype(np.int64)

    for i in sorted(np.flatnonzero(repeats), key=lambda index: -repeats[index]):
        strategies += _fill_sequences(
            remaining,
            [bucket_lengths[bucket] for bucket in combinations[i]],
            int(repeats[i]),
        )
    return _best_fit_decreasing(strategies, remaining, window)


def integer_partitions(
    total: int, depth: int, largest: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of ``total`` into at most ``depth`` non-increasing parts, none above ``largest``."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, largest), -(-total // depth) - 1, -1):
        for rest in integer_partitions(total - first, depth - 1, first):
            yield (first, *rest)


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``|matrix @ x - target|``, using the Lawson-Hanson active set method.

    The solution has at most one positive entry per row of the matrix, so rounding it introduces little error.
    """
    support, values = np.zeros(0, int), np.zeros(0)
    residual, error = target, np.inf
    while residual @ residual < error:
        error = residual @ residual
        neg_gradient = residual @ matrix
        neg_gradient[support] = 0
        if neg_gradient.max() <= 1e-9 * np.abs(target).max():
            break
        support = np.append(support, neg_gradient.argmax())
        values = np.append(values, 0.0)
        while True:
            columns = matrix[:, support]
            unconstrained = np.linalg.solve(
                columns.T @ columns + 1e-13 * np.eye(len(support)), target @ columns
            )
            infeasible = np.flatnonzero(unconstrained <= 0)
            if not len(infeasible):
                break
            step_sizes = values[infeasible] / np.maximum(
                values[infeasible] - unconstrained[infeasible], 1e-300
            )
            drop_idx = infeasible[step_sizes.argmin()]
            support = np.delete(support, drop_idx)
            values = np.delete(
                values + step_sizes.min() * (unconstrained - values), drop_idx
            )
        values = unconstrained
        residual = target - columns @ unconstrained
    solution = np.zeros(matrix.shape[1])
    solution[support] = values
    return solution


def _fill_sequences(
    remaining: Counter, slots: list[list[int]], num_sequences: int
) -> Iterator[PackingStrategy]:
    """Consume chunks from ``remaining`` to fill up to ``num_sequences`` sequences, using an allowed length per slot."""
    while num_sequences:
        selected = Counter()
        for allowed_lengths in slots:
            length = next(
                (
                    length
                    for length in allowed_lengths
                    if remaining[length] > selected[length]
                ),
                None,
            )
            if length is None:
                return
            selected[length] += 1
        num_filled = min(
            num_sequences,
            *(remaining[length] // count for length, count in selected.items())
        )
        remaining.subtract(
            {length: count * num_filled for length, count in selected.items()}
        )
        num_sequences -= num_filled
        yield PackingStrategy(tuple(selected.items()), num_filled)


def _best_fit_decreasing(
    strategies: list[PackingStrategy], remaining: Counter, window: int
) -> list[PackingStrategy]:
    """Pack the remaining chunks, longest first, into the tightest fit. Identical sequences are updated in bulk."""
    by_free_space = sorted(
        (window - strategy.filled, strategy) for strategy in strategies
    )
    for length, num_unplaced in sorted(remaining.items(), reverse=True):
        while num_unplaced:
            best_idx = bisect_left(by_free_space, (length,))
            free_space, strategy = (
                by_free_space.pop(best_idx)
                if best_idx < len(by_free_space)
                else (window, PackingStrategy((), num_unplaced))
            )
            count = min(free_space // length, num_unplaced)
            num_filled = min(strategy.sequences, num_unplaced // count)
            insort(
                by_free_space,
                (
                    free_space - count * length,
                    PackingStrategy((*strategy.pieces, (length, count)), num_filled),
                ),
            )
            if strategy.pieces and num_filled < strategy.sequences:
                insort(
                    by_free_space,
                    (
                        free_space,
                        PackingStrategy(
                            strategy.pieces, strategy.sequences - num_filled
                        ),
                    ),
                )
            num_unplaced -= num_filled * count
    return [strategy for _, strategy in by_free_space]
