"""Unsupervised estimation of match probabilities for record pairs (Fellegi and Sunter 1969; Winkler 1988).

Pairs with the same agreement levels are interchangeable, so expectation-maximisation needs only their counts.
"""

import numpy as np


def match_probabilities(
    counts: np.ndarray, iterations: int, match_prior: float = 0.1
) -> np.ndarray:
    """Return the match probability for each cell of a square contingency table of pair ``counts``.

    The axes are the agreement levels on two measures, assumed conditionally independent given match status.
    Initial level probabilities increase linearly for matches (m) and decrease linearly for non-matches (u).
    Later estimates use add-one smoothing.
    """
    initial_probs = np.arange(1, len(counts) + 1) / np.arange(len(counts) + 1).sum()
    m_probs = np.outer(initial_probs, initial_probs)
    u_probs = np.outer(initial_probs[::-1], initial_probs[::-1])
    for _ in range(iterations + 1):
        posterior = (
            match_prior
            * m_probs
            / (match_prior * m_probs + (1 - match_prior) * u_probs)
        )
        match_prior = (counts * posterior).sum() / max(counts.sum(), 1)
        m_probs = _cell_probabilities(counts * posterior)
        u_probs = _cell_probabilities(counts * (1 - posterior))
    return posterior


def _cell_probabilities(weights: np.ndarray) -> np.ndarray:
    total = weights.sum() + len(weights)
    return np.outer(
        (weights.sum(axis=1) + 1) / total, (weights.sum(axis=0) + 1) / total
    )
