from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations, combinations_with_replacement, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from termgrid.llm import packing_plan
from termgrid.llm.packing import SequencePacking, permute_index
from termgrid.llm.packing_plan import (
    integer_partitions,
    nonnegative_least_squares,
    plan_packing,
)
from termgrid.llm.queries import packed_pieces
from tests.llm.support import (
    EDGE_CASE_DOCS,
    checksum,
    documents,
    reference_token_ids,
    pack_token_ids,
)
from tests.support import assert_same_rows, collect_tuples


def assert_valid_layout(pieces, docs, vocabulary, window):
    """Assert that each token is in exactly one piece and each sequence's pieces are contiguous and fit the window."""
    expected = [
        (
            doc_id,
            start,
            len(token_ids[start : start + window]),
            checksum(token_ids[start : start + window]),
            len(token_ids),
        )
        for (doc_id, _), token_ids in zip(
            docs, reference_token_ids(vocabulary, (text for _, text in docs))
        )
        for start in range(0, len(token_ids), window)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id, piece.copy, piece.doc_tokens] += piece.length
    assert len({key[:2] for key in token_counts}) == len(docs) and all(
        key[2] == count for key, count in token_counts.items()
    )
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        *offsets, end = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and end <= window
    return sequences


def test_integer_partitions_match_brute_force():
    candidates = (
        c for n in (1, 2, 3) for c in combinations_with_replacement(range(20, 0, -1), n)
    )
    assert sorted(integer_partitions(20, 3, 20)) == sorted(
        c for c in candidates if sum(c) == 20
    )


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40)).astype(float)
    target = rng.integers(0, 100, 12).astype(float)
    solution = nonnegative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[solution > 0]).max() < 1e-6
    )


@pytest.mark.parametrize(("window", "most"), [(1, 5), (7, 3), (100, 10**9), (1001, 4)])
def test_plan_uses_each_piece_exactly_once(window, most):
    counts = np.random.default_rng(window).integers(1, most, window).tolist()
    histogram = dict(enumerate(counts, start=1))
    packed_counts = Counter()
    for strategy in plan_packing(histogram, window, 3):
        assert 0 < strategy.filled <= window and strategy.sequences > 0
        for length, count in strategy.pieces:
            packed_counts[length] += count * strategy.sequences
    assert packed_counts == histogram


def test_solver_outperforms_greedy_packing(monkeypatch):
    histogram = {40: 6000, 30: 12_000}
    assert (
        sum(strategy.sequences for strategy in plan_packing(histogram, 100, 3)) == 6000
    )
    monkeypatch.setattr(
        packing_plan,
        "nonnegative_least_squares",
        lambda matrix, _: np.zeros(matrix.shape[1]),
    )
    assert (
        sum(strategy.sequences for strategy in plan_packing(histogram, 100, 3)) == 7000
    )


@pytest.mark.parametrize("seed", range(8))
def test_small_plan_is_within_one_sequence_of_brute_force_optimum(seed):
    rng, window = np.random.default_rng(seed), 24
    lengths = rng.choice(range(4, 20), 5, replace=False).tolist()
    counts = tuple(rng.integers(1, 6, 5).tolist())
    patterns = [
        pattern
        for pattern in product(range(7), repeat=5)
        if 0 < np.dot(pattern, lengths) <= window
    ]

    @cache
    def min_sequences(remaining):
        next_states = (
            tuple(available - used for available, used in zip(remaining, pattern))
            for pattern in patterns
        )
        return min(
            (1 + min_sequences(state) for state in next_states if min(state) >= 0),
            default=0,
        )

    num_sequences = sum(
        strategy.sequences
        for strategy in plan_packing(dict(zip(lengths, counts)), window, 3)
    )
    assert min_sequences(counts) <= num_sequences <= min_sequences(counts) + 1


@pytest.mark.parametrize("count", [1, 2, 1000, 1009])
def test_sequence_id_permutation_depends_on_seed(spark, count):
    permutation_a, permutation_b = zip(
        *collect_tuples(
            spark.range(count).select(
                *(permute_index(col("id"), count, seed) for seed in (0, 1))
            )
        )
    )
    assert sorted(permutation_a) == sorted(permutation_b) == list(range(count))
    assert np.sum(np.equal(permutation_a, permutation_b)) <= 8


def test_duplicates_are_randomly_spread_and_sequence_ids_are_uncorrelated_with_length(
    spark, vocabulary
):
    rng = np.random.default_rng(0)
    docs = [
        (doc_id, " ".join(rng.choice(["the", "of", "and"], rng.integers(1, 90))))
        for doc_id in range(700)
    ] * 3
    pieces = (
        SequencePacking(documents(spark, docs), vocabulary, window=64)
        .layout()
        .collect()
    )
    num_sequences = len(assert_valid_layout(pieces, docs, vocabulary, 64))
    sequence_ids_by_piece = defaultdict(list)
    for piece in pieces:
        sequence_ids_by_piece[piece.doc_id, piece.start].append(piece.sequence_id)
    gaps = np.array(
        [
            abs(a - b)
            for sequence_ids in sequence_ids_by_piece.values()
            for a, b in combinations(sequence_ids, 2)
        ]
    )
    expected_adjacent = 3 / num_sequences * len(gaps)
    assert (
        gaps <= 1
    ).sum() < expected_adjacent + 4 * expected_adjacent**0.5 and gaps.mean() == pytest.approx(
        num_sequences / 3, rel=0.06
    )
    assert (
        abs(
            np.corrcoef(
                [(piece.sequence_id, piece.length) for piece in pieces], rowvar=False
            )[0, 1]
        )
        < 0.08
    )


def test_sample_documents_are_packed_with_little_padding(
    spark, vocabulary, corpus_dir, corpus
):
    pieces = packed_pieces(spark, corpus_dir).collect()
    sequences = assert_valid_layout(
        pieces, [(doc["doc_id"], doc["text"]) for doc in corpus], vocabulary, 2048
    )
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(sequences)


def test_packs_edge_cases_and_skewed_lengths_into_padded_sequences(
    spark, vocabulary, tiny_tasks
):
    docs = EDGE_CASE_DOCS + [(doc_id, "a very common length") for doc_id in range(500)]
    packing = SequencePacking(documents(spark, docs), vocabulary, window=64)
    sequences = assert_valid_layout(packing.pieces().collect(), docs, vocabulary, 64)
    padding = pack_token_ids([7] * 64)
    expected = [
        (
            sequence_id,
            [p.doc_id for p in pieces],
            [p.length for p in pieces],
            (b"".join(p.ids for p in pieces) + padding)[:256],
        )
        for sequence_id, pieces in sequences.items()
    ]
    assert_same_rows(collect_tuples(packing.sequences(pad_id=7)), expected)


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        collect_tuples(SequencePacking(documents(spark, []), vocabulary).sequences())
        == []
    )
