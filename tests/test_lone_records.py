"""Tests for the self-join prefilter against a brute-force reference."""

import math
import random
from itertools import permutations

import pytest

from termgrid import limits
from termgrid.operators.lone_records import prune_unmatched_records
from tests.support import collect_tuples

SCHEMA = "block bigint, line_id bigint, is_home boolean, x double, y double, terms array<string>"


@pytest.mark.parametrize(
    "min_similarity, pairs_per_task",
    [(0, 10_000), (0.28, 100), (0.6, 10_000), (0.6, 9), (1, 99)],
)
def test_pruning_retains_all_records_with_a_match(
    spark, monkeypatch, min_similarity, pairs_per_task
):
    monkeypatch.setattr(limits, "PAIRS_PER_TASK", pairs_per_task)
    monkeypatch.setattr(limits, "ROWS_PER_TASK", 150)
    rng = random.Random(1)
    base_term_lists = [
        [f"w{i}" for i in rng.sample(range(400), rng.randint(1, 25))] for _ in range(40)
    ]
    rows = [
        (3, -1, True, 0.0, 0.0, None),
        (3, -2, True, 0.0, 0.0, []),
        (0, -3, True, 0.0, 0.0, None),
    ]
    for line_id, block in enumerate([0] * 140 + [1] * 140 + [2] * 160):
        terms = [term for term in rng.choice(base_term_lists) if rng.random() < 0.85]
        rows.append(
            (
                block,
                line_id,
                rng.random() < 0.7,
                float(rng.randint(0, 9)),
                float(rng.randint(0, 9)),
                terms,
            )
        )

    matched_ids = set()
    for a, b in permutations(rows, 2):
        a_terms = set(a[5] or [])
        b_terms = set(b[5] or [])
        is_candidate = (
            a[0] == b[0]
            and a[2]
            and len(a_terms) >= len(b_terms)
            and math.dist(a[3:5], b[3:5]) <= 3
        )
        if (
            is_candidate
            and a_terms & b_terms
            and len(a_terms & b_terms) / len(a_terms | b_terms) >= min_similarity
        ):
            matched_ids |= {a[1], b[1]}

    retained = collect_tuples(
        prune_unmatched_records(
            spark.createDataFrame(rows, SCHEMA),
            ["block"],
            3,
            min_similarity,
            ["x", "y"],
        )
    )
    retained_ids = {row[1] for row in retained}
    assert all(row in rows for row in retained) and len(retained_ids) == len(
        retained
    ) < len(rows)
    assert matched_ids and retained_ids >= matched_ids | {
        row[1] for row in rows if row[0] == 2
    }
