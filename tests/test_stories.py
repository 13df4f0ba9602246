"""Test that near-duplicate detection on high-volume days is exact and does not shuffle unmatched headlines' terms."""

import random
from datetime import date, datetime, timedelta
from itertools import combinations
from unittest.mock import patch

import pytest

from termgrid import limits
from termgrid.operators import set_join
from termgrid.plans.headlines import stories
from tests.made_up_tables import write_tables
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    collect_tuples,
)


def make_synthetic_headlines():
    """Return (day, terms) for 400 unrelated headlines and 40 variants that duplicate, truncate or extend one."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = [
        (date(2020, 1, 1) + timedelta(rng.randrange(30)), rng.sample(words, 5))
        for _ in range(400)
    ]
    for day, terms in rng.choices(rows[:20], k=40):
        rows.append(
            (
                day + timedelta(rng.randint(-4, 4)),
                [*terms, "again"][: rng.randint(2, 6)],
            )
        )
    rng.shuffle(rows)
    return [(day, set(terms)) for day, terms in rows]


HEADLINES = make_synthetic_headlines()
HEADLINE_PAIRS = [
    (a, b, abs((day_a - day_b).days), len(terms_a & terms_b) / len(terms_a | terms_b))
    for (a, (day_a, terms_a)), (b, (day_b, terms_b)) in combinations(
        enumerate(HEADLINES), 2
    )
    if abs((day_a - day_b).days) <= 3
    and len(terms_a & terms_b) / len(terms_a | terms_b) >= 0.6
]


@pytest.fixture
def crowded_days(tmp_path, monkeypatch):
    monkeypatch.setattr(limits, "PAIRS_PER_TASK", 5000)
    lines = (f"{day:%Y%m%d},{' '.join(sorted(terms))}" for day, terms in HEADLINES)
    rows = [(line_id, datetime(2022, 1, 1), line) for line_id, line in enumerate(lines)]
    return write_tables(tmp_path, {"headline_lines": rows})


@pytest.fixture
def joined_term_sets():
    """Record the row count of each prefix-join input that has a term set column."""
    row_counts = []
    original_join = set_join.balanced_join

    def spy_join(left, right, key):
        row_counts.extend(
            side.count()
            for side in (left, right)
            if {"left_terms", "right_terms"} & set(side.columns)
        )
        return original_join(left, right, key)

    with patch.object(set_join, "balanced_join", spy_join):
        yield row_counts


def test_finds_threads_without_joining_terms_of_unmatched_headlines(
    spark, crowded_days, joined_term_sets
):
    components = reference_connected_components([pair[:2] for pair in HEADLINE_PAIRS])
    expected = []
    for thread_id in set(components.values()):
        days, terms = zip(
            *(
                HEADLINES[line_id]
                for line_id in components
                if components[line_id] == thread_id
            )
        )
        expected.append(
            (thread_id, len(days), min(days), max(days), len(set.union(*terms)))
        )
    assert_same_rows(
        collect_tuples(stories.story_threads(spark, crowded_days)), expected
    )
    assert 0 < sum(joined_term_sets) < len(HEADLINES)


def test_finds_pairs_without_joining_terms_of_unmatched_headlines(
    spark, crowded_days, joined_term_sets
):
    assert_same_rows(
        collect_tuples(stories.similar_headlines_nearby(spark, crowded_days)),
        HEADLINE_PAIRS,
    )
    assert 0 < sum(joined_term_sets) < len(HEADLINES)


def test_unmatched_headlines_are_pruned_before_candidate_join(spark, crowded_days):
    row_counts = []
    original_join = set_join.balanced_join

    def spy_join(left, right, key):
        row_counts.append(left.count() + right.count())
        return original_join(left, right, key)

    with patch.object(set_join, "balanced_join", spy_join):
        assert_same_rows(
            collect_tuples(stories.similar_headlines_nearby(spark, crowded_days)),
            HEADLINE_PAIRS,
        )
    assert 0 < max(row_counts) < len(HEADLINES)


def test_duplicate_ids_yield_duplicate_pairs_and_null_ids_and_empty_sets_yield_none(
    spark, any_task_size
):
    edge_cases = [
        (1, "abc"),
        (1, "abc"),
        (1, "abcd"),
        (2, "abcde"),
        (None, "abc"),
        (3, ""),
        (4, ""),
    ]
    rows = [(line_id, date(2020, 1, 1), list(terms)) for line_id, terms in edge_cases]
    rows += [(line_id, date(2020, 1, 1), [f"w{line_id}"]) for line_id in range(5, 20)]
    headlines = spark.createDataFrame(
        rows, "line_id bigint, day date, terms array<string>"
    )
    assert_same_rows(
        collect_tuples(stories.find_similar_headlines(headlines, 3, 0.6)),
        [(1, 2, 0, 0.6), (1, 2, 0, 0.6), (1, 2, 0, 0.8)],
    )
