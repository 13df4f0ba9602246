"""Tests for connected components, greedy matching and k-cores against sequential reference implementations."""

import random
from collections import Counter
from unittest.mock import patch

import pytest

from termgrid import limits
from termgrid.operators import bipartite, matching
from termgrid.operators.components import connected_components
from termgrid.operators.matching import greedy_matching
from tests.support import (
    assert_same_rows,
    make_df,
    reference_connected_components,
    collect_tuples,
)


@pytest.fixture
def passes():
    with patch.object(
        matching, "_decide_in_pieces", wraps=matching._decide_in_pieces
    ) as spy:
        yield spy


def assert_expected_matching(spark, groups, edges):
    pairs = [
        (a, b, *score)
        for left, right, *score in edges
        for a in groups["A"][left]
        for b in groups["B"][right]
    ]
    expected, matched = [], set()
    for pair in sorted(pairs, key=lambda pair: (-pair[3], pair[2], pair[0], pair[1])):
        if matched.isdisjoint(zip("AB", pair)):
            matched.update(zip("AB", pair))
            expected.append(pair)

    members = [
        (side, member, first_id)
        for side in "AB"
        for first_id, group in groups[side].items()
        for member in group
    ]
    members = make_df(spark, members, "side string, line_id bigint, first_id bigint")
    result_df = greedy_matching(make_df(spark, edges, matching.MATCH_SCHEMA), members)
    assert_same_rows(collect_tuples(result_df), expected)


def test_connected_components_with_chains_hubs_and_self_loops(spark, any_task_size):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(300)]
    hub = [(2**63 - 1, 1000 + i) for i in range(100)]
    random_edges = [(-rng.randint(1, 200), -rng.randint(1, 200)) for _ in range(120)]
    edges = chain + hub + random_edges + [(5000, 5000)]
    rng.shuffle(edges)
    result_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint").repartition(5, "a")
    )
    assert_same_rows(
        collect_tuples(result_df), reference_connected_components(edges).items()
    )


@pytest.mark.parametrize(
    ("seed", "rows_per_task"), [(1, 10_000), (2, 10_000), (3, 60), (4, 1)]
)
def test_greedy_matching_equals_sequential_reference(
    spark, monkeypatch, seed, rows_per_task
):
    monkeypatch.setattr(limits, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(seed)
    groups = {}
    for side in "AB":
        ids = rng.sample(range(-100, 900), 1000)
        duplicate_groups = [
            sorted(ids.pop() for _ in range(size)) for size in [30, 12, 3, 2, *[1] * 20]
        ]
        groups[side] = {members[0]: members for members in duplicate_groups}
    num_distances = 2 if rows_per_task > 100 else 6
    edges = [
        (left, right, float(rng.randrange(num_distances)), rng.choice([0.5, 1.0]))
        for left, left_members in groups["A"].items()
        for right, right_members in groups["B"].items()
        if rng.random() < (0.6 if len(left_members) + len(right_members) > 10 else 0.1)
    ]
    assert_expected_matching(spark, groups, edges)


@pytest.mark.parametrize("copies", [10, 10_000])
def test_tied_duplicate_groups_are_matched_in_one_pass(spark, passes, copies):
    ids_df = spark.range(2 * copies)
    members_df = ids_df.selectExpr(
        "explode(array('A', 'B')) AS side", "id AS line_id", "id % 2 AS first_id"
    )
    edges_df = make_df(
        spark,
        [(left, right, 1.0, 0.5) for left in (0, 1) for right in (0, 1)],
        matching.MATCH_SCHEMA,
    )
    assert sorted(collect_tuples(greedy_matching(edges_df, members_df))) == [
        (i, i, 1.0, 0.5) for i in range(2 * copies)
    ]
    assert passes.call_count == 1


def test_long_chain_and_hub_are_matched_in_one_pass_per_chunk(
    spark, monkeypatch, passes
):
    monkeypatch.setattr(limits, "ROWS_PER_TASK", 1200)
    chain = [(i // 2, (i + 1) // 2, float(i), 0.5) for i in range(2000)]
    hub = [(2000 + i, 1000, 5000.0 + i % 7, 0.5) for i in range(1300)]
    singletons = {i: [i] for i in range(4000)}
    assert_expected_matching(spark, {"A": singletons, "B": singletons}, chain + hub)
    assert passes.call_count == 2


@pytest.mark.parametrize("plain_passes", [0, 100])
def test_bipartite_core_equals_peeling_to_convergence(spark, monkeypatch, plain_passes):
    monkeypatch.setattr(bipartite, "PLAIN_PEELING_PASSES", plain_passes)
    monkeypatch.setattr(limits, "ROWS_PER_TASK", 1000 if plain_passes == 0 else 10)
    rng = random.Random(2)
    edges = {(f"n{rng.randint(0, 25)}", f"n{rng.randint(0, 25)}") for _ in range(70)}
    edges |= {(f"n{i}", "n0") for i in range(20)}
    chain_length = 100 if plain_passes == 0 else 2
    edges |= {
        (f"chain{i}", f"chain{i + step}")
        for i in range(chain_length)
        for step in (0, 1)
    }
    core = None
    remaining = edges
    while remaining != core:
        core = remaining
        degrees = Counter(node for edge in core for node in zip(("user", "item"), edge))
        remaining = {
            edge
            for edge in core
            if min(degrees["user", edge[0]], degrees["item", edge[1]]) >= 2
        }
    result_df = bipartite.bipartite_core(
        make_df(spark, edges, "user string, item string"), 2
    )
    assert_same_rows(
        collect_tuples(result_df), [(*node, degree) for node, degree in degrees.items()]
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 20])
def test_peeling_does_not_shuffle_core_edges(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(limits, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(limits, "BROADCAST_ROWS", broadcast_rows)
    shuffled_counts = []
    original_join = bipartite.salted_join

    def spy_join(df, *args):
        shuffled_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(bipartite, "salted_join", spy_join)
    edges = [(f"regular{i}", item) for i in range(300) for item in "ab"]
    edges += [(f"guest{i}", item) for i in range(30) for item in ("a", f"own{i}")]
    result_df = bipartite.bipartite_core(
        make_df(spark, edges, "user string, item string"), 2
    )
    core_users = [("user", f"regular{i}", 2) for i in range(300)]
    assert_same_rows(
        collect_tuples(result_df), [*core_users, ("item", "a", 300), ("item", "b", 300)]
    )
    assert sum(shuffled_counts) < len(edges) / 4
