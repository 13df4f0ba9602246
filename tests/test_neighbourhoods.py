"""Tests for nearest neighbours, keyword search, proximity and density clustering against brute-force references."""

import random

import numpy as np
import pytest

from termgrid import limits
from termgrid.operators.crowds import nearest_candidates
from termgrid.operators.density import density_clusters
from termgrid.operators.keyword_search import search_top_k
from termgrid.operators.nearest import k_nearest
from termgrid.operators.proximity import terms_in_reach
from tests.support import (
    Place,
    assert_same_rows,
    reference_connected_components,
    make_places_df,
    make_random_places,
    collect_tuples,
)

LEFT = make_random_places(3)
RIGHT = make_random_places(4, 200)


def nearest(left, right, k):
    for a in left:
        for rank, (distance, line_id) in enumerate(
            sorted((a.distance(b), b.line_id) for b in right)[:k], 1
        ):
            yield a.line_id, rank, line_id, distance


def clusters(places, radius, min_neighbours):
    adjacency = {
        a.line_id: sorted(
            (a.distance(b), b.line_id) for b in places if a.distance(b) <= radius
        )
        for a in places
    }
    cores = {
        line_id
        for line_id, neighbours in adjacency.items()
        if len(neighbours) >= min_neighbours
    }
    labels = reference_connected_components(
        (core, other)
        for core in cores
        for _, other in adjacency[core]
        if other in cores
    )
    for line_id, neighbours in adjacency.items():
        label = next((labels[other] for _, other in neighbours if other in cores), None)
        yield line_id, (
            "core" if line_id in cores else "noise" if label is None else "border"
        ), label


def test_k_nearest(spark, any_task_size):
    left = [*LEFT, Place(9001, -1e12, 1e12, []), Place(9002, 1e-9, 0.0, [])]
    result_df = k_nearest(make_places_df(spark, left), make_places_df(spark, RIGHT), 3)
    assert_same_rows(collect_tuples(result_df), nearest(left, RIGHT, 3))


@pytest.mark.parametrize("available", [0, 2])
def test_k_nearest_with_fewer_than_k_records(spark, available):
    result_df = k_nearest(
        make_places_df(spark, LEFT), make_places_df(spark, RIGHT[:available]), 3
    )
    assert_same_rows(collect_tuples(result_df), nearest(LEFT, RIGHT[:available], 3))


def make_distant_clusters(size):
    rng = random.Random(size)
    return [
        [Place(n, x + rng.random(), rng.random(), [f"t{n % 2}"]) for n in range(size)]
        for x in (0, 100)
    ]


def test_candidate_pairs_per_point_are_bounded_between_dense_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(limits, "PAIRS_PER_TASK", 1000)
    pairs_per_point = []
    for size in (300, 3000):
        left, right = make_distant_clusters(size)
        dfs = (
            make_places_df(spark, side).selectExpr("*", "0 AS key", "200d AS radius")
            for side in (left, right)
        )
        pairs = collect_tuples(
            nearest_candidates(*dfs, ["key"], ["line_id"], 3).select(
                "left_line_id", "right_line_id"
            )
        )
        points = np.array([complex(b.x, b.y) for b in right])
        knn_pairs = {
            (a.line_id, b)
            for a in left
            for b in np.argpartition(abs(points - complex(a.x, a.y)), 3)[:3]
        }
        assert knn_pairs <= set(pairs) and len(set(pairs)) == len(pairs)
        pairs_per_point.append(len(pairs) / size)
    assert max(pairs_per_point) < 50


def test_terms_in_reach_between_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(limits, "PAIRS_PER_TASK", 1000)
    left, right = make_distant_clusters(200)
    result_df = terms_in_reach(
        make_places_df(spark, left).drop("terms"), make_places_df(spark, right), 99.5
    )
    expected = {
        (a.line_id, b.terms[0]) for a in left for b in right if a.distance(b) <= 99.5
    }
    assert 100 < len(expected) < 300
    assert_same_rows(collect_tuples(result_df.select("line_id", "term")), expected)


def test_keyword_search(spark, any_task_size):
    expected = []
    for a in LEFT:
        matches = [b for b in RIGHT if a.distance(b) <= 10 and a.similarity(b) > 0]
        matches.sort(
            key=lambda b: (
                -round(0.5 * a.similarity(b) + 0.5 * (1 - a.distance(b) / 10), 9),
                b.line_id,
            )
        )
        expected += [
            (a.line_id, rank, b.line_id) for rank, b in enumerate(matches[:3], 1)
        ]
    result_df = search_top_k(
        make_places_df(spark, LEFT), make_places_df(spark, RIGHT), 10, 3
    )
    assert_same_rows(
        collect_tuples(result_df.select("left_line_id", "rank", "right_line_id")),
        expected,
    )


def test_terms_in_reach(spark, any_task_size):
    result_df = terms_in_reach(
        make_places_df(spark, LEFT).drop("terms"), make_places_df(spark, RIGHT), 2
    )
    expected = {
        (a.line_id, term)
        for a in LEFT
        for b in RIGHT
        if a.distance(b) <= 2
        for term in b.terms
    }
    assert_same_rows(collect_tuples(result_df.select("line_id", "term")), expected)


def test_density_clusters(spark, any_task_size):
    rng = random.Random(5)
    centres = [(rng.uniform(100, 135), rng.uniform(0, 35)) for _ in range(30)]
    points = [
        (x + rng.uniform(-1, 1), y + rng.uniform(-1, 1))
        for x, y in centres
        for _ in range(rng.randint(1, 25))
    ]
    places = RIGHT + [Place(1000 + i, x, y, []) for i, (x, y) in enumerate(points)]
    expected = list(clusters(places, 4, 5))
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_same_rows(
        collect_tuples(density_clusters(make_places_df(spark, places), 4, 5)), expected
    )


def test_merges_dense_cells_connected_only_through_interior_points(spark, tiny_tasks):
    cell_points = [(1, 1), (1, 2), (2, 1), (36, 1), (1, 36), (35, 35)]
    points = cell_points + [(140 - x, 140 - y) for x, y in cell_points]
    places = [Place(i, float(x), float(y), []) for i, (x, y) in enumerate(points)]
    result_df = density_clusters(make_places_df(spark, places), 100, 5)
    assert_same_rows(
        collect_tuples(result_df), [(place.line_id, "core", 0) for place in places]
    )
