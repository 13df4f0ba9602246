import numpy as np
import pyarrow as pa

from termgrid.operators.pair_counts import count_pairs_by_distance
from termgrid.operators.pairs import union_sides
from termgrid.plans.places.learning import count_pairs_by_level
from tests.support import make_places_df, make_random_places


def test_pair_counts_by_level_match_brute_force_on_integer_grid(spark, any_task_size):
    left, right = (
        [place for place in make_random_places(seed) if place.terms] for seed in (1, 2)
    )
    expected = np.zeros((4, 4))
    for a in left:
        for b in right:
            if a.distance(b) <= 20:
                distance_level = sum(a.distance(b) <= radius for radius in (5, 10, 15))
                expected[
                    distance_level,
                    sum(
                        a.similarity(b) >= threshold for threshold in (0.25, 0.5, 0.75)
                    ),
                ] += 1
    counts = count_pairs_by_level(
        union_sides(make_places_df(spark, left), make_places_df(spark, right)), 20.0
    )
    assert counts.tolist() == expected.tolist()


def test_counts_pairs_in_dense_cluster_with_few_comparisons(spark):
    rng = np.random.default_rng(0)
    radii = [50, 100, 150, 200]
    size = 12_000
    left, right = (rng.normal(100, 20, (2, size)) for _ in range(2))
    expected = np.zeros(5, np.int64)
    for x, y in left.T:
        distances = np.sqrt((x - right[0]) ** 2 + (y - right[1]) ** 2)
        expected += np.diff(
            [0, *(np.count_nonzero(distances <= radius) for radius in radii), size]
        )
    dfs = (
        spark.createDataFrame(pa.table({"x": x, "y": y, "weight": [1] * size}))
        for x, y in (left, right)
    )
    counts = count_pairs_by_distance(*dfs, radii)
    assert counts.bands == expected[:4].tolist()
    assert counts.comparisons < sum(counts.bands) / 10
