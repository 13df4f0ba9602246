"""k-means clustering of 2D points, with no empty clusters.

Lloyd's algorithm is initialized from a uniform grid over the points and can only improve on it. Spark ML's
estimator does not accept initial centres and may leave clusters empty. Each iteration here is one aggregation
that returns at most k rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit

Point = tuple[float, float]


def fit_centres(points: DataFrame, k: int, tolerance: float = 0.01) -> list[Point]:
    """Return ``k`` sorted cluster centres, or fewer if there are fewer than ``k`` distinct points.

    Converges when moving each centre to its cluster's mean would reduce the sum of squared distances by
    less than the fraction ``tolerance``. Any other iteration reduces that sum, which guarantees termination.
    The points are scanned once per iteration.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    centres = _grid_means(points, math.isqrt(k))
    while centres:
        clusters = sorted(
            _describe_clusters(points, centres),
            key=lambda cluster: (-cluster.cost, cluster.centre),
        )
        means = [(cluster.mean_x, cluster.mean_y) for cluster in clusters]
        # Seed any missing centres at the farthest point of each of the highest-cost clusters.
        new_centres = [
            (cluster.far_x, cluster.far_y) for cluster in clusters if cluster.divisible
        ][: k - len(clusters)]
        cost_reduction = sum(
            cluster.size * math.dist(mean, centres[cluster.centre]) ** 2
            for cluster, mean in zip(clusters, means)
        )
        if not new_centres and cost_reduction <= tolerance * sum(
            cluster.cost for cluster in clusters
        ):
            return sorted(centres[cluster.centre] for cluster in clusters)
        centres = sorted({*means, *new_centres})
    return centres


def assign_centres(points: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Add ``centre``, the index of the nearest of ``centres``, and its coordinates ``centre_x`` and ``centre_y``."""

    def to_array_sql(expressions) -> str:
        return f"CAST(array({', '.join(expressions)}) AS array<double>)"

    squared_distances = to_array_sql(
        f"(x - {x!r}d) * (x - {x!r}d) + (y - {y!r}d) * (y - {y!r}d)" for x, y in centres
    )
    return points.withColumn("squares", expr(squared_distances)).selectExpr(
        *points.columns,
        "array_position(squares, array_min(squares)) - 1 AS centre",
        f"{to_array_sql(f'{x!r}d' for x, _ in centres)}[centre] AS centre_x",
        f"{to_array_sql(f'{y!r}d' for _, y in centres)}[centre] AS centre_y",
    )


def _grid_means(points: DataFrame, cells_per_axis: int) -> list[Point]:
    bounds = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if bounds[0] is None:
        return []
    cell_indices = (
        least(
            floor((col(axis) - low) / (high - low or 1.0) * cells_per_axis),
            lit(cells_per_axis - 1),
        )
        for axis, low, high in (("x", *bounds[:2]), ("y", *bounds[2:]))
    )
    means = points.groupBy(*cell_indices).agg(
        expr("avg(x) AS mean_x"), expr("avg(y) AS mean_y")
    )
    return sorted({(cell.mean_x, cell.mean_y) for cell in means.collect()})


def _describe_clusters(points: DataFrame, centres: Sequence[Point]) -> list[Row]:
    squared_distance = expr(
        "(x - centre_x) * (x - centre_x) + (y - centre_y) * (y - centre_y)"
    )
    aggregations = [
        "count(*) AS size",
        "sum(square) AS cost",
        # Clamp the mean to the cluster's bounding box so that it is exact when all points are identical.
        "least(greatest(avg(x), min(x)), max(x)) AS mean_x",
        "least(greatest(avg(y), min(y)), max(y)) AS mean_y",
        "min(x) < max(x) OR min(y) < max(y) AS divisible",
        "max_by(x, square) AS far_x",
        "max_by(y, square) AS far_y",
    ]
    assigned_df = assign_centres(points, centres).withColumn("square", squared_distance)
    return assigned_df.groupBy("centre").agg(*map(expr, aggregations)).collect()
