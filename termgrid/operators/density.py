"""Exact density-based clustering (DBSCAN) whose cost stays linear in dense regions.

Grid cells are small enough that all points in a cell are mutual neighbours. A dense cell therefore
contains only core points of one cluster and acts as a single node; only its extreme points search for
neighbours. Other cells hold few points, so each point is matched by a bounded number of searches
(based on Gunawan 2013; Gan and Tao 2015).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from termgrid import limits
from termgrid.functions.geometry import bounding_box, distance_to_box
from termgrid.operators.components import connected_components
from termgrid.operators.copies import DeduplicatedRecords
from termgrid.operators.grid import CELL_COLUMNS, CELL_SIZE_RATIO, with_grid_cell
from termgrid.operators.pairs import as_left, as_right, filter_by_distance
from termgrid.operators.skew import balanced_join, find_hot_keys, salted_join
from termgrid.operators.spatial_join import (
    validate_distance_threshold,
    join_within_distance,
)
from termgrid.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)


def density_clusters(
    records: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Return the ``line_id``, ``role`` (core, border or noise) and ``cluster_id`` of every record.

    A core record has at least ``min_neighbours`` records within ``radius``, including itself. A cluster's ID
    is its lowest core ``line_id``. A border record is assigned to the cluster of its nearest core neighbour.
    """
    validate_distance_threshold(radius)
    deduplicated = DeduplicatedRecords(records.select("line_id", "x", "y"), ["x", "y"])
    points = with_grid_cell(deduplicated.distinct, radius * CELL_SIZE_RATIO)
    dense_cells, stats = materialize_observed(
        _find_dense_cells(points, min_neighbours), most=F.max("points")
    )
    hot_keys = find_hot_keys(dense_cells, CELL_COLUMNS, "points", stats["most"])
    points = salted_join(
        points,
        dense_cells.select(*CELL_COLUMNS, "node", "outline"),
        CELL_COLUMNS,
        hot_keys,
        "left",
    ).selectExpr(
        "line_id",
        "x",
        "y",
        "copies",
        "node IS NOT NULL AS in_full_cell",
        "coalesce(array_contains(outline, line_id), true) AS searches",
        "coalesce(node, line_id) AS node",
    )

    neighbour_pairs = materialize(
        join_within_distance(
            points.filter("searches"), points, radius, "left"
        ).selectExpr(
            "left_line_id AS line_id",
            "left_node",
            "right_line_id",
            "right_node",
            "right_copies",
            "distance",
        )
    )
    neighbour_counts = neighbour_pairs.groupBy("line_id").agg(
        expr("sum(right_copies) AS neighbours")
    )
    non_core = materialize(neighbour_counts.filter(col("neighbours") < min_neighbours))
    core_neighbours = neighbour_pairs.join(
        non_core.selectExpr("line_id AS right_line_id"), "right_line_id", "left_anti"
    )

    edges = core_neighbours.join(non_core, "line_id", "left_anti").selectExpr(
        "least(left_node, right_node) AS left_node",
        "greatest(left_node, right_node) AS right_node",
    )
    if stats["most"]:
        edges = materialize(edges)
        edges = edges.union(
            _find_remaining_cell_links(points, dense_cells, edges, radius)
        )
    clusters = connected_components(edges)

    nearest_core = core_neighbours.groupBy("line_id").agg(
        expr("min_by(right_node, struct(distance, right_line_id)) AS nearest")
    )
    classified = (
        points.join(non_core, "line_id", "left")
        .join(nearest_core, "line_id", "left")
        .selectExpr(
            "line_id",
            "CASE WHEN neighbours IS NULL THEN 'core' WHEN nearest IS NULL THEN 'noise' ELSE 'border' END AS role",
            "coalesce(nearest, node) AS node",
        )
    )
    labelled = salted_join(
        classified,
        clusters,
        ["node"],
        find_hot_keys(dense_cells, ["node"], "points", stats["most"]),
        "left",
    )
    return deduplicated.unfold(labelled).selectExpr(
        "line_id", "role", "component AS cluster_id"
    )


def _find_dense_cells(points: DataFrame, min_neighbours: int) -> DataFrame:
    """Return each dense cell with its ``node`` ID, its bounding box and its four extreme points."""
    agg_exprs = [
        "min(line_id) AS node",
        "count(*) AS points",
        "array(min_by(line_id, x), max_by(line_id, x), min_by(line_id, y), max_by(line_id, y)) AS outline",
    ]
    cells = points.groupBy(*CELL_COLUMNS).agg(bounding_box(), *map(expr, agg_exprs))
    return cells.filter(
        col("points") >= max(limits.POINTS_PER_CELL + 1, min_neighbours)
    )


def _find_remaining_cell_links(
    points: DataFrame, dense_cells: DataFrame, edges: DataFrame, radius: float
) -> DataFrame:
    """Find missing edges between nearby dense cells, comparing only points within ``radius`` of the other's box."""
    expanded_cells = dense_cells.withColumn(
        "cell_x", expr("explode(sequence(cell_x - 2, cell_x + 2))")
    )
    expanded_cells = expanded_cells.withColumn(
        "cell_y", expr("explode(sequence(cell_y - 2, cell_y + 2))")
    )
    pair_key = ["left_node", "right_node"]
    cell_pairs = (
        as_left(dense_cells, CELL_COLUMNS)
        .join(as_right(expanded_cells, CELL_COLUMNS), CELL_COLUMNS)
        .filter("left_node < right_node")
    )
    unlinked_pairs, unlinked_count = materialize_counted(
        cell_pairs.select(*pair_key, "left_box", "right_box").join(
            edges, pair_key, "left_anti"
        )
    )
    if not unlinked_count:
        return unlinked_pairs.select(*pair_key)

    def find_candidate_points(side: str, other_side: str) -> DataFrame:
        cells = unlinked_pairs.selectExpr(
            *pair_key, f"{side}_node AS node", f"{other_side}_box AS box"
        )
        cell_points = balanced_join(
            points.filter("in_full_cell").select("node", "x", "y"), cells, ["node"]
        )
        return materialize(
            cell_points.filter(distance_to_box() <= radius).select(*pair_key, "x", "y")
        )

    point_pairs = balanced_join(
        as_left(find_candidate_points("left", "right"), pair_key),
        as_right(find_candidate_points("right", "left"), pair_key),
        pair_key,
    )
    return filter_by_distance(point_pairs, radius).select(*pair_key).distinct()
