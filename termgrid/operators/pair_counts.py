"""Dual-tree pair counting by distance band, without enumerating pairs (Gray and Moore, N-body problems, 2000).

Each side's points are grouped into nested bounding boxes. If the minimum and maximum distances between two boxes
fall in the same band, all their pairs are counted at once. Only box pairs that span a band boundary are subdivided,
so a dense cluster of n points takes O(n^1.5) work even though it has O(n^2) pairs.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, when

from termgrid.functions.geometry import XY_AXES
from termgrid.operators.grid import (
    CELL_COLUMNS,
    with_grid_cell,
    replicate_to_neighbor_cells,
)
from termgrid.operators.pairs import split_sides, union_sides
from termgrid.operators.skew import salted_lookup
from termgrid.operators.spatial_join import validate_distance_threshold
from termgrid.session import get_shuffle_partitions
from termgrid.storage.scratch import Workspace, materialize

# Maximum subdivisions per axis. A box with at most PARTS_PER_AXIS**2 points is split into individual points instead.
PARTS_PER_AXIS = 4

BOX_KEY = ["side", "parent", "part_x", "part_y"]


class PairCounts(NamedTuple):
    """Weighted pair counts per distance band, and the number of box or point ``comparisons`` performed."""

    bands: list[int]
    comparisons: int


def count_pairs_by_distance(
    left: DataFrame, right: DataFrame, radii: Sequence[float]
) -> PairCounts:
    """Count the pairs in each distance band ``(previous radius, radius]`` of the ascending ``radii``.

    Both sides need ``x``, ``y`` and an integer ``weight``; a pair contributes the product of its weights. Band
    assignment matches a direct distance calculation bit for bit. Counts are exact up to 2^53.
    """
    validate_distance_threshold(radii[-1])
    band_counts = [0] * (len(radii) + 1)
    comparisons = 0
    points = (
        union_sides(left, right)
        .groupBy("side", *XY_AXES)
        .agg(expr("sum(weight) AS weight"))
    )
    cells = with_grid_cell(points, radii[-1] * (1 + 1e-6), name="part").withColumn(
        "parent", lit(0)
    )
    with Workspace() as workspace:
        points = materialize(cells)
        boxes = _build_bounding_boxes(points)
        pending_pairs = materialize(_find_adjacent_box_pairs(boxes))
        has_pending = True
        while has_pending:
            points = materialize(_subdivide_boxes(points, boxes, pending_pairs))
            boxes = _build_bounding_boxes(points)
            results = materialize(_compare_child_boxes(pending_pairs, boxes, radii))
            totals = results.groupBy("band").sum("weight", "comparisons").collect()
            for band, weight, band_comparisons in totals:
                comparisons += band_comparisons
                if band is not None:
                    band_counts[band] += int(weight)
            pending_pairs, has_pending = results.filter("band IS NULL"), any(
                row.band is None for row in totals
            )
            workspace.keep_only(points, boxes, pending_pairs)
        workspace.keep_only()
    return PairCounts(band_counts[:-1], comparisons)


def _build_bounding_boxes(points: DataFrame) -> DataFrame:
    """Materialize the bounding box of each subdivision of each parent, with a unique ``box`` ID."""
    bounds = (
        expr(f"{agg}({axis}) AS {axis}{i}")
        for axis in XY_AXES
        for i, agg in enumerate(("min", "max"))
    )
    boxes = points.groupBy(*BOX_KEY).agg(
        *bounds, expr("sum(weight) AS weight"), expr("count(*) AS points")
    )
    return materialize(boxes.withColumn("box", monotonically_increasing_id()))


def _find_adjacent_box_pairs(boxes: DataFrame) -> DataFrame:
    left, right = split_sides(
        boxes.selectExpr("side", "box", "part_x AS cell_x", "part_y AS cell_y")
    )
    pairs = replicate_to_neighbor_cells(left.toDF("left_box", *CELL_COLUMNS)).join(
        right.toDF("right_box", *CELL_COLUMNS), CELL_COLUMNS
    )
    return pairs.select("left_box", "right_box")


def _subdivide_boxes(
    points: DataFrame, boxes: DataFrame, pending_pairs: DataFrame
) -> DataFrame:
    """Assign the points of each box in ``pending_pairs`` to subdivisions, with that box as their ``parent``."""

    def subdivision_expr(axis: str) -> str:
        # Subdivide only as finely as needed for most child boxes to split into individual points next iteration.
        num_parts = f"least(greatest(round(sqrt(points / {PARTS_PER_AXIS})), 2), {PARTS_PER_AXIS})"
        index = f"least(floor(coalesce(try_divide({axis} - {axis}0, {axis}1 - {axis}0), 0) * {num_parts}), {num_parts} - 1)"
        return f"if(points <= {PARTS_PER_AXIS**2}, {axis}, {index}) AS part_{axis}"

    pending_boxes = pending_pairs.selectExpr(
        "explode(array(left_box, right_box)) AS box"
    ).distinct()
    pending_points = salted_lookup(
        points, boxes.drop("weight").join(pending_boxes, "box"), BOX_KEY, "points"
    )
    return pending_points.selectExpr(
        "side", *XY_AXES, "weight", "box AS parent", *map(subdivision_expr, XY_AXES)
    )


def _compare_child_boxes(
    pending_pairs: DataFrame, boxes: DataFrame, radii: Sequence[float]
) -> DataFrame:
    """Return the resolved ``weight`` per ``band``, plus a row with a null band for each unresolved child pair."""

    def band_index(gap_template: str) -> Column:
        dx, dy = (f"greatest({gap_template.format(axis)})" for axis in XY_AXES)
        return sum(
            (expr(f"sqrt({dx} * {dx} + {dy} * {dy})") > radius).cast("int")
            for radius in radii
        )

    children_by_parent = boxes.groupBy("parent").agg(
        expr("collect_list(struct(box, x0, x1, y0, y1, weight))")
    )
    child_pairs = (
        pending_pairs.select("left_box", "right_box")
        .join(children_by_parent.toDF("left_box", "lefts").hint("merge"), "left_box")
        # Fix the partition count: each row explodes into hundreds, which AQE cannot anticipate when coalescing.
        .repartition(get_shuffle_partitions(boxes.sparkSession), "right_box")
        .join(children_by_parent.toDF("right_box", "rights").hint("merge"), "right_box")
        .selectExpr("explode(lefts) AS a", "rights")
        .selectExpr("a", "explode(rights) AS b")
    )
    min_band = band_index("a.{0}0 - b.{0}1, b.{0}0 - a.{0}1, 0")
    max_band = band_index("a.{0}1 - b.{0}0, b.{0}1 - a.{0}0")
    return (
        child_pairs.withColumn("band", when(min_band == max_band, min_band))
        .groupBy(
            "band",
            expr("nvl2(band, 0, a.box) AS left_box"),
            expr("nvl2(band, 0, b.box) AS right_box"),
        )
        .agg(
            expr("sum(double(a.weight) * b.weight) AS weight"),
            expr("count(*) AS comparisons"),
        )
    )
