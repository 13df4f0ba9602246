"""Planar distances and grid cell indexing.

In a DataFrame of pairs, the columns of the two records are prefixed with ``left_`` and ``right_``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, sequence

XY_AXES = ("x", "y")


def pair_distance(axes: Sequence[str] = XY_AXES) -> Column:
    """Return the Euclidean distance of a pair. ``hypot`` is avoided because it can differ in the last bit."""
    squared_diffs = (
        f"(left_{axis} - right_{axis}) * (left_{axis} - right_{axis})" for axis in axes
    )
    return expr(f"sqrt({' + '.join(squared_diffs)})")


def cell_index(coordinate: Column, cell_size: Column | float) -> Column:
    """Return the index of the grid cell containing a coordinate. Boundary points belong to the higher cell."""
    return floor(coordinate / cell_size)


def cells_within_radius(
    coordinate: Column, cell_size: Column | float, radius: Column | float
) -> Column:
    """Return the indices of all cells along one axis that may contain a point within ``radius``.

    The radius is padded by a small tolerance, so floating-point error can add a cell but never drop one.
    """
    padded_radius = radius * (1 + 1e-9)
    return sequence(
        cell_index(coordinate - padded_radius, cell_size),
        cell_index(coordinate + padded_radius, cell_size),
    )


def bounding_box() -> Column:
    """Aggregate a group's ``x``, ``y`` points into a bounding box struct named ``box``."""
    return expr(
        "named_struct('x0', min(x), 'x1', max(x), 'y0', min(y), 'y1', max(y)) AS box"
    )


def distance_to_box(farthest: bool = False) -> Column:
    """Return the distance from ``x``, ``y`` to the nearest or ``farthest`` point of ``box``.

    Uses the same arithmetic as :func:`pair_distance`, so the bound holds exactly in floating point.
    """
    delta_sql = (
        "greatest({0} - box.{0}0, box.{0}1 - {0})"
        if farthest
        else "greatest(box.{0}0 - {0}, {0} - box.{0}1, 0)"
    )
    dx, dy = map(delta_sql.format, XY_AXES)
    return expr(f"sqrt({dx} * {dx} + {dy} * {dy})")


def min_max_distance_to_box() -> Column:
    """Return MINMAXDIST, an upper bound on the distance from ``x``, ``y`` to the nearest data point in ``box``.

    The bound holds because every edge of a minimum bounding box touches at least one point.
    """
    near_x, near_y = map(
        "least(abs({0} - box.{0}0), abs({0} - box.{0}1))".format, XY_AXES
    )
    far_x, far_y = map("greatest({0} - box.{0}0, box.{0}1 - {0})".format, XY_AXES)
    return expr(
        f"sqrt(least({near_x} * {near_x} + {far_y} * {far_y}, {far_x} * {far_x} + {near_y} * {near_y}))"
    )
