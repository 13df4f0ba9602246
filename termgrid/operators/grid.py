"""Grid partitioning, which turns a distance join into an equi-join on cells."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, explode, expr

from termgrid import limits
from termgrid.functions.geometry import XY_AXES, cell_index, cells_within_radius
from termgrid.operators.pairs import as_left, as_right
from termgrid.operators.skew import broadcast_if_small
from termgrid.storage.scratch import materialize_counted

CELL_COLUMNS = ["cell_x", "cell_y"]

# Cell width as a fraction of the radius, chosen so that any two points in a cell are within the radius.
CELL_SIZE_RATIO = 0.7

# Width of a join block in radii. At 4 a point is replicated to 2.25 blocks on average, versus 9 at 1; the
# extra distance checks cost far less than shuffling the extra replicas would.
BLOCK_WIDTH = 4

Replicate = Literal["auto", "left", "right"]


def with_grid_cell(
    df: DataFrame,
    cell_size: Column | float,
    axes: Sequence[str] = XY_AXES,
    name: str = "cell",
) -> DataFrame:
    """Add a ``<name>_<axis>`` column with the row's cell index along each axis."""
    return df.withColumns(
        {f"{name}_{axis}": cell_index(col(axis), cell_size) for axis in axes}
    )


def replicate_to_cells_in_radius(
    df: DataFrame,
    cell_size: Column | float,
    radius: Column | float,
    axes: Sequence[str] = XY_AXES,
    name: str = "cell",
) -> DataFrame:
    """Replicate each row to every cell that can contain a point within ``radius`` of it."""
    for axis in axes:
        df = df.withColumn(
            f"{name}_{axis}", explode(cells_within_radius(col(axis), cell_size, radius))
        )
    return df


def replicate_to_neighbor_cells(df: DataFrame) -> DataFrame:
    """Replicate each row to its 3x3 cell neighborhood. ``is_home`` is true in the row's own cell."""
    offsets = ", ".join(
        f"({dx} AS _dx, {dy} AS _dy)" for dx in (-1, 0, 1) for dy in (-1, 0, 1)
    )
    other_cols = [name for name in df.columns if name not in CELL_COLUMNS]
    return df.selectExpr("*", f"inline(array({offsets}))").selectExpr(
        "cell_x + _dx AS cell_x",
        "cell_y + _dy AS cell_y",
        *other_cols,
        "_dx = 0 AND _dy = 0 AS is_home",
    )


class SpatialBlocks(NamedTuple):
    """Two tables partitioned into blocks, such that any pair within the radius shares exactly one block."""

    # The columns that identify a block.
    key: list[str]
    # Candidate pairs from the non-skewed blocks, at most PAIRS_PER_TASK per block.
    pairs: DataFrame
    # Left and right rows of the skewed blocks, which need another join strategy; None if there are none.
    crowded: tuple[DataFrame, DataFrame] | None


def block_by_cell(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    replicate: Replicate = "auto",
    axes: Sequence[str] = XY_AXES,
    within: Sequence[str] = (),
) -> SpatialBlocks:
    """Assign one side to its home blocks, replicate the other to blocks in range, and split off skewed blocks.

    ``replicate="auto"`` replicates the side that produces fewer rows. Only rows with equal values in the
    ``within`` columns are paired. Both inputs are scanned more than once.
    """
    if replicate not in ("auto", "left", "right"):
        raise ValueError(
            f"replicate must be 'auto', 'left' or 'right', got {replicate!r}"
        )
    block_size = float(radius) * BLOCK_WIDTH
    block_key = [*within, *(f"block_{axis}" for axis in axes)]
    left_replicas, right_replicas = (
        replicate_to_cells_in_radius(df, block_size, radius, axes, "block")
        for df in (left, right)
    )

    tagged_keys = left_replicas.selectExpr(*block_key, "true AS is_left").union(
        right_replicas.selectExpr(*block_key, "false")
    )
    block_counts = tagged_keys.groupBy(*block_key).agg(
        expr("count_if(is_left) AS lefts"), expr("count_if(NOT is_left) AS rights")
    )
    observation = Observation()
    block_counts = block_counts.observe(
        observation,
        expr("coalesce(sum(lefts) < sum(rights), false) AS left_is_smaller"),
    )
    skewed_blocks, num_skewed = materialize_counted(
        block_counts.filter(
            f"(lefts + 1d) * (rights + 1d) > {limits.PAIRS_PER_TASK}"
        ).select(*block_key)
    )

    if replicate == "left" or (
        replicate == "auto" and observation.get["left_is_smaller"]
    ):
        left, right = left_replicas, with_grid_cell(right, block_size, axes, "block")
    else:
        left, right = with_grid_cell(left, block_size, axes, "block"), right_replicas
    skewed_sides = None
    if num_skewed:
        skewed_blocks = broadcast_if_small(skewed_blocks, num_skewed)
        skewed_sides = left.join(skewed_blocks, block_key, "left_semi"), right.join(
            skewed_blocks, block_key, "left_semi"
        )
        left, right = left.join(skewed_blocks, block_key, "left_anti"), right.join(
            skewed_blocks, block_key, "left_anti"
        )
    # Force a sort-merge join: Spark's size estimates ignore the replication, so it might broadcast a large side.
    return SpatialBlocks(
        block_key,
        as_left(left, block_key).join(
            as_right(right, block_key).hint("merge"), block_key
        ),
        skewed_sides,
    )


def in_home_block(radius: float, axes: Sequence[str] = XY_AXES) -> Column:
    """Return whether a row replicated by :func:`block_by_cell` is in the block that contains its coordinates."""
    block_size = float(radius) * BLOCK_WIDTH
    return reduce(
        operator.and_,
        (col(f"block_{axis}") == cell_index(col(axis), block_size) for axis in axes),
    )


def prefilter_by_proximity(
    df: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Keep the rows in blocks within ``radius`` of any point, a cheap superset of the rows within that radius."""
    block_size = float(radius) * BLOCK_WIDTH
    nearby_cells, num_cells = materialize_counted(
        replicate_to_cells_in_radius(points.select(*XY_AXES), block_size, radius)
        .select(*CELL_COLUMNS)
        .distinct()
    )
    return (
        with_grid_cell(df, block_size)
        .join(broadcast_if_small(nearby_cells, num_cells), CELL_COLUMNS, "left_semi")
        .select(*df.columns)
    )
