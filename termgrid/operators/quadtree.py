"""Density-adaptive quadtree regions: the largest squares of grid cells that stay within a capacity.

At level n, cell (i, j) belongs to node (i >> n, j >> n). All levels are counted in one aggregation over the
occupied cells, so a deeper tree needs no extra passes, and a cell is a single row however many points it contains.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from termgrid.operators.grid import CELL_COLUMNS
from termgrid.operators.skew import broadcast_if_small

REGION_KEY = ["level", "region_x", "region_y"]


def build_density_regions(cells: DataFrame, capacity: int, top_level: int) -> DataFrame:
    """Return the :data:`REGION_KEY` and ``records`` count of each quadtree leaf.

    A leaf is a highest-level node with at most ``capacity`` records, or a single cell that exceeds it.
    ``cells`` holds the ``records`` count of each occupied cell. Regions are never empty and do not overlap.
    """
    # Co-locate neighbouring cells so that partial aggregation reduces the upper levels to a few rows before the shuffle.
    colocated = cells.repartition(expr("cell_x >> 8"), expr("cell_y >> 8"))
    nodes = (
        colocated.selectExpr("*", f"explode(sequence(0, {top_level})) AS level")
        .groupBy(
            "level",
            expr("cell_x >> level AS region_x"),
            expr("cell_y >> level AS region_y"),
        )
        .agg(expr("sum(records) AS records"))
    )
    sibling_window = Window.partitionBy(
        "level", expr("region_x >> 1"), expr("region_y >> 1")
    )
    return (
        nodes.withColumn("in_parent", F.sum("records").over(sibling_window))
        .filter(
            f"(records <= {capacity} OR level = 0) AND (in_parent > {capacity} OR level = {top_level})"
        )
        .drop("in_parent")
    )


def join_neighbouring_regions(cells: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each row of ``cells`` to the materialized ``regions`` that overlap its 3x3 cell neighbourhood.

    ``is_home`` flags the region that contains the cell itself. A region matches only its own cells and those along
    its border, so even a large region does not become a hot key.
    """
    level_counts = dict(regions.groupBy("level").count().collect())
    candidates = cells.withColumn(
        "level", explode(lit(sorted(level_counts)).cast("array<int>"))
    )
    for axis in "xy":
        region_indices = expr(
            f"sequence((cell_{axis} - 1) >> level, (cell_{axis} + 1) >> level)"
        )
        candidates = candidates.withColumn(f"region_{axis}", explode(region_indices))
    is_home = " AND ".join(
        f"({cell} >> level) = {region}"
        for cell, region in zip(CELL_COLUMNS, REGION_KEY[1:])
    )
    joined = candidates.join(
        broadcast_if_small(regions, sum(level_counts.values())), REGION_KEY
    )
    return joined.withColumn("is_home", expr(is_home))
