"""Exact k-nearest-neighbor join with no distance limit, in two passes.

The first pass sorts both tables along a Z-order curve. A point's neighbors on the curve are usually
close to it, and the distance to the k-th nearest of them is an upper bound on the search radius.
The second pass searches that radius on a grid of matching cell size, so a point in a dense area scans
a few small cells and an isolated one scans a few large cells (based on Zhang, Li and Jestes 2012).
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
)

from termgrid import limits
from termgrid.operators.copies import DeduplicatedRecords
from termgrid.operators.crowds import nearest_candidates
from termgrid.operators.grid import (
    CELL_COLUMNS,
    with_grid_cell,
    replicate_to_cells_in_radius,
)
from termgrid.operators.ordering import top_k_per_group, with_running_totals
from termgrid.operators.pairs import filter_by_distance, split_sides, union_sides
from termgrid.operators.skew import salted_lookup
from termgrid.storage.scratch import (
    frees_intermediates,
    materialize,
    materialize_observed,
)

# The cell size at each grid level is a power of this factor.
LEVEL_SCALE_FACTOR = 4
LEVEL_CELL_COLUMNS = [*CELL_COLUMNS, "level"]


@frees_intermediates
def k_nearest(left: DataFrame, right: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest right records for each left record, breaking ties by the lower ``line_id``.

    The result has the columns ``left_line_id``, ``rank``, ``right_line_id`` and ``distance``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    deduplicated = DeduplicatedRecords(left.select("line_id", "x", "y"), ["x", "y"])
    # Among records with the same coordinates, only the k with the lowest line_id can be nearest neighbors.
    targets = top_k_per_group(
        right.select("line_id", "x", "y"), ["x", "y"], ["line_id"], k
    ).drop("rank")
    points, bounds = materialize_observed(
        union_sides(deduplicated.distinct.select("line_id", "x", "y"), targets),
        low=expr("coalesce(min(least(x, y)), 0)"),
        high=expr("coalesce(max(greatest(x, y)), 0)"),
    )
    span = bounds["high"] - bounds["low"] or 1.0
    min_cell_size = max(abs(bounds["low"]), abs(bounds["high"]), span) * 2.0**-48

    queries = _compute_search_radii(
        _with_curve_position(points, bounds["low"], span), k
    ).withColumn(
        "level",
        ceil(log(float(LEVEL_SCALE_FACTOR), greatest("radius", lit(min_cell_size)))),
    )
    queries = replicate_to_cells_in_radius(
        materialize(queries), _cell_size(), col("radius")
    )
    targets = _assign_to_searched_cells(split_sides(points)[1], queries)
    candidates = nearest_candidates(
        queries, targets, LEVEL_CELL_COLUMNS, ["line_id"], k
    )
    pairs_in_radius = filter_by_distance(candidates, col("left_radius")).selectExpr(
        "left_line_id AS line_id", "right_line_id", "distance"
    )
    nearest = top_k_per_group(
        pairs_in_radius, ["line_id"], ["distance", "right_line_id"], k
    )
    return deduplicated.unfold(nearest).selectExpr(
        "line_id AS left_line_id", "rank", "right_line_id", "distance"
    )


def _cell_size() -> Column:
    return F.pow(float(LEVEL_SCALE_FACTOR), "level")


def _assign_to_searched_cells(targets: DataFrame, queries: DataFrame) -> DataFrame:
    """Assign each target to its cell at every grid level that the queries use.

    Most levels have few searched cells. Those cells are broadcast to filter out targets in the level's other cells.
    """
    cells = materialize(queries.select(*LEVEL_CELL_COLUMNS).distinct())
    cell_counts = dict(
        sorted(cells.groupBy("level").count().collect(), key=lambda row: row["count"])
    )
    sparse_levels = [
        level
        for level, total in zip(cell_counts, accumulate(cell_counts.values()))
        if total <= limits.BROADCAST_ROWS
    ]
    is_sparse = col("level").isin(sparse_levels)
    replicas = with_grid_cell(
        targets.withColumn(
            "level", explode(lit(list(cell_counts)).cast("array<bigint>"))
        ),
        _cell_size(),
    )
    searched_cells = broadcast(
        cells.filter(is_sparse).withColumn("is_searched", lit(True))
    )
    return (
        replicas.join(searched_cells, LEVEL_CELL_COLUMNS, "left")
        .filter(col("is_searched") | ~is_sparse)
        .drop("is_searched")
    )


def _with_curve_position(
    points: DataFrame, min_coordinate: float, span: float
) -> DataFrame:
    """Add ``slot``, the running count of side B points along the Z-order curve."""

    def interleave_bits_sql(shift: int) -> str:
        # Parsing a binary string as base 4 spreads its bits to every other position.
        x, y = (
            f"bigint(conv(bin(shiftright(grid_{axis}, {shift}) & {2**26 - 1}), 4, 10))"
            for axis in "xy"
        )
        return f"2 * {x} + {y}"

    scaled = points.withColumns(
        {
            f"grid_{axis}": floor((col(axis) - min_coordinate) / span * (2**52 - 1))
            for axis in "xy"
        }
    )
    keyed = scaled.selectExpr(
        *points.columns,
        f"{interleave_bits_sql(26)} AS coarse",
        f"{interleave_bits_sql(0)} AS fine",
    )
    positioned = with_running_totals(
        keyed,
        [],
        ["coarse", "fine", "side", "line_id"],
        {"slot": expr("int(side = 'B')")},
    )
    return materialize(positioned.drop("coarse", "fine"))


def _compute_search_radii(points: DataFrame, k: int) -> DataFrame:
    """Return each side A point with the ``radius`` that contains k of the 2k side B points around its ``slot``."""
    queries, targets = split_sides(points)
    replicated_targets = targets.selectExpr(
        f"explode(sequence(slot - {k - 1}, slot + {k})) AS slot",
        "struct(x, y) AS point",
    )
    neighbors_by_slot = (
        replicated_targets.unionByName(queries.select("slot"), allowMissingColumns=True)
        .groupBy("slot")
        .agg(
            expr("collect_list(point) AS around"),
            expr("count_if(point IS NULL) AS uses"),
        )
        .filter("uses > 0 AND size(around) > 0")
    )
    sorted_distances_sql = "sort_array(transform(around, p -> sqrt((x - p.x) * (x - p.x) + (y - p.y) * (y - p.y))))"
    return salted_lookup(queries, neighbors_by_slot, ["slot"], "uses").selectExpr(
        "line_id",
        "x",
        "y",
        f"element_at({sorted_distances_sql}, least({k}, size(around))) AS radius",
    )
