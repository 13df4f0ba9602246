"""Nearest-neighbour candidates for keys with many searches and many targets, without a cross join.

The targets of a dense key are partitioned recursively, each partition by a grid over its own bounding
box. At every level the boxes give each search an upper bound on the distance to its nearest targets, and
partitions beyond it are pruned (Roussopoulos, Kelley and Vincent, Nearest neighbor queries, 1995).
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    least,
    lit,
    nth_value,
    sequence,
    when,
)

from termgrid import limits
from termgrid.functions.geometry import (
    XY_AXES,
    bounding_box,
    distance_to_box,
    min_max_distance_to_box,
)
from termgrid.operators.pairs import as_left, as_right
from termgrid.operators.skew import balanced_join, find_hot_keys, salted_join
from termgrid.storage.scratch import (
    frees_intermediates,
    materialize,
    materialize_observed,
)

# A dense bounding box is split into this many partitions along each axis.
PARTS_PER_AXIS = 4


@frees_intermediates
def nearest_candidates(
    searches: DataFrame,
    targets: DataFrame,
    key: Sequence[str],
    search_id: Sequence[str],
    k: int,
) -> DataFrame:
    """Return unique candidate pairs of a search (left) and a target (right) with the same ``key``.

    Both inputs need ``x`` and ``y``. Rows that share a ``search_id`` form one search across several keys.
    Its candidates include the ``k`` nearest targets within its ``radius``, plus any ties.
    """
    partition_key = [*key, "part"]
    searches = searches.withColumn("part", lit(""))
    targets = targets.withColumn("part", lit(""))
    search_cols = searches.columns
    target_cols = targets.columns
    candidate_dfs = []
    while True:
        boxes, stats = materialize_observed(
            _compute_bounding_boxes(searches, targets, partition_key),
            crowds=count_if("is_crowded"),
            most=expr("coalesce(max(rows), 0)"),
        )
        if not (
            candidate_dfs or stats["crowds"] or stats["most"] > limits.ROWS_PER_TASK
        ):
            return (
                as_left(searches, partition_key)
                .join(as_right(targets, partition_key).hint("merge"), partition_key)
                .drop("part")
            )
        hot_keys = find_hot_keys(boxes, partition_key, "rows", stats["most"])
        searches = materialize(
            _tighten_radii(
                salted_join(searches, boxes, partition_key, hot_keys), search_id, k
            )
        )
        targets = materialize(salted_join(targets, boxes, partition_key, hot_keys))
        left = as_left(
            searches.filter("NOT is_crowded").select(*search_cols), partition_key
        )
        candidate_dfs.append(
            balanced_join(
                left,
                as_right(
                    targets.filter("NOT is_crowded").select(*target_cols), partition_key
                ),
                partition_key,
            )
        )
        if not stats["crowds"]:
            return reduce(DataFrame.unionByName, candidate_dfs).drop("part")

        all_children = explode(sequence(lit(0), lit(PARTS_PER_AXIS**2 - 1)))
        searches = _descend_to_child(searches, all_children).select(*search_cols)
        targets = _descend_to_child(targets, _child_index()).select(*target_cols)


def _compute_bounding_boxes(
    searches: DataFrame, targets: DataFrame, partition_key: Sequence[str]
) -> DataFrame:
    """Return the bounding ``box`` of the targets in each partition that has both searches and targets."""
    combined = targets.select(*partition_key, *XY_AXES).unionByName(
        searches.select(*partition_key), allowMissingColumns=True
    )
    boxes = combined.groupBy(*partition_key).agg(
        bounding_box(), expr("count(x) AS targets"), expr("count(*) AS rows")
    )
    is_crowded = f"""targets * double(rows - targets) > {limits.PAIRS_PER_TASK} AND targets > {limits.POINTS_PER_CELL}
                     AND (box.x0 < box.x1 OR box.y0 < box.y1)"""
    return boxes.filter("targets BETWEEN 1 AND rows - 1").withColumn(
        "is_crowded", expr(is_crowded)
    )


def _tighten_radii(
    search_boxes: DataFrame, search_id: Sequence[str], k: int
) -> DataFrame:
    """Shrink each radius to cover one box of at least k targets, or a target in each of k boxes, and prune the rest."""
    search_boxes = search_boxes.filter(distance_to_box() <= col("radius")).withColumns(
        {
            "to_one": min_max_distance_to_box(),
            "to_all": when(col("targets") >= k, distance_to_box(farthest=True)),
        }
    )
    window = Window.partitionBy(*search_id).orderBy("to_one")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    radius = least(
        "radius", nth_value("to_one", k).over(window), F.min("to_all").over(window)
    )
    return search_boxes.withColumn("radius", radius).filter(
        distance_to_box() <= col("radius")
    )


def _child_index() -> Column:
    x_index, y_index = (
        f"least(coalesce(int(try_divide({axis} - box.{axis}0, box.{axis}1 - box.{axis}0) * {PARTS_PER_AXIS}), 0),"
        f" {PARTS_PER_AXIS - 1})"
        for axis in XY_AXES
    )
    return expr(f"{x_index} * {PARTS_PER_AXIS} + {y_index}")


def _descend_to_child(df: DataFrame, child_index: Column) -> DataFrame:
    return (
        df.filter("is_crowded")
        .withColumn("child", child_index)
        .withColumn("part", concat_ws("/", "part", "child"))
    )
