"""Find the terms that occur near each point without enumerating all neighbours in dense areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from termgrid.functions.geometry import bounding_box, distance_to_box
from termgrid.operators.crowds import nearest_candidates
from termgrid.operators.grid import (
    CELL_COLUMNS,
    CELL_SIZE_RATIO,
    block_by_cell,
    with_grid_cell,
    replicate_to_cells_in_radius,
)
from termgrid.operators.pairs import as_left, filter_by_distance
from termgrid.operators.skew import (
    balanced_join,
    find_hot_keys,
    salted_join,
    salted_lookup,
)
from termgrid.operators.spatial_join import validate_distance_threshold
from termgrid.operators.terms import explode_terms
from termgrid.storage.scratch import (
    frees_intermediates,
    materialize,
    materialize_observed,
)


@frees_intermediates
def terms_in_reach(
    points: DataFrame, records: DataFrame, radius: float, within: Sequence[str] = ()
) -> DataFrame:
    """Return each row of ``points`` once per distinct ``term`` found in the records within ``radius`` of it.

    Only records that match the point on the ``within`` columns are considered.
    """
    validate_distance_threshold(radius)
    point_cols = [
        name if name in within else f"left_{name} AS {name}" for name in points.columns
    ]
    records = records.select(*within, "x", "y", "terms")
    key, pairs, dense_sides = block_by_cell(
        points, records, radius, "right", within=within
    )
    matches = filter_by_distance(pairs, radius).selectExpr(
        *point_cols, "explode(right_terms) AS term"
    )
    if dense_sides:
        for hits in _find_dense_cell_hits(*dense_sides, key, radius):
            matches = matches.union(hits.selectExpr(*point_cols, "term"))
    return matches.distinct()


def _find_dense_cell_hits(
    points: DataFrame, records: DataFrame, block_key: list[str], radius: float
) -> list[DataFrame]:
    """Match points to nearby terms in dense blocks, using a finer grid.

    A record within ``radius`` of every point in a cell resolves its terms for the whole cell, which covers
    nearly all terms in a dense area. The remaining terms fall back to a nearest-neighbour search per point.
    """
    cell_size = radius * CELL_SIZE_RATIO
    key = [*CELL_COLUMNS, *block_key]
    points = materialize(with_grid_cell(points, cell_size))
    postings = replicate_to_cells_in_radius(
        explode_terms(records, *block_key, "x", "y").distinct(), cell_size, radius
    )
    boxes = (
        points.groupBy(*key)
        .agg(bounding_box())
        .join(postings.groupBy(*key).count(), key)
    )
    postings = materialize(
        salted_lookup(postings, boxes, key, "count")
        .filter(distance_to_box() <= radius)
        .select(
            *key,
            "x",
            "y",
            "term",
            (distance_to_box(farthest=True) <= radius).alias("reaches_all"),
        )
    )
    cell_terms, metrics = materialize_observed(
        postings.groupBy(*key, "term").agg(
            expr("max(reaches_all) AS is_settled"), expr("count(*) AS holders")
        ),
        most=F.max("holders"),
    )
    point_terms = materialize(balanced_join(points, cell_terms.drop("holders"), key))

    key = [*key, "term"]
    unresolved_postings = salted_join(
        postings,
        cell_terms.filter("NOT is_settled"),
        key,
        find_hot_keys(cell_terms, key, "holders", metrics["most"]),
    )
    queries = point_terms.filter("NOT is_settled").withColumn(
        "radius", lit(float(radius))
    )
    candidates = nearest_candidates(
        queries,
        unresolved_postings.select(*key, "x", "y"),
        key,
        [*points.columns, "term"],
        1,
    )
    return [
        as_left(point_terms.filter("is_settled"), key),
        filter_by_distance(candidates, radius),
    ]
