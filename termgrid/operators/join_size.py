"""Spatial join cardinality estimation from a weighted sample of the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, when

from termgrid.functions.sets import is_similar, signature
from termgrid.operators.copies import CONTENT_COLUMNS
from termgrid.operators.grid import (
    CELL_COLUMNS,
    with_grid_cell,
    prefilter_by_proximity,
    replicate_to_neighbor_cells,
)
from termgrid.operators.pairs import union_sides
from termgrid.operators.skew import find_hot_keys, salted_join
from termgrid.operators.spatial_join import join_within_distance
from termgrid.storage.scratch import materialize, materialize_observed

# Pairs are counted exactly for right records with more duplicates than this. Otherwise the whole
# estimate could depend on whether a single matching left record happens to be sampled.
HIGH_DUPLICATE_COUNT = 50


def estimate_join_size(
    left: DataFrame,
    right: DataFrame,
    distances: Sequence[int],
    min_similarity: float,
    sample_size: int = 3000,
) -> DataFrame:
    """Return unbiased estimates of ``near_pairs`` and ``matching_pairs`` for each ``max_distance``.

    About ``sample_size`` left records are sampled uniformly, and as many again in proportion to the number of
    nearby right records, so that a small hotspot with most of the pairs is not missed. Each is joined with all
    nearby right records and weighted by its inverse inclusion probability (Horvitz and Thompson 1952).
    """
    radius = float(max(distances))
    sample = materialize(
        _collapse_duplicates(_weighted_sample(left, right, radius, sample_size))
    )
    candidates, metrics = materialize_observed(
        _collapse_duplicates(prefilter_by_proximity(right, sample, radius), "1"),
        most=F.max("weight"),
    )
    pairs = join_within_distance(
        sample, candidates.filter(col("weight") <= HIGH_DUPLICATE_COUNT), radius, "left"
    )
    if (metrics["most"] or 0) > HIGH_DUPLICATE_COUNT:
        heavy_hitters = candidates.filter(col("weight") > HIGH_DUPLICATE_COUNT)
        pairs = pairs.union(
            join_within_distance(
                materialize(
                    _collapse_duplicates(
                        prefilter_by_proximity(left, heavy_hitters, radius), "1"
                    )
                ),
                heavy_hitters,
                radius,
            )
        )
    # The conditional stops Spark from computing the term overlap before the signature checks.
    is_match = when(col("left_signature") != 0, is_similar(min_similarity))
    pairs = pairs.select(
        "distance",
        expr("left_weight * right_weight AS weight"),
        is_match.alias("similar"),
    )

    def weighted_count_sql(condition: str) -> str:
        return f"bigint(rint(coalesce(sum(weight) FILTER (WHERE {condition}), 0)))"

    estimate_exprs = (
        f"({max_distance}L AS max_distance, {weighted_count_sql(f'distance <= {max_distance}')} AS near_pairs,"
        f" {weighted_count_sql(f'distance <= {max_distance} AND similar')} AS matching_pairs)"
        for max_distance in distances
    )
    return pairs.selectExpr(
        f"array({', '.join(estimate_exprs)}) AS estimates"
    ).selectExpr("inline(estimates)")


def _collapse_duplicates(records: DataFrame, weight_expr: str = "weight") -> DataFrame:
    deduplicated = records.groupBy(*CONTENT_COLUMNS).agg(
        expr(f"sum(double({weight_expr})) AS weight")
    )
    return deduplicated.withColumn("signature", signature())


def _weighted_sample(
    left: DataFrame, right: DataFrame, radius: float, sample_size: int
) -> DataFrame:
    """Return a deterministic sample of ``left``, where ``weight`` is the number of records each row represents."""
    counts = (
        with_grid_cell(union_sides(left, right), radius)
        .groupBy(*CELL_COLUMNS, "side")
        .agg(expr("count(*) AS records"))
    )
    cell_stats = (
        replicate_to_neighbor_cells(counts)
        .groupBy(*CELL_COLUMNS)
        .agg(
            expr("sum(if(side = 'A' AND is_home, records, 0)) AS lefts"),
            expr("sum(if(side = 'B', records, 0)) AS around"),
        )
    )
    cell_stats, metrics = materialize_observed(
        cell_stats.filter("lefts > 0"),
        lefts=F.sum("lefts"),
        work=expr("sum(double(lefts) * around)"),
        most=F.max("lefts"),
    )
    draw_probability = 1 / (metrics["lefts"] or 1) + col("around") / (
        metrics["work"] or 1
    )
    left_with_stats = salted_join(
        with_grid_cell(left, radius),
        cell_stats,
        CELL_COLUMNS,
        find_hot_keys(cell_stats, CELL_COLUMNS, "lefts", metrics["most"]),
    )
    return (
        left_with_stats.withColumn(
            "chance", least(draw_probability * sample_size, lit(1.0))
        )
        .filter(f"shiftrightunsigned(xxhash64(line_id), 11) < chance * {2**53}")
        .selectExpr(*CONTENT_COLUMNS, "1 / chance AS weight")
    )
