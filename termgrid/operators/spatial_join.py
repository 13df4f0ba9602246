"""Exact distance joins, optionally combined with term set similarity."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, sort_array, when

from termgrid.functions.geometry import XY_AXES, pair_distance
from termgrid.functions.sets import signature
from termgrid.operators.grid import Replicate, block_by_cell, in_home_block
from termgrid.operators.lone_records import prune_unmatched_records
from termgrid.operators.pairs import (
    as_left,
    as_right,
    filter_by_distance,
    filter_by_similarity,
    union_sides,
    with_distance,
)
from termgrid.operators.set_join import (
    validate_similarity_threshold,
    is_left_larger,
    order_terms_by_sketch,
    prefix_join,
    prefix_self_join,
    with_prefix_terms,
)
from termgrid.operators.skew import balanced_join
from termgrid.storage.scratch import frees_intermediates, materialize


def validate_distance_threshold(max_distance: float) -> None:
    if not (math.isfinite(max_distance) and max_distance > 0):
        raise ValueError(
            f"the distance threshold must be finite and above 0, got {max_distance}"
        )


def join_within_distance(
    left: DataFrame,
    right: DataFrame,
    max_distance: float,
    replicate: Replicate = "auto",
) -> DataFrame:
    """Return all pairs of rows whose ``x``, ``y`` points are at most ``max_distance`` apart, with their ``distance``."""
    validate_distance_threshold(max_distance)
    key, pairs, dense_sides = block_by_cell(left, right, max_distance, replicate)
    if dense_sides:
        left, right = map(materialize, dense_sides)
        pairs = pairs.unionByName(
            balanced_join(as_left(left, key), as_right(right, key), key)
        )
    return filter_by_distance(pairs, max_distance).drop(*key)


def spatial_text_join(
    left: DataFrame,
    right: DataFrame,
    max_distance: float,
    min_similarity: float,
    replicate: Replicate = "auto",
    axes: Sequence[str] = XY_AXES,
    condition: Column | None = None,
    fold_repeats: bool = False,
) -> DataFrame:
    """Return each pair of records within ``max_distance`` that has similar ``terms``, exactly once.

    Both thresholds are inclusive, and a pair must share a term even if ``min_similarity`` is 0. The
    result has each side's columns, prefixed ``left_`` and ``right_``, followed by ``similarity`` and
    ``distance``. ``condition`` is an additional cheap predicate on the prefixed columns. Callers that
    deduplicate pairs anyway can set ``fold_repeats`` to join identical rows in dense blocks only once.

    In sparse areas, grid blocking leaves so few candidates that indexing their terms would cost
    more than comparing them directly. Dense blocks are prefix-joined on their rarest terms instead,
    and any term that is still a hot key within a block is salted across tasks.
    """
    validate_distance_threshold(max_distance)
    validate_similarity_threshold(min_similarity)
    pair_filter = pair_distance(axes) <= max_distance
    if condition is not None:
        pair_filter = condition & pair_filter
    left = left.withColumn("signature", signature())
    right = right.withColumn("signature", signature())
    key, candidates, dense_sides = block_by_cell(
        left, right, max_distance, replicate, axes
    )
    pairs = filter_by_similarity(candidates, min_similarity, pair_filter)
    if dense_sides:
        dense_df = union_sides(*dense_sides)
        dense_df = materialize(
            dense_df.withColumn("terms", sort_array("terms")).distinct()
            if fold_repeats
            else dense_df
        )
        prefixed = with_prefix_terms(order_terms_by_sketch(dense_df), min_similarity)
        dense_pairs = prefix_join(prefixed, min_similarity, key, pair_filter)
        pairs = pairs.union(dense_pairs.select(*pairs.columns))
    return with_distance(pairs, axes).drop(*key)


@frees_intermediates
def spatial_text_self_join(
    records: DataFrame,
    max_distance: float,
    min_similarity: float,
    axes: Sequence[str] = XY_AXES,
) -> DataFrame:
    """Run :func:`spatial_text_join` as a self-join, with the lower ``line_id`` of each pair on the left.

    Each pair is matched only in the home block of its larger set, so the smaller set can use a shorter prefix.
    In dense blocks, records that cannot match are pruned before being materialized or exploded into postings.
    """
    validate_distance_threshold(max_distance)
    validate_similarity_threshold(min_similarity)
    is_near = pair_distance(axes) <= max_distance
    with_signatures = records.withColumn("signature", signature())
    key, candidates, dense_sides = block_by_cell(
        with_signatures, with_signatures, max_distance, "right", axes
    )
    pairs = filter_by_similarity(candidates, min_similarity, is_left_larger() & is_near)
    if dense_sides:
        _, replicated = dense_sides
        replicated = replicated.drop("signature").withColumn(
            "is_home", in_home_block(max_distance, axes)
        )
        pruned = materialize(
            prune_unmatched_records(replicated, key, max_distance, min_similarity, axes)
        )
        dense_df = materialize(
            order_terms_by_sketch(pruned).withColumn("signature", signature())
        )
        dense_pairs = prefix_self_join(
            with_prefix_terms(dense_df, min_similarity),
            min_similarity,
            key,
            is_near,
            axes,
        )
        pairs = pairs.union(dense_pairs.select(*pairs.columns))
    is_ordered = expr("left_line_id < right_line_id")
    columns = (
        when(is_ordered, col(f"{side}_{name}"))
        .otherwise(col(f"{other_side}_{name}"))
        .alias(f"{side}_{name}")
        for side, other_side in (("left", "right"), ("right", "left"))
        for name in records.columns
    )
    return with_distance(pairs.select(*columns, "similarity"), axes)
