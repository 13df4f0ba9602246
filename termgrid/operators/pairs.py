"""Helpers for DataFrames of record pairs, whose columns are prefixed with ``left_`` and ``right_``."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, format_string

from termgrid.functions.geometry import XY_AXES, pair_distance
from termgrid.functions.numbers import format_six_decimals
from termgrid.functions.sets import is_similar, jaccard


def as_left(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns except the join ``key`` with ``left_``."""
    return df.toDF(*(name if name in key else f"left_{name}" for name in df.columns))


def as_right(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns except the join ``key`` with ``right_``."""
    return df.toDF(*(name if name in key else f"right_{name}" for name in df.columns))


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both DataFrames, tagging each row with its ``side``: A for left, B for right."""
    return left.selectExpr("'A' AS side", "*").unionByName(
        right.selectExpr("'B' AS side", "*"), allowMissingColumns=True
    )


def split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`union_sides` back into its left and right DataFrames."""
    return df.filter("side = 'A'").drop("side"), df.filter("side = 'B'").drop("side")


def symmetrize_pairs(
    pairs: DataFrame, fields: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Emit each pair in both directions, with one record's ``side`` and ``fields`` and the other's ``other_<field>``."""

    def side_struct(side: str, prefix: str, other_prefix: str) -> str:
        field_exprs = (
            f"{prefix}_{name} AS {name}, {other_prefix}_{name} AS other_{name}"
            for name in fields
        )
        return f"struct('{side}' AS side, {', '.join(field_exprs)})"

    return pairs.selectExpr(
        f"inline(array({side_struct('A', 'left', 'right')}, {side_struct('B', 'right', 'left')}))",
        *passthrough_cols,
    )


def with_distance(pairs: DataFrame, axes: Sequence[str] = XY_AXES) -> DataFrame:
    """Add the Euclidean ``distance``."""
    return pairs.withColumn("distance", pair_distance(axes))


def with_jaccard(pairs: DataFrame) -> DataFrame:
    """Add the Jaccard ``similarity``."""
    return pairs.withColumn("similarity", jaccard())


def filter_by_distance(
    pairs: DataFrame, max_distance: Column | float, axes: Sequence[str] = XY_AXES
) -> DataFrame:
    """Keep the pairs at most ``max_distance`` apart and add their ``distance``."""
    return with_distance(pairs.filter(pair_distance(axes) <= max_distance), axes)


def filter_by_similarity(
    pairs: DataFrame,
    min_similarity: Column | float,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Keep the pairs that share a term and meet ``min_similarity``, and add their ``similarity``.

    Both records need a ``signature``. The optional predicates ``first`` (cheaper) and ``last`` (more expensive)
    go into the same filter, because Spark only preserves predicate order within a single condition.
    """
    predicates = [
        predicate
        for predicate in (first, is_similar(min_similarity), last)
        if predicate is not None
    ]
    return with_jaccard(pairs.filter(reduce(operator.and_, predicates))).drop(
        "left_signature", "right_signature"
    )


def dedupe_pairs(pairs: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on ``id_cols``, keeping the smallest distance and breaking ties by highest similarity."""
    return pairs.groupBy(*id_cols).agg(*closest_pair_aggregates())


def closest_pair_aggregates() -> list[Column]:
    """Return aggregates for the minimum ``distance`` and the maximum ``similarity`` at that distance."""
    return [
        expr("min(distance) AS distance"),
        expr("min_by(similarity, struct(distance, -similarity)) AS similarity"),
    ]


def pair_sort_keys() -> list[Column | str]:
    """Return the report sort keys: the numeric part of each ID (so A9 precedes A11), then the full IDs."""
    return [
        *(expr(f"bigint(substring({side}_id, 2))") for side in ("left", "right")),
        "left_id",
        "right_id",
    ]


def format_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``line``, formatted as ``(left_id,right_id):distance,similarity`` with six decimal places."""
    formatted_scores = format_six_decimals("distance"), format_six_decimals(
        "similarity"
    )
    return pairs.withColumn(
        "line", format_string("(%s,%s):%s,%s", "left_id", "right_id", *formatted_scores)
    )
