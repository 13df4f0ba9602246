"""Exact top-k spatial keyword search for a batch of queries.

In a hotspot, thousands of places share a frequent term with each query, so a small sample of likely
matches is scored first. The k-th best score in the sample is a lower bound that implies a minimum
similarity, which turns the search into a prefix join that skips the query's most frequent terms.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, reverse, sort_array

from termgrid.functions.geometry import cell_index, pair_distance
from termgrid.functions.sets import signature
from termgrid.operators.copies import CONTENT_COLUMNS, DeduplicatedRecords
from termgrid.operators.grid import block_by_cell
from termgrid.operators.ordering import top_k_per_group, with_position
from termgrid.operators.pairs import (
    as_left,
    as_right,
    filter_by_similarity,
    split_sides,
    union_sides,
    with_distance,
)
from termgrid.operators.set_join import (
    order_terms_by_sketch,
    prefix_join,
    with_prefix_terms,
)
from termgrid.operators.spatial_join import validate_distance_threshold
from termgrid.storage.scratch import materialize

# Number of similar records compared with each other to derive the score lower bounds.
PRUNING_SAMPLE_SIZE = 64


def search_top_k(
    queries: DataFrame, places: DataFrame, radius: float, k: int
) -> DataFrame:
    """Return the top ``k`` places within ``radius`` that share a term with each query.

    ``score`` is the mean of Jaccard similarity and proximity, ``1 - distance / radius``. Scores that
    are equal to nine decimals are tied, and ties are broken by the lower ``line_id``.
    """
    validate_distance_threshold(radius)
    deduplicated = DeduplicatedRecords(queries, CONTENT_COLUMNS)
    # Among duplicates of a place, only the k with the lowest line_id can be in the top k.
    places = materialize(
        top_k_per_group(
            places.withColumn("terms", sort_array("terms")),
            CONTENT_COLUMNS,
            ["line_id"],
            k,
        )
    )
    sides = (
        df.select("line_id", *CONTENT_COLUMNS, signature().alias("signature"))
        for df in (deduplicated.distinct, places)
    )
    block_key, pairs, skewed_sides = block_by_cell(*sides, radius, "right")
    candidates = _score_pairs(
        filter_by_similarity(pairs, 0, pair_distance() <= radius), radius
    )
    if skewed_sides:
        candidates = candidates.union(
            _find_hotspot_candidates(union_sides(*skewed_sides), block_key, radius, k)
        )
    return deduplicated.unfold(_best(candidates, k)).selectExpr(
        "line_id AS left_line_id",
        "rank",
        "right_line_id",
        "score",
        "distance",
        "similarity",
    )


def _score_pairs(pairs: DataFrame, radius: float) -> DataFrame:
    score = 0.5 * col("similarity") + 0.5 * (1 - col("distance") / radius)
    candidates = with_distance(pairs).selectExpr(
        "left_line_id AS line_id", "right_line_id", "distance", "similarity"
    )
    return candidates.withColumn("score", score)


def _best(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        candidates, ["line_id"], [F.round("score", 9).desc(), "right_line_id"], k
    )


def _find_hotspot_candidates(
    records: DataFrame, block_key: list[str], radius: float, k: int
) -> DataFrame:
    """Return the candidates that score at least as high as the k-th best in a small sample."""
    records = order_terms_by_sketch(materialize(records.filter("signature != 0")))
    # Adjacent records in this order share a term and are close together or, failing that, share more terms.
    similarity_order = [
        element_at("terms", -1),
        cell_index(col("x"), radius / 16),
        "y",
        reverse("terms"),
    ]
    records = with_position(
        records, [*block_key, *similarity_order, "side", "line_id"], "seat"
    )
    within_radius = pair_distance() <= radius

    sample_key = [*block_key, "trial"]
    queries, places = split_sides(
        records.withColumn("trial", expr(f"seat DIV {max(PRUNING_SAMPLE_SIZE, 8 * k)}"))
    )
    sample_pairs = filter_by_similarity(
        as_left(queries, sample_key).join(as_right(places, sample_key), sample_key),
        0,
        within_radius,
    )
    # The tolerance keeps candidates that tie with the lower bound.
    lower_bounds = (
        _best(_score_pairs(sample_pairs, radius), k)
        .filter(col("rank") == k)
        .selectExpr("'A' AS side", "line_id", "2 * (score - 2e-9) - 1 AS needed")
    )

    records = materialize(
        records.drop("seat")
        .join(lower_bounds, ["side", "line_id"], "left")
        .fillna(-1.0, ["needed"])
    )
    min_similarity = col("left_needed") + pair_distance() / radius
    return _score_pairs(
        prefix_join(
            with_prefix_terms(records, col("needed")),
            min_similarity,
            block_key,
            within_radius,
        ),
        radius,
    )
