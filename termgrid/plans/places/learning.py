"""Models trained on the two directories: location prediction from terms, and probabilistic record linkage."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from termgrid.models.gazetteer import Gazetteer
from termgrid.models.record_linkage import match_probabilities
from termgrid.operators.copies import CONTENT_COLUMNS, DeduplicatedRecords
from termgrid.operators.pair_counts import count_pairs_by_distance
from termgrid.operators.pairs import split_sides, union_sides, with_jaccard
from termgrid.operators.spatial_join import spatial_text_join, join_within_distance
from termgrid.sources.places import read_directories
from termgrid.storage.scratch import frees_intermediates, materialize

# Distance and similarity are each discretized into this many equal-width levels.
NUM_LEVELS = 4


@frees_intermediates
def place_location_model(
    spark: SparkSession, data_dir: str, cell_size: float = 1000.0
) -> DataFrame:
    """Train a gazetteer on directory A and predict the location of every B place from its terms alone.

    A place at exactly (0, 0) has no known location: it is excluded from training, and its ``error`` is null.
    """
    train_df, target_df = read_directories(spark, data_dir)
    has_location = expr("x != 0 OR y != 0")
    error = expr(
        "sqrt((predicted_x - x) * (predicted_x - x) + (predicted_y - y) * (predicted_y - y))"
    )
    predictions = Gazetteer(train_df.filter(has_location), cell_size).locate(
        materialize(target_df)
    )
    return predictions.select(
        "line_id",
        "predicted_x",
        "predicted_y",
        when(has_location, error).alias("error"),
    )


@frees_intermediates
def linkage_probability_model(
    spark: SparkSession, data_dir: str, max_distance: float = 200.0, passes: int = 20
) -> DataFrame:
    """Fit an unsupervised record linkage model and return the pairs with a match probability of at least 0.5.

    Candidates are the A-B pairs within ``max_distance`` in which both records have terms. ``nearness`` and
    ``likeness`` bucket their distance and similarity into levels 0 to 3, where higher is a better match. Training
    only needs candidate counts (:func:`count_pairs_by_level`); the join is then limited to the probable levels.
    """
    places = materialize(union_sides(*read_directories(spark, data_dir))).filter(
        "size(terms) > 0"
    )
    counts = count_pairs_by_level(places, max_distance)
    probabilities = match_probabilities(counts, passes)

    probable_levels = np.argwhere((counts > 0) & (probabilities.round(9) >= 0.5))
    min_nearness, min_likeness = probable_levels.min(
        axis=0, initial=NUM_LEVELS - 1
    ).tolist()
    search_radius = max_distance * (NUM_LEVELS - min_nearness) / NUM_LEVELS
    if min_likeness:
        links = spatial_text_join(
            *split_sides(places), search_radius, min_likeness / NUM_LEVELS
        )
    else:
        links = with_jaccard(join_within_distance(*split_sides(places), search_radius))
    probability = lit(probabilities.tolist())[col("nearness")][col("likeness")]
    links = _with_levels(links, max_distance).select(
        "left_line_id", "right_line_id", "nearness", "likeness"
    )
    return links.withColumn("probability", probability).filter(
        "round(probability, 9) >= 0.5"
    )


def count_pairs_by_level(places: DataFrame, max_distance: float) -> np.ndarray:
    """Count the A-B pairs within ``max_distance`` by nearness (rows) and likeness (columns).

    Nearly all pairs in a city are dissimilar, so those are never materialized. Totals are counted per pair of
    bounding boxes, similar pairs come from the join on shared rare terms, and the difference has likeness 0.
    """
    sides = split_sides(
        DeduplicatedRecords(places, CONTENT_COLUMNS).distinct.selectExpr(
            *CONTENT_COLUMNS, "side", "copies AS weight"
        )
    )
    counts = np.zeros((NUM_LEVELS, NUM_LEVELS))
    similar_pairs = _with_levels(
        spatial_text_join(*sides, max_distance, 1 / NUM_LEVELS), max_distance
    )
    level_counts = similar_pairs.groupBy("nearness", "likeness").agg(
        expr("sum(double(left_weight) * right_weight)")
    )
    for nearness, likeness, pair_count in level_counts.collect():
        counts[nearness, likeness] = pair_count
    radii = [step / NUM_LEVELS * max_distance for step in range(1, NUM_LEVELS + 1)]
    counts[:, 0] = np.array(
        count_pairs_by_distance(*sides, radii).bands[::-1], float
    ) - counts.sum(axis=1)
    return counts


def _with_levels(pairs: DataFrame, max_distance: float) -> DataFrame:
    thresholds = [step / NUM_LEVELS for step in range(1, NUM_LEVELS)]
    return pairs.withColumns(
        {
            "nearness": sum(
                (col("distance") <= threshold * max_distance).cast("bigint")
                for threshold in thresholds
            ),
            "likeness": sum(
                (col("similarity") >= threshold).cast("bigint")
                for threshold in thresholds
            ),
        }
    )
