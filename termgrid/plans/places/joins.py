"""Join places by distance, term similarity, or both."""

from pyspark.sql import DataFrame, SparkSession

from termgrid.functions.sets import intersection_size
from termgrid.operators.keyword_search import search_top_k
from termgrid.operators.minhash import minhash_join
from termgrid.operators.nearest import k_nearest
from termgrid.operators.pairs import with_distance, with_jaccard
from termgrid.operators.set_join import set_similarity_join
from termgrid.operators.spatial_join import spatial_text_self_join, join_within_distance
from termgrid.sources.places import read_directories, directory

PAIR_KEY = ("left_line_id", "right_line_id")


def distance_join(
    spark: SparkSession, data_dir: str, max_distance: float = 100.0
) -> DataFrame:
    """Return all (A, B) pairs within ``max_distance``, regardless of terms, with their Jaccard similarity."""
    pairs = join_within_distance(*read_directories(spark, data_dir), max_distance)
    return with_jaccard(pairs).select(*PAIR_KEY, "distance", "similarity")


def term_similarity_join(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Return all (A, B) pairs with similar term sets at any distance, such as chains and mislocated records."""
    pairs = with_distance(
        set_similarity_join(*read_directories(spark, data_dir), min_similarity)
    )
    return pairs.select(
        *PAIR_KEY,
        intersection_size().cast("bigint").alias("shared_terms"),
        "similarity",
        "distance"
    )


def approx_term_similarity_join(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Approximate :func:`term_similarity_join` with MinHash, for when the exact join is too expensive.

    A few pairs may be missed, but there are no false positives.
    """
    return minhash_join(*read_directories(spark, data_dir), min_similarity)


def geo_self_join(
    spark: SparkSession,
    data_dir: str,
    max_distance: float = 100.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Find near-duplicates in directory B: pairs of nearby places with similar terms."""
    pairs = spatial_text_self_join(
        directory(spark, data_dir, "B", "rec_id"), max_distance, min_similarity
    )
    return pairs.selectExpr(
        *PAIR_KEY, "distance", "similarity", "left_rec_id = right_rec_id AS same_id"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` nearest B places for each A place, with no distance limit."""
    return k_nearest(*read_directories(spark, data_dir), k)


def spatial_keyword_ranking(
    spark: SparkSession, data_dir: str, radius: float = 200.0, k: int = 3
) -> DataFrame:
    """Treat each A place as a spatial keyword query and rank B places by proximity and term overlap."""
    return search_top_k(*read_directories(spark, data_dir), radius, k)
