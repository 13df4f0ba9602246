"""Spatial analysis of places: top terms per area, chains, term co-location, density clusters and service centres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from termgrid.functions.text import join_sorted_terms
from termgrid.models.centres import assign_centres, fit_centres
from termgrid.operators.copies import CONTENT_COLUMNS, DeduplicatedRecords
from termgrid.operators.density import density_clusters
from termgrid.operators.grid import with_grid_cell
from termgrid.operators.pairs import split_sides, union_sides
from termgrid.operators.proximity import terms_in_reach
from termgrid.operators.terms import explode_terms, keep_terms
from termgrid.operators.topics import compute_topic_terms
from termgrid.sources.places import read_directories, directory
from termgrid.storage.scratch import materialize


def area_topic_terms(
    spark: SparkSession,
    data_dir: str,
    area_size: float = 5000.0,
    n_stop: int = 20,
    n_topics: int = 500,
    k: int = 5,
) -> DataFrame:
    """Compute the top topic terms for each square grid area, across both directories."""
    places = with_grid_cell(
        union_sides(*read_directories(spark, data_dir)), area_size, name="area"
    )
    return compute_topic_terms(places, ["area_x", "area_y"], n_stop, n_topics, k)


def place_chains(
    spark: SparkSession, data_dir: str, area_size: float = 5000.0, min_areas: int = 3
) -> DataFrame:
    """Find chains: identical term sets that occur in at least ``min_areas`` grid areas, across both directories.

    A chain with n branches produces one row, whereas a similarity join would produce O(n^2) pairs.
    """
    places = with_grid_cell(
        union_sides(*read_directories(spark, data_dir)), area_size, name="area"
    )
    chains = places.groupBy(join_sorted_terms("terms").alias("terms")).agg(
        expr("count(DISTINCT area_x, area_y) AS area_count"),
        expr("count_if(side = 'A') AS a_count"),
        expr("count_if(side = 'B') AS b_count"),
    )
    return chains.filter(expr("if(terms = '', 0, area_count)") >= max(min_areas, 1))


def term_colocation(
    spark: SparkSession, data_dir: str, radius: float = 100.0, common_pct: int = 1
) -> DataFrame:
    """For each pair of frequent terms, count the A places with the first term near a B place with the second."""
    places = DeduplicatedRecords(
        union_sides(*read_directories(spark, data_dir)), CONTENT_COLUMNS
    )
    counts = (
        explode_terms(places.distinct, "side", "copies")
        .groupBy("term")
        .agg(
            expr("sum(copies) AS doc_freq"),
            expr("sum(if(side = 'A', copies, 0)) AS left_freq"),
        )
    )
    frequent_terms = materialize(
        counts.filter(col("doc_freq") * 100 >= common_pct * places.record_count)
    )
    filtered = keep_terms(
        places.distinct,
        frequent_terms.selectExpr("term", "-doc_freq AS rank"),
        key="serial",
    )
    left, right = split_sides(
        materialize(filtered.drop("serial")).filter("size(terms) > 0")
    )
    return (
        terms_in_reach(left, right, radius)
        .selectExpr("explode(terms) AS left_term", "term AS right_term", "copies")
        .groupBy("left_term", "right_term")
        .agg(expr("sum(copies) AS near_count"))
        .join(frequent_terms.withColumnRenamed("term", "left_term"), "left_term")
        .selectExpr(
            "left_term", "right_term", "near_count", "near_count / left_freq AS share"
        )
    )


def geo_density_clusters(
    spark: SparkSession, data_dir: str, radius: float = 100.0, min_neighbours: int = 5
) -> DataFrame:
    """Cluster directory B by density to find built-up areas of arbitrary shape and isolated noise points."""
    return density_clusters(directory(spark, data_dir, "B"), radius, min_neighbours)


def geo_service_centres(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """Fit ``k`` cluster centres to the places in directory B and assign each place to one."""
    points = materialize(directory(spark, data_dir, "B").select("line_id", "x", "y"))
    return assign_centres(points, fit_centres(points, k))
